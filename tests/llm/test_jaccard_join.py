from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import jaccard_join, queries
from assaylake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from assaylake.llm.shingles import SLOT_BITS, blocking_keys
from assaylake.llm.signature_trees import SignatureTrees
from assaylake.statements import load_statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    corpus_from_texts,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows_of

EVERY_THIRD_SLOT = np.arange(1 << SLOT_BITS, dtype=np.int32) % 3 == 0


def brute_force(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple]:
    bitsets, bit_positions = [], {}
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles = {tuple(words[start : start + width]) for start in starts}
        bitsets.append(
            sum(
                1 << bit_positions.setdefault(shingle, len(bit_positions))
                for shingle in shingles
            )
        )
    components, link_counts = list(range(len(bitsets))), [0] * len(bitsets)
    for (i, left), (j, right) in combinations(enumerate(bitsets), 2):
        if (
            left
            and (left & right).bit_count() >= threshold * (left | right).bit_count()
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted([components[i], components[j]])
            components = [low if label == high else label for label in components]
    return list(
        zip(range(len(bitsets)), map(int.bit_count, bitsets), components, link_counts)
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Build exact and near duplicates, a long overlap chain, shared-prefix texts and short texts."""
    base = generate_prose(1, 120)
    shared_prefix = generate_prose(2, 80)
    chain_words = generate_prose(3, 400).split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *(mutate_text(base, seed, seed % 5) for seed in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -6)),
        *(f"{shared_prefix} {generate_prose(seed, seed)}" for seed in range(4, 70)),
        *[
            base.upper(),
            "É a",
            "é a",
            "a b",
            "A\tB",
            "a b c",
            "a b c d",
            "a b c d e",
            "ab c",
        ],
        *[generate_prose(9, 20_000), mutate_text(generate_prose(9, 20_000), 1, 40)],
    ]


@pytest.mark.parametrize(
    "session, width, threshold, chunk_shingles",
    [
        ("spark", 4, "0.85", 1 << 19),
        ("spark_as_if_huge", 5, "0.8", 20_000),
        ("spark", 1, "0.5", 30_000),
    ],
)
def test_join_equals_brute_force(request, session, width, threshold, chunk_shingles):
    texts = make_near_duplicate_texts()
    docs = with_conflicting_columns(
        corpus_from_texts(request.getfixturevalue(session), texts)
    )
    result = jaccard_components(docs, width, float(threshold), chunk_shingles)
    assert rows_of(result) == brute_force(texts, width, Fraction(threshold))


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of shingle sets passed to each tile join."""
    build_tiles, counts = jaccard_join._tiles, []

    def tiles_spy(*args):
        tiles = build_tiles(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return counts


def test_components_without_link_counts_equal_brute_force(spark_as_if_huge, tile_rows):
    texts = make_near_duplicate_texts()
    docs = with_conflicting_columns(corpus_from_texts(spark_as_if_huge, texts))
    result = jaccard_components(docs, 5, 0.8, chunk_shingles=8_000, count_links=False)
    assert rows_of(result) == [row[:3] for row in brute_force(texts, 5, Fraction(4, 5))]
    assert len(tile_rows) > 1


def test_sparse_cluster_is_connected_without_all_pairs_comparison(spark, tile_rows):
    texts = [
        f"{mutate_text(generate_prose(1, 200), seed, 3)} {seed}" for seed in range(1000)
    ]
    result = jaccard_components(
        corpus_from_texts(spark, texts), 5, 0.8, 20_000, count_links=False
    )
    assert rows_of(result) == [row[:3] for row in brute_force(texts, 5, Fraction(4, 5))]
    # An all-pairs join of the 35 chunks would replicate each set 35 times per group.
    assert sum(tile_rows) < 20 * len(texts)


def test_dense_near_duplicate_cluster_avoids_pairwise_comparison(spark, tile_rows):
    base = generate_prose(1, 200)
    texts = [
        *(f"{mutate_text(base, seed, 1)} {seed // 2}" for seed in range(400)),
        base[:-250],
    ]
    result = jaccard_components(
        corpus_from_texts(spark, texts), 5, 0.8, chunk_shingles=10_000
    )
    assert rows_of(result) == brute_force(texts, 5, Fraction(4, 5))
    # An all-pairs join of the 29 chunks would replicate each set 29 times per group.
    assert 0 < tile_rows[0] < 6 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(num_words))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    result = jaccard_components(corpus_from_texts(spark, texts), 1, 0.85)
    assert rows_of(result) == [
        (0, 100, 0, 1),
        (1, 85, 0, 1),
        (2, 100, 2, 0),
        (3, 84, 3, 0),
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    shared=st.integers(1, 400),
    percent=st.integers(30, 100),
    split=st.floats(0, 1),
    crowding=st.integers(0, 50),
    seed=st.integers(0),
)
def test_sets_with_max_allowed_difference_share_a_blocking_key(
    shared, percent, split, crowding, seed
):
    threshold = Fraction(percent, 100)
    max_differences = shared * (100 - percent) // percent
    rng = np.random.default_rng(seed)
    tokens = (
        rng.choice(1 << (62 - crowding), shared + max_differences, False).astype(
            np.uint64
        )
        << 2
    )
    split_index = round(split * max_differences)
    sets = np.sort(tokens[: shared + split_index]), np.sort(tokens[split_index:])
    assert np.intersect1d(
        *(blocking_keys(token_set, EVERY_THIRD_SLOT, threshold) for token_set in sets)
    ).size


def test_signature_trees_prune_nodes_by_bitmap_and_size():
    spans = [(0, 100)] * 40 + [(60, 160)] * 40 + [(0, 70)] * 40 + [(1, 100)] * 40
    trees = SignatureTrees(
        [np.arange(*span, dtype=np.uint64) for span in spans], Fraction(4, 5)
    )
    base, shifted, short, similar = map(trees.build, np.arange(160).reshape(4, 40))
    assert not trees.may_hold_a_pair(base, shifted)
    assert not trees.may_hold_a_pair(base, short)
    assert (
        sum(len(left_indices) for left_indices, _ in trees.join(base, similar))
        == 40 * 40
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (6, text + " end"),
        (7, "x"),
        (7, "y"),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*rows, (None, text), (None, text)])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(5, text), (7, "y"), (8, None), (9, None), (None, text), (None, text)]
    assert rows_of(deduplicated, "doc_id", "text") == expected


def test_empty_corpus_has_no_components(spark):
    assert jaccard_components(corpus_from_texts(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, load_statement("shingle_components"))
    assert rows_of(queries.shingle_components(spark, data_dir)) == expected
