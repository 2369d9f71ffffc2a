import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import packing, queries
from assaylake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    shortest_pack_first,
)
from assaylake.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_token_ids,
    corpus_from_texts,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import rows_of


def sequence_sizes(pieces: list) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 24:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    patterns = shortest_pack_first(histogram, 24)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.runs}
        )
    assert packed_counts == histogram
    assert sorted(p.tokens for p in patterns for _ in range(p.sequences)) == sorted(
        pack_sizes
    )


def test_pattern_count_is_bounded_for_trillions_of_pieces():
    patterns = shortest_pack_first(
        {length: 10**12 + length for length in range(1, 129)}, 128
    )
    assert len(patterns) <= 2 * 128


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed) for seed in range(60)),
        "a" + " a" * 46,
    ]
    packed = pack_pieces(
        tokenize_and_split(
            with_conflicting_columns(corpus_from_texts(spark, texts)), 48
        ),
        48,
    )
    rows = assemble_sequences(packed, 48, pad_id=7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    }
    pieces = packed.orderBy("start").collect()
    restored = [[] for _ in texts]
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == [[*ids, 0] for ids in reference_token_ids(texts)]
    assert max(sequence_sizes(pieces)) == 48
    for row in rows:
        num_tokens = sum(row.lengths)
        padding = [] if num_tokens.bit_count() == 1 else [7] * (48 - num_tokens)
        assert sequences[row.sequence_id][num_tokens:] == padding


def test_power_of_two_length_sequence_is_not_padded(spark):
    packed = pack_pieces(tokenize_and_split(corpus_from_texts(spark, ["a b c"])))
    assert [len(row.ids) // 4 for row in assemble_sequences(packed).collect()] == [4]


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = make_corpus(spark, [(1, "a b c")] * 9 + [(None, "a b c")] * 3)
    assert (
        sequence_sizes(pack_pieces(tokenize_and_split(docs, 8), 8).collect()) == [8] * 6
    )
    assert pack_pieces(tokenize_and_split(docs.limit(0))).collect() == []


def test_null_doc_ids_do_not_skew_ranking_slices(spark, monkeypatch):
    original_rank = packing._rank_within_lengths
    slice_sizes = []

    def rank_spy(*args):
        ranked = original_rank(*args)
        slice_sizes.extend(
            row["count"] for row in ranked.groupBy("slice").count().collect()
        )
        return ranked

    monkeypatch.setattr(packing, "_rank_within_lengths", rank_spy)
    columns = "if(id % 3 = 0, null, id) as doc_id", "0L as start", "5L as length"
    packed = pack_pieces(spark.range(60_000).selectExpr(*columns), 10)
    assert sequence_sizes(packed.collect()) == [10] * 30_000
    assert max(slice_sizes) < 5_000


def test_packing_is_independent_of_partitioning_and_other_columns(spark):
    rows = [(doc_id, 0, 1 + doc_id % 3, "mine", "mine") for doc_id in range(300)]
    schema = "doc_id bigint, start bigint, length bigint, rank string, offset string"
    pieces = literal_table(spark, rows, schema)
    packed_rows = rows_of(pack_pieces(pieces.repartition(2), 10))
    assert packed_rows == rows_of(pack_pieces(pieces.repartition(7), 10))
    assert {row[3] for row in packed_rows} == {"mine"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    pieces = literal_table(
        spark, [(1, 0, length)], "doc_id bigint, start bigint, length bigint"
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(pieces, 10)


def test_query_packs_sample_corpus_with_little_padding(spark, data_dir):
    doc_ids, texts = zip(
        *run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents")
    )
    token_ids = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    sizes = sequence_sizes(pieces)
    assert max(sizes) == 1024
    assert sum(sizes) == sum(map(len, token_ids.values())) > 0.98 * 1024 * len(sizes)
