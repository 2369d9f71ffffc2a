import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from assaylake.llm.fingerprints import (
    ANCHORS,
    format_fingerprint,
    jaccard_similarity,
    match_documents,
    spot_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    corpus_from_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import evaluate, get_executed_plan, rows_of


def spots_of(text: str | None, chain_length: int = 2, distance: int = 1) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    has_anchors = not ANCHORS.isdisjoint(words)
    signatures = set()
    for index, word in enumerate(words):
        if word in ANCHORS or not has_anchors:
            content_words = [
                w for w in words[index + 1 : index + 50] if w not in ANCHORS
            ]
            signatures.add(
                (word, *content_words[distance - 1 :: distance][:chain_length])
            )
    return frozenset(signatures or [text or ""])


@pytest.mark.parametrize("chain_length, distance", [(2, 1), (3, 2)])
def test_spot_signature_jaccard_similarity_matches_reference(
    spark, chain_length, distance
):
    base = generate_prose(1, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        "The",
        "of the w1",
        *(mutate_text(base, seed, seed) for seed in range(12)),
    ]

    def similarity_to_base(text):
        columns = text, F.lit(base)
        return jaccard_similarity(
            *(spot_signatures(col, ANCHORS, chain_length, distance) for col in columns)
        )

    base_set = spots_of(base, chain_length, distance)
    signature_sets = [spots_of(text, chain_length, distance) for text in texts]
    assert evaluate(spark, similarity_to_base, texts) == [
        len(base_set & s) / len(base_set | s) for s in signature_sets
    ]


def test_fingerprint_ignores_navigation_menu_case_and_punctuation(spark):
    body = "The cat sat quietly on a warm mat"
    texts = [
        body,
        f"Home | News | Login\n{body.upper()}!",
        "The dog sat",
        None,
        "",
        "?",
    ]
    fingerprints = evaluate(
        spark, lambda text: format_fingerprint(spot_signatures(text)), texts
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
    assert fingerprints[3] == fingerprints[4] != fingerprints[5]


def test_long_text_is_not_truncated(spark):
    text = generate_prose(5, 300_000)
    sizes = evaluate(spark, lambda col: F.size(spot_signatures(col)), [text])
    assert sizes == [len(spots_of(text))]


@pytest.mark.parametrize(
    "session, threshold", [("spark", 0.8), ("spark_as_if_huge", 0.5)]
)
def test_matches_equal_brute_force(request, session, threshold):
    base = generate_prose(1, 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_text(base, seed, seed % 9) for seed in range(80)),
    ]
    texts += [" ".join(base.split()[:length]) for length in range(5, 120, 3)]
    docs = with_conflicting_columns(
        corpus_from_texts(request.getfixturevalue(session), texts)
    )
    matches = match_documents(docs, threshold, holders_per_block=10)
    sets = [spots_of(text) for text in texts]
    assert rows_of(matches.members) == list(enumerate(map(sets.index, sets)))
    representative_pairs = combinations(sorted(set(map(sets.index, sets))), 2)
    pairs = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in representative_pairs
    ]
    assert rows_of(matches.pairs) == [pair for pair in pairs if pair[2] >= threshold]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(matches.pairs)
    )


def test_deduplicates_ids_and_drops_null_ids(spark):
    docs = make_corpus(
        spark, [(2, "the cat"), (2, "the cat"), (3, "The cat."), (None, "the cat")]
    )
    assert rows_of(match_documents(docs).members) == [(2, 2), (3, 2)]
    assert [df.collect() for df in match_documents(docs.limit(0))] == [[], []]
