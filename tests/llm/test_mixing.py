from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from assaylake.llm import queries
from assaylake.llm.mixing import Mix, assign_cyclic_weights
from assaylake.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    run_corpus_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan, rows_of


def make_source_corpus(spark, sizes: dict[str | None, list[int]]):
    rows = [("w " * size, source) for source in sizes for size in sizes[source]]
    return make_corpus(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], "source string"
    )


def make_weights(spark, weights: dict):
    return literal_table(spark, list(weights.items()), "source string, weight double")


def assert_near_targets(decisions: list) -> None:
    for source in {row.source for row in decisions}:
        source_rows = [row for row in decisions if row.source == source]
        error = sum(row.taken for row in source_rows) - source_rows[0].target
        assert abs(error) <= max(row.size for row in source_rows) / 2 + 0.5
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_source_corpus(
        spark, {source: [1] for source in [None, "😀", "\uffff", "a", "Z", "", "é"]}
    )
    expected = {"": 1, "Z": 2, "a": 3, "é": 1, "\uffff": 2, "😀": 3, None: 1}
    assert dict(assign_cyclic_weights(docs).collect()) == expected


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(either_spark):
    docs = make_source_corpus(
        either_spark, {"a": [10] * 70, "b": [10] * 14, "c": [10], None: [10] * 15}
    )
    decisions = Mix.plan(docs, assign_cyclic_weights(docs)).decisions().collect()
    # Source c hits its cap immediately; b does so only after receiving its share of c's excess.
    targets = {row.source: row.target for row in decisions}
    assert targets == pytest.approx({"a": 275, "b": 420, "c": 30, None: 275})
    assert_near_targets(decisions)


def test_threshold_sampling_matches_sorting_by_hash(spark):
    docs = make_source_corpus(
        spark, {"hot": [1 + n % 7 for n in range(30_000)], "cold": [400] * 100}
    )
    decisions = Mix.plan(docs, make_weights(spark, {"hot": 1, "cold": 2})).decisions()
    hash_key = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    rows = decisions.where("source = 'hot'").orderBy(hash_key).collect()
    errors = [
        abs(total_words - round(rows[0].target))
        for total_words in accumulate(r.size for r in rows)
    ]
    num_sampled = errors.index(min(errors)) + 1
    assert [row.copies for row in rows] == [1] * num_sampled + [0] * (
        len(rows) - num_sampled
    )


def test_smaller_budget_samples_are_subsets_of_larger_ones(spark):
    docs = make_source_corpus(spark, {"a": [3] * 300, "b": [5] * 100})
    mix = Mix.plan(docs, assign_cyclic_weights(docs), budgets=[0.1, 1.0, 5.0])
    small, medium, full = (
        Counter(rows_of(mix.apply(docs, b), "doc_id")) for b in (0.1, 1.0, 5.0)
    )
    assert small and small < medium < full
    assert list(full.values()) == [3] * 400
    with pytest.raises(ValueError, match="planned for"):
        mix.apply(docs, 0.5)


def test_counts_words_and_preserves_columns_for_edge_case_rows(either_spark):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a b", None), (20, "a", None), (20, "a", None)]
    rows += [(21, "", "void"), (22, "a", "no")]
    docs = with_conflicting_columns(make_corpus(either_spark, rows, "source string"))
    mix = Mix.plan(docs, make_weights(either_spark, {"odd": 1, None: 1, "void": 1}))
    sizes = Counter((row.doc_id, row.size) for row in mix.decisions().collect())
    assert sizes == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns
    other_source_rows = rows_of(
        mixed.where("source is distinct from 'odd'"), "doc_id", "copies"
    )
    assert other_source_rows == [(20, "mine")] * 6 + [(None, "mine")] * 3


def test_empty_corpus_returns_empty_mix(spark):
    docs = make_source_corpus(spark, {})
    assert Mix.plan(docs, assign_cyclic_weights(docs)).apply(docs).collect() == []


def test_query_allocates_full_word_budget_of_sample_corpus(spark, data_dir):
    result = queries.source_mix(spark, data_dir)
    decisions = result.collect()
    texts = dict(run_corpus_sql(data_dir, "SELECT doc_id, text FROM documents"))
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in decisions} == sizes
    targets = {row.source: row.target for row in decisions}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in decisions))
    assert_near_targets(decisions)
    assert "Sort" not in get_executed_plan(result)
