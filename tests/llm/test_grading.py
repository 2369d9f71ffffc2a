import random

import numpy as np
import pytest

from assaylake.llm import queries
from assaylake.llm.grading import fit_grade_model, grade_documents
from assaylake.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_corpus,
    corpus_from_texts,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import rows_of


def of_grade(seed: int, length: int = 100) -> str:
    """Generate synthetic text of grade ``seed % 4``; lower grades have more words corrupted."""
    rng = random.Random(seed)
    noise_rate = (3 - seed % 4) * 0.25
    words = generate_prose(seed, length, 200).split()
    return " ".join("$$$" if rng.random() < noise_rate else word for word in words)


def make_ratings(spark, rows: list[tuple]):
    return literal_table(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        corpus_from_texts(spark, [*map(of_grade, range(400)), None])
    )
    grades = [(doc_id, doc_id % 4) for doc_id in range(401)]
    ratings = make_ratings(
        spark, [*grades, *grades[:9], (1, None), (None, 2), (2, 9), (999, 0)]
    )
    return fit_grade_model(docs, with_conflicting_columns(ratings), top_grade=3)


def test_predicts_grades_for_unseen_texts(spark, model):
    texts = [*map(of_grade, range(1000, 1100)), of_grade(1100, 200_000)]
    predictions = column_by_id(
        grade_documents(corpus_from_texts(spark, texts), model, 2), "expected_grade"
    )
    is_correct = np.round(predictions) == np.arange(101) % 4
    assert is_correct.mean() > 0.9 and is_correct[-1]
    assert (np.diff(model.thresholds) > 0).all()


def test_tail_probabilities_are_non_increasing_and_sum_to_expected_grade(spark, model):
    docs = corpus_from_texts(spark, [*EDGE_CASE_TEXTS, *map(of_grade, range(8))])
    graded = [grade_documents(docs, model, min_grade) for min_grade in range(4)]
    tail_probs = np.array([column_by_id(df, "tail_probability") for df in graded])
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs >= 0).all()
    )
    assert tail_probs[1:].sum(axis=0) == pytest.approx(
        column_by_id(graded[0], "expected_grade")
    )


def test_capped_sample_is_reweighted_to_original_class_distribution(spark):
    docs = corpus_from_texts(spark, ["all alike"] * 1000)
    ratings = make_ratings(spark, list(enumerate([0] * 100 + [1] * 200 + [2] * 700)))
    model = fit_grade_model(docs, ratings, 2, examples_per_grade=150)
    tail_probs = [
        grade_documents(docs, model, min_grade).first().tail_probability
        for min_grade in (1, 2)
    ]
    assert tail_probs == pytest.approx([0.9, 0.7], abs=0.01)


def test_preserves_rows_and_other_columns(spark, model):
    docs = with_conflicting_columns(
        make_corpus(spark, [(1, "a"), (1, "a"), (None, None)])
    )
    graded = grade_documents(docs, model, 1)
    assert rows_of(graded, "doc_id", "row") == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
    assert grade_documents(docs.limit(0), model, 1).collect() == []


@pytest.mark.parametrize(
    "texts, most_values", [([], 100), (["too many features to fit"], 2)]
)
def test_predicts_uniform_distribution_without_training_examples(
    spark, texts, most_values
):
    ratings = make_ratings(spark, [(0, 2)])
    model = fit_grade_model(
        corpus_from_texts(spark, texts), ratings, 2, most_feature_values=most_values
    )
    row = grade_documents(corpus_from_texts(spark, ["any text"]), model, 2).first()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1, 1 / 3), abs=1e-3
    )


def test_query_separates_held_out_documents_by_quality(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    grades = dict(
        run_corpus_sql(data_dir, "SELECT doc_id, quality * (2 - toxic) FROM labels")
    )
    rows = queries.quality_grades(spark, data_dir).where("held_out").collect()
    low_quality, toxic, clean = (
        [row for row in rows if grades.get(row.doc_id) == g] for g in range(3)
    )
    assert np.mean([row.keep for row in low_quality]) < 0.1
    assert np.mean([row.keep for row in toxic + clean]) > 0.98
    means = [
        np.mean([row.expected_grade for row in group])
        for group in (low_quality, toxic, clean)
    ]
    assert (np.diff(means) > 0.2).all()
