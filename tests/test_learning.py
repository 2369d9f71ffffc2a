"""Evaluate models on held-out rows. Injected anomalies are synthetic."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from assaylake.learning import anomalies, fraud, imputation, queries, suggestion
from assaylake.learning.queries import TRAINING_CUTOFF
from assaylake.operators.cleaning import clean
from assaylake.quality.rules import BASIC_TYPES, VALID_REGIONS, RuleType
from assaylake.quality.suites import load_suite
from assaylake.quality.validation import build_delivery_report
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.tables import (
    literal_table,
    read_lines,
    read_raw,
    read_reviews,
    table_path,
)
from assaylake.statements import load_statement
from tests.support import SCHEMAS, line_table, raw_table, rows_of, run_sql, txn

DELIVERED_SUBQUERY = (
    f"(FROM ({load_statement('transaction_versions')}) WHERE change_id IS NULL)"
)
IS_BEFORE_CUTOFF = f"arrived_at < '{TRAINING_CUTOFF}'"
HAS_SCORE = (
    "(raw_risk_score IS NOT NULL AND NOT risk_format AND risk_score IS NOT NULL)"
)
HAS_REGION = "(NOT region_null AND NOT region_invalid)"


def query_delivered_rows(dataset_dir: str, columns: str, condition: str) -> list[tuple]:
    return run_sql(
        dataset_dir, f"SELECT {columns} FROM {DELIVERED_SUBQUERY} WHERE {condition}"
    ).rows


def rule_signatures(rules) -> list[tuple]:
    return [(rule.type, rule.column, rule.arguments) for rule in rules]


def metrics(lake) -> dict:
    return json.loads(Path(lake.root, "metrics.json").read_text())


def pairwise_auc(scores: list[float], labels: list[bool]) -> float:
    values = np.array(scores, dtype=float)
    is_positive = np.array(labels)
    return (np.sign(values[is_positive, None] - values[~is_positive]).mean() + 1) / 2


def test_risk_score_imputation_outperforms_mean_baseline(spark, data_dir, lake):
    imputed_df = imputation.impute_risk_scores(
        read_raw(spark, data_dir), TRAINING_CUTOFF, lake.root
    )
    test_rows = (
        imputed_df.where("row_role = 'test'")
        .select("known_score", "predicted_score")
        .collect()
    )
    y_true, y_pred = np.array(test_rows, dtype=float).T
    [(train_mean,)] = query_delivered_rows(
        data_dir, "avg(risk_score)", f"{IS_BEFORE_CUTOFF} AND {HAS_SCORE}"
    )
    rmse = np.sqrt(np.mean((y_true - y_pred) ** 2))
    assert rmse <= 0.8 * np.sqrt(np.mean((y_true - train_mean) ** 2))
    assert metrics(lake)["test_rmse"] == pytest.approx(rmse)


def test_region_imputation_doubles_mode_baseline_accuracy(spark, data_dir, lake):
    imputed_df = imputation.impute_regions(
        read_raw(spark, data_dir), TRAINING_CUTOFF, lake.root
    )
    test_rows = (
        imputed_df.where("row_role = 'test'")
        .select("known_region", "predicted_region")
        .collect()
    )
    y_true, y_pred = np.array(test_rows).T
    [(train_mode,)] = query_delivered_rows(
        data_dir, "mode(location_region)", f"{IS_BEFORE_CUTOFF} AND {HAS_REGION}"
    )
    assert np.mean(y_true == y_pred) >= 2 * np.mean(y_true == train_mode)
    assert metrics(lake)["test_accuracy"] == pytest.approx(np.mean(y_true == y_pred))


def test_fraud_model_holdout_auc_exceeds_risk_score_baseline(spark, data_root, lake):
    dataset_dir = str(data_root / "sf0.1")
    raw_df = read_raw(spark, dataset_dir)
    reviews_df = read_reviews(spark, dataset_dir)
    labeled_rows = (
        fraud.score_fraud(raw_df, reviews_df, TRAINING_CUTOFF, lake.root)
        .dropna()
        .collect()
    )
    txn_ids, labels, probabilities = zip(*labeled_rows, strict=True)
    risk_scores = dict(
        query_delivered_rows(
            dataset_dir, "txn_id, coalesce(risk_score, 0)", f"NOT {IS_BEFORE_CUTOFF}"
        )
    )
    auc = pairwise_auc(probabilities, labels)
    assert len(labeled_rows) >= 1000 and auc >= 0.8
    assert auc > pairwise_auc([risk_scores[txn_id] for txn_id in txn_ids], labels)
    assert metrics(lake)["model_auc"] == pytest.approx(auc, abs=1e-3)


def test_latest_verdicts_ignore_nulls_and_resolve_ties_as_fraud(spark):
    early = TRAINING_CUTOFF
    late = TRAINING_CUTOFF.replace(day=2)
    reviews = [(1, early, True), (1, late, False), (2, early, True), (2, late, None)]
    reviews += [(3, late, False), (3, late, True), (4, late, None)]
    verdicts_df = fraud.get_latest_verdicts(
        literal_table(spark, reviews, SCHEMAS["fraud_reviews"])
    )
    assert rows_of(verdicts_df) == [(1, False), (2, True), (3, True)]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "trains", "is_valid"),
    [
        (
            queries.risk_score_imputation,
            f"{IS_BEFORE_CUTOFF} AND {HAS_SCORE}",
            lambda x: 0 <= x <= 100,
        ),
        (
            queries.region_imputation,
            f"{IS_BEFORE_CUTOFF} AND {HAS_REGION}",
            lambda x: x in VALID_REGIONS,
        ),
        (queries.fraud_review_classifier, IS_BEFORE_CUTOFF, lambda x: 0 <= x <= 1),
    ],
    ids=["score", "region", "fraud"],
)
def test_all_non_training_rows_get_valid_predictions(
    spark, request, folder, query, trains, is_valid
):
    folder = request.getfixturevalue(folder)
    predictions = rows_of(query(spark, folder))
    assert [row[:1] for row in predictions] == query_delivered_rows(
        folder, "txn_id", f"NOT ({trains})"
    )
    assert all(is_valid(row[-1]) for row in predictions)


def test_fraud_model_handles_single_class_training_data(spark, lake):
    raw_df = raw_table(spark, txn(1), txn(2, arrived_at=TRAINING_CUTOFF))
    reviews_df = literal_table(
        spark, [(1, TRAINING_CUTOFF, False)], SCHEMAS["fraud_reviews"]
    )
    assert rows_of(
        fraud.score_fraud(raw_df, reviews_df, TRAINING_CUTOFF, lake.root)
    ) == [(2, None, 0.0)]


def test_injected_outliers_that_pass_validation_score_above_normal_rows(
    spark, data_dir
):
    silver_df = clean(read_raw(spark, data_dir))
    is_holdout = F.col("txn_id") % 10 == 0
    model = anomalies.fit_anomaly_model(silver_df.where(~is_holdout))
    normal_df = silver_df.where(is_holdout)
    outliers_df = normal_df.where("amount > 1").withColumn(
        "amount", F.col("amount") * 10_000
    )
    labeled_df = normal_df.withColumn("odd", F.lit(False)).union(
        outliers_df.withColumn("odd", F.lit(True))
    )
    scored_rows = anomalies.score_anomalies(labeled_df, model).collect()
    assert (
        pairwise_auc(
            [row.anomaly_score for row in scored_rows], [row.odd for row in scored_rows]
        )
        > 0.9
    )
    assert (
        np.mean(
            [row.main_reason == "amount_for_type" for row in scored_rows if row.odd]
        )
        > 0.9
    )


def test_rows_with_unseen_type_channel_or_prefix_rank_in_top_one_percent(
    spark, data_dir, tmp_path
):
    raw_df = read_raw(spark, data_dir)
    least_anomalous = (
        queries.transaction_anomaly_scores(spark, data_dir)
        .orderBy("anomaly_score")
        .first()
    )
    base_row = raw_df.where(F.col("txn_id") == least_anomalous.txn_id).first().asDict()
    unseen_values = {
        -1: {"transaction_type": "wire"},
        -2: {"channel": "telex"},
        -3: {"ip_prefix": "6.66"},
    }
    injected_df = raw_table(
        spark,
        *(
            base_row | overrides | {"txn_id": n}
            for n, overrides in unseen_values.items()
        ),
    )
    raw_df.unionByName(injected_df).write.parquet(
        table_path(str(tmp_path), "raw_transactions")
    )
    scored_df = queries.transaction_anomaly_scores(spark, str(tmp_path))
    top_anomalies = scored_df.orderBy(F.desc("anomaly_score")).take(
        raw_df.count() // 100
    )
    assert set(unseen_values) <= {row.txn_id for row in top_anomalies}


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_row_gets_an_anomaly_score(spark, request, folder):
    folder = request.getfixturevalue(folder)
    scores = rows_of(
        queries.transaction_anomaly_scores(spark, folder), "txn_id", "anomaly_score"
    )
    assert [row[:1] for row in scores] == rows_of(read_raw(spark, folder), "txn_id")
    assert all(score >= 0 for _, score in scores)


def test_suggested_suite_round_trips_and_generalizes_to_holdout_files(
    spark, data_dir, suite_path
):
    lines_df = read_lines(spark, data_dir)
    is_holdout = F.col("file_id") % 3 == 0
    suggestions = suggestion.suggest_rules(Deliveries.of(lines_df.where(~is_holdout)))
    rules = tuple(proposal.rule for proposal in suggestions)
    assert (
        RuleType.IN_SET,
        "location_region",
        tuple(sorted(VALID_REGIONS)),
    ) in rule_signatures(rules)
    assert {rule.type for rule in rules} == set(BASIC_TYPES)

    Path(suite_path).write_text(suggestion.suite_to_json("draft", rules))
    assert load_suite(spark, suite_path, extended=True).rules == rules
    holdout_df = lines_df.where(is_holdout)
    report = build_delivery_report(Deliveries.of(holdout_df), rules).collect()
    assert [row for row in report if not row.success] == []
    assert 0 < max(row.unexpected_percent_nonmissing or 0 for row in report) < 10

    corrupted_df = holdout_df.withColumn(
        "line", F.replace("line", F.lit("Europe"), F.lit("EU"))
    )
    failures_df = build_delivery_report(Deliveries.of(corrupted_df), rules).where(
        "not success"
    )
    failed_rules = rows_of(failures_df, "expectation_type", "column_name")
    assert failed_rules == [(RuleType.IN_SET, "location_region")]


def test_suggested_value_set_includes_all_equally_frequent_categories(spark):
    categories = tuple(f"branch{letter}" for letter in "abcdefghijklmnopqrstu")
    lines_df = line_table(spark, {1: ["branch", *categories * 9]})
    suggestions = suggestion.suggest_rules(Deliveries.of(lines_df))
    assert (RuleType.IN_SET, "branch", categories) in rule_signatures(
        proposal.rule for proposal in suggestions
    )


def test_suggested_types_match_patterns_and_exclude_placeholders(spark):
    lines = [f'{n},none,"10,{n}"' if n < 5 else f"{n},{n}.5,10.{n}" for n in range(99)]
    deliveries = Deliveries.of(line_table(spark, {1: ["id,score,prefix", *lines]}))
    rules = [proposal.rule for proposal in suggestion.suggest_rules(deliveries)]
    widest_types = {
        rule.column: rule.arguments[-1]
        for rule in rules
        if rule.type is RuleType.HAS_TYPE
    }
    assert widest_types == {
        "id": "LongType",
        "score": "DoubleType",
        "prefix": "StringType",
    }
    assert (RuleType.MATCHES, "score", (r"^([0-9]+\.[0-9]+)$",)) in rule_signatures(
        rules
    )


def test_empty_input_produces_no_suggestions(spark, empty_dir):
    assert queries.suite_suggestion(spark, empty_dir).isEmpty()
