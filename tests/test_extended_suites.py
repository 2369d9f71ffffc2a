"""Test tolerances, extended rule types and very large suites. All test data is synthetic."""

import logging
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assaylake.plans.medallion import run_batch
from assaylake.quality import validation
from assaylake.quality.reports import validate
from assaylake.quality.rules import Rule, RuleType, Suite
from assaylake.quality.suites import find_suite, parse_suites
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.tables import SUITE_SCHEMA, literal_table
from tests.support import (
    HEADER,
    csv_line,
    make_rule_entry,
    line_table,
    get_executed_plan,
    raw_table,
    rows_of,
    make_suite_json,
    txn,
    write_files,
)


def make_suite(spark, *entries, extended: bool = True) -> Suite:
    suites_df = literal_table(
        spark, [("suite", make_suite_json(*entries))], SUITE_SCHEMA
    )
    return find_suite(suites_df, "suite", extended)


def report(spark, values: list, *entries, kind: str = "string"):
    df = literal_table(
        spark, [(v, n % 2) for n, v in enumerate(values)], f"x {kind}, parity int"
    )
    return validation.build_table_report(df, make_suite(spark, *entries).rules)


def test_mostly_threshold_is_exact_and_ignores_nulls(spark):
    entries = [
        make_rule_entry(RuleType.IN_SET, "x", value_set=["a"], mostly=m)
        for m in (0.07, 0.0701, 0)
    ]
    entries.append(make_rule_entry(RuleType.NOT_NULL, "x", mostly=0.8))
    report_df = report(spark, ["a"] * 7 + ["b"] * 93 + [None] * 25, *entries)
    assert rows_of(
        report_df, "rule_no", "checked_count", "unexpected_count", "success"
    ) == [
        (1, 100, 93, True),
        (2, 100, 93, False),
        (3, 100, 93, True),
        (4, 125, 25, True),
    ]


def test_ranges_lengths_forbidden_values_and_uniqueness(spark):
    report_df = report(
        spark,
        ["5", "5", "5", "10", "10.5", "NaN", "😀😀", "", None, None],
        make_rule_entry(RuleType.BETWEEN, "x", min_value=5, max_value=10),
        make_rule_entry(RuleType.BETWEEN, "x", min_value=5.5),
        make_rule_entry(RuleType.LENGTH_BETWEEN, "x", min_value=1, max_value=2),
        make_rule_entry(RuleType.NOT_IN_SET, "x", value_set=[10, ""]),
        make_rule_entry(RuleType.NOT_MATCHES, "x", regex="^1"),
        make_rule_entry(RuleType.UNIQUE, "x"),
        {
            "expectation_type": RuleType.UNIQUE_TOGETHER,
            "kwargs": {"column_list": ["x", "parity"]},
        },
        make_rule_entry(RuleType.UNIQUE, "absent"),
    )
    counts = [
        row[1:] for row in rows_of(report_df, "rule_no", "unexpected_count", "success")
    ]
    assert counts == [(count, False) for count in (4, 6, 3, 2, 2, 3, 2, None)]


def test_statistics_are_exact_and_bounds_inclusive(either_spark):
    expected = {
        RuleType.ROW_COUNT: 7,
        RuleType.MEAN: 4,
        RuleType.DEVIATION: math.sqrt(12),
        RuleType.MAXIMUM: 10,
        RuleType.MINIMUM: 1,
        RuleType.MEDIAN: 3.5,
        RuleType.SUM: 24,
        RuleType.DISTINCT_COUNT: 4,
        RuleType.DISTINCT_SHARE: 4 / 6,
    }
    entries = (
        make_rule_entry(rule_type, "x", min_value=1, max_value=4)
        for rule_type in expected
    )
    actual = sorted(
        report(either_spark, [1, 1, 2, 5, 5, 10, None], *entries, kind="int").collect()
    )
    assert [row.observed_value for row in actual] == pytest.approx(
        list(expected.values())
    )
    assert [row.success for row in actual] == [
        1 <= value <= 4 for value in expected.values()
    ]


def test_statistics_and_uniqueness_are_evaluated_per_file(spark):
    files = {1: ["x", "1", "1", "4"], 2: ["x", "1", "?"], 3: ["x"]}
    deliveries = Deliveries.of(line_table(spark, files))
    suite = make_suite(
        spark,
        make_rule_entry(RuleType.UNIQUE, "x"),
        make_rule_entry(RuleType.MEDIAN, "x", max_value=1),
    )
    report_df = validation.build_delivery_report(deliveries, suite.rules, per_file=True)
    assert rows_of(report_df, "rule_no", "file_id", "success") == [
        *[(1, 1, False), (1, 2, True), (1, 3, True)],
        *[(2, 1, True), (2, 2, True), (2, 3, False)],
    ]


@pytest.mark.parametrize(
    ("faulty", "problem"),
    [
        (make_rule_entry("expect_magic", "x"), "rule 1 (expect_magic): unknown type"),
        (7, "rule 1 (None): unknown type"),
        (
            make_rule_entry(RuleType.BETWEEN, "x"),
            "missing argument min_value or max_value",
        ),
        (
            make_rule_entry(RuleType.MEAN, "x", min_value="low"),
            "invalid argument min_value",
        ),
        (make_rule_entry(RuleType.NOT_NULL, "x", mostly=90), "invalid argument mostly"),
        (make_rule_entry(RuleType.NOT_MATCHES, "x", regex="("), "invalid regex"),
    ],
)
def test_invalid_rule_is_reported(spark, faulty, problem):
    (message,) = make_suite(spark, faulty).problems
    assert message.endswith(problem)


@pytest.mark.parametrize(
    ("extended", "ignored"), [(True, "owner"), (False, "mostly,owner")]
)
def test_ignored_arguments_are_reported_by_name(spark, lake, caplog, extended, ignored):
    rule = make_rule_entry(RuleType.NOT_NULL, "memo", mostly=0.5, owner="ops")
    suite = make_suite(spark, rule, extended=extended)
    subject = validation.Subject.of_table(
        raw_table(spark, txn(1), txn(2, memo="m")), suite.rules
    )
    with caplog.at_level(logging.WARNING):
        result = validate(subject, suite, lake.quality, "run")
    assert result.success == extended and "owner" in caplog.text
    assert rows_of(result.report, "ignored_arguments") == [(ignored,)]


def test_batch_run_quarantines_rows_failing_extended_rules(
    spark, tmp_path, suite_path, lake
):
    Path(suite_path).write_text(
        make_suite_json(make_rule_entry(RuleType.BETWEEN, "amount", min_value=0))
    )
    lines = [HEADER, csv_line(1), csv_line(2, amount="-1")]
    landing_dir = write_files(tmp_path / "in", {"a.csv": lines})
    run_batch(
        spark, landing_dir, suite_path, lake.root, "quarantine", extended_rules=True
    )
    quarantine_df = spark.read.parquet(lake.quarantine)
    assert rows_of(quarantine_df, "txn_id", "reasons") == [("2", "amount_range")]


def test_large_invalid_suite_does_not_affect_other_suites(spark):
    json_by_suite = {
        "broken": make_suite_json(
            *[make_rule_entry("expect_magic", "amount")] * 20_000
        ),
        "good": make_suite_json(make_rule_entry(RuleType.NOT_NULL, "amount")),
    }
    suites = parse_suites(
        literal_table(spark, list(json_by_suite.items()), SUITE_SCHEMA)
    )
    assert suites[0].problems[1] == "further faulty rules: 19999"
    results_df = validation.evaluate_suites(raw_table(spark, txn(1)), suites)
    assert rows_of(results_df, "suite_name", "success") == [
        ("broken", False),
        ("good", True),
    ]


def test_evaluates_all_rules_when_per_scan_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(validation, "_RULES_PER_SCAN", 2)
    rules = tuple(Rule(RuleType.IN_SET, "amount", (str(n),)) for n in range(7, 12))
    raw_df = raw_table(spark, txn(1))
    expected = [False, False, False, True, False]
    actual = rows_of(validation.build_table_report(raw_df, rules), "rule_no", "success")
    assert actual == list(enumerate(expected, start=1))
    assert list(validation.evaluate_rules(raw_df, rules).values()) == expected
    unexpected_df = validation.count_unexpected_values(raw_df, [Suite("long", rules)])
    assert rows_of(unexpected_df, "rule_no", "value_text") == [
        (no, "10") for no in (1, 2, 3, 5)
    ]


def test_fully_invalid_column_reports_most_frequent_values(spark, lake):
    df = spark.range(200_001).select(
        (F.col("id") % 200_000 + 5).cast("string").alias("x")
    )
    suite = Suite("letters", (Rule(RuleType.MATCHES, "x", ("[a-z]",)),))
    result = validate(
        validation.Subject.of_table(df, suite.rules), suite, lake.quality, "run"
    )
    assert result.report.first().examples == ["5", "10", "100", "1000", "10000"]
    assert "ObjectHashAggregate" not in get_executed_plan(
        validation.build_table_report(df, suite.rules)
    )
