"""Tests for quality suites, reports and monitoring. Invalid suites and unsafe values are synthetic."""

import logging
import math
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from assaylake.quality import monitoring, queries, validation
from assaylake.quality.reports import new_run_name, publish_report, validate
from assaylake.quality.rules import REGION_RULE, Rule, RuleType, Suite, standard_checks
from assaylake.quality.suites import load_suite, parse_suites
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.tables import read_raw, read_suites
from assaylake.statements import load_statement
from tests.support import (
    make_rule_entry,
    line_table,
    raw_table,
    rows_of,
    run_sql,
    make_suite_json,
    txn,
)


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        (
            make_suite_json(make_rule_entry("expect_magic", "a")),
            "rule 1 (expect_magic): unknown type",
        ),
        (
            make_suite_json(make_rule_entry(RuleType.IN_SET, "a")),
            f"rule 1 ({RuleType.IN_SET}): missing argument",
        ),
        (
            make_suite_json(make_rule_entry(RuleType.MATCHES, "a", regex="(")),
            "invalid regex",
        ),
        ('{"expectations": [', "not a JSON object"),
    ],
)
def test_invalid_suite_reports_error(spark, suite_path, text, problem):
    Path(suite_path).write_text(text)
    suite = load_suite(spark, suite_path)
    assert not suite.usable and not suite.rules
    assert problem in suite.problems[0]


def test_missing_suite_fails_and_empty_suite_passes(spark, lake, caplog):
    report = validation.build_table_report(raw_table(spark, txn(1)), [])
    missing_suite = load_suite(spark, lake.table("absent.json"))
    assert not publish_report(report, missing_suite, lake.quality, "first").success
    assert [record.levelno for record in caplog.records] == [logging.CRITICAL]
    assert publish_report(report, Suite("empty"), lake.quality, "second").success


def test_reports_are_stored_per_run_and_rendered_as_escaped_html(spark, lake):
    regions = ["Asia", None, "0", "0", "<script>"]
    raw_df = raw_table(spark, *(txn(1, location_region=region) for region in regions))
    suite = Suite("regions", (REGION_RULE,))
    run_names = [new_run_name(), "again"]
    for name in run_names:
        result = validate(
            validation.Subject.of_table(raw_df, suite.rules), suite, lake.quality, name
        )
    history_df = spark.read.parquet(f"{lake.quality}/rules")
    metric_columns = (
        "unexpected_percent_total",
        "unexpected_percent_nonmissing",
        "examples",
    )
    assert rows_of(history_df, *metric_columns) == [(60.0, 75.0, ["0", "<script>"])] * 2
    assert {row.run_name for row in history_df.collect()} == set(run_names)
    assert re.match(r"run_\d{8}_\d{6}", run_names[0])
    html = Path(result.page).read_text()
    assert (
        "regions failed" in html and "&lt;script&gt;" in html and "<script>" not in html
    )
    assert "South America" in html


def test_evaluate_rules_matches_full_report(spark, data_dir):
    raw_df = read_raw(spark, data_dir)
    suites = parse_suites(read_suites(spark, data_dir))
    rules = list({rule for suite in suites for rule in suite.rules})
    report = rows_of(validation.build_table_report(raw_df, rules), "rule_no", "success")
    assert validation.evaluate_rules(raw_df, rules) == {
        rules[rule_no - 1]: ok for rule_no, ok in report
    }


def test_column_missing_from_one_file_fails_exists_rule_but_still_has_counts(spark):
    files = {1: ["location_region", "0", "Asia"], 2: ["region_name", "Asia"]}
    rules = [
        Rule(RuleType.EXISTS, "location_region"),
        REGION_RULE,
        Rule(RuleType.NOT_NULL, "fee"),
    ]
    report = validation.build_delivery_report(
        Deliveries.of(line_table(spark, files)), rules
    )
    metrics = rows_of(report, "rule_no", "missing_count", "unexpected_count", "success")
    assert metrics == [(1, None, None, False), (2, 1, 1, False), (3, None, None, False)]


def test_rerun_overwrites_day_and_recomputes_later_alerts(spark, lake):
    def record_day(day, *regions):
        arrived_at = datetime(2024, 1, day)
        raw_df = raw_table(
            spark, *(txn(1, location_region=r, arrived_at=arrived_at) for r in regions)
        )
        counts_df = monitoring.count_daily_violations(raw_df, standard_checks())
        history_df = monitoring.record_history(counts_df, lake.quality)
        return rows_of(
            history_df.where("rule_name = 'region_invalid'"), "arrival_date", "is_alert"
        )

    record_day(1, "Asia")
    assert record_day(2, "0", "Asia") == [
        (date(2024, 1, 1), False),
        (date(2024, 1, 2), True),
    ]
    assert record_day(1, "0", "Asia") == [
        (date(2024, 1, 1), False),
        (date(2024, 1, 2), False),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_sampled_rates_are_deterministic_and_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = run_sql(folder, load_statement("silver_write_metrics"))
    counts = {
        name: value
        for (name, _), value in zip(exact.columns, exact.rows[0], strict=True)
    }
    estimates = rows_of(queries.sampled_quality_estimate(spark, folder))
    assert [row[0] for row in estimates] == sorted(standard_checks())
    for rule, total, sample_size, rate in estimates:
        exact_rate = counts[rule] / total
        assert total == counts["rows_written"]
        assert abs(sample_size - total / 10) <= 4 * math.sqrt(total / 10)
        assert abs(rate - exact_rate) <= 4 * math.sqrt(
            exact_rate * (1 - exact_rate) / sample_size
        )

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    assert (
        rows_of(queries.sampled_quality_estimate(small_split_session, folder))
        == estimates
    )


def test_sampled_rate_is_null_for_empty_table(spark, empty_dir):
    estimates_df = queries.sampled_quality_estimate(spark, empty_dir)
    assert rows_of(estimates_df.drop("rule_name")) == [(0, 0, None)] * 4
