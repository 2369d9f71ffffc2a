"""Regression tests for the physical plan properties that keep jobs fast on large tables."""

import re
from datetime import date, datetime

import pytest

from assaylake.learning import anomalies
from assaylake.operators.arrivals import list_arrival_periods
from assaylake.operators.cleaning import clean
from assaylake.plans import gold
from assaylake.plans.silver import sales_between
from assaylake.plans.upsert import KeyedSilver
from assaylake.quality.suites import find_suite
from assaylake.quality.validation import build_table_report
from assaylake.sources.deliveries import Deliveries, cast_integer_columns
from assaylake.sources.tables import read_lines, read_raw, read_suites, write_table
from tests.support import make_change, change_table, get_executed_plan, raw_table, txn

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session whose plans are final before execution (no AQE) and printed in full."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def silver(session, lake):
    return write_table(clean(raw_table(session, txn(1))), lake.silver, "data_transacao")


def get_max_codegen_method_size(df, capsys) -> int:
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_mean_risk_prunes_columns_and_partially_aggregates_before_shuffle(silver):
    plan = get_executed_plan(gold.mean_risk_by_region(silver))
    assert "ReadSchema: struct<location_region:string,risk_score:decimal(38,4)>" in plan
    assert re.search(r"Exchange.*\n.*partial_try_avg", plan)


def test_top_sales_pushes_down_filter_and_applies_group_limit_before_shuffle(silver):
    plan = get_executed_plan(gold.top_sales(gold.latest_sales(silver)))
    assert "EqualTo(transaction_type,sale)" in plan and "memo" not in plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 1


def test_date_range_filter_prunes_partitions(silver):
    plan = get_executed_plan(
        sales_between(silver, date(2023, 11, 20), date(2023, 11, 26))
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 2023-11-20[^]]*<= 2023-11-26", plan)


def test_incremental_load_scans_only_rows_in_its_period(session, lake):
    for month in (1, 2, 3):
        rows = (
            txn(month * 100 + n, arrived_at=datetime(2024, month, 1)) for n in range(10)
        )
        raw_table(session, *rows).coalesce(1).write.parquet(lake.root, mode="append")
    raw_df = session.read.parquet(lake.root)
    february_df = list_arrival_periods(raw_df)[1].rows_of(raw_df)
    assert len(february_df.collect()) == 10
    scan = february_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 10


def test_wide_suite_runs_in_a_single_scan(session, data_dir):
    rules = find_suite(read_suites(session, data_dir), "wide").rules
    assert len(rules) > 20
    assert (
        get_executed_plan(build_table_report(read_raw(session, data_dir), rules)).count(
            "FileScan"
        )
        == 1
    )


def test_csv_to_silver_avoids_shuffle_and_splits_lines_once(session, data_dir, capsys):
    cleaned_df = clean(
        cast_integer_columns(Deliveries.of(read_lines(session, data_dir)).text_table())
    )
    plan = get_executed_plan(cleaned_df)
    assert " Exchange" not in plan and "Python" not in plan
    assert plan.count("split(line") <= 1
    assert get_max_codegen_method_size(cleaned_df, capsys) < JIT_METHOD_SIZE_LIMIT


def test_anomaly_scoring_avoids_shuffle(session, data_dir, capsys):
    df = clean(read_raw(session, data_dir))
    scored_df = anomalies.score_anomalies(df, anomalies.fit_anomaly_model(df)).select(
        "anomaly_score"
    )
    assert " Exchange" not in get_executed_plan(scored_df)
    assert get_max_codegen_method_size(scored_df, capsys) < JIT_METHOD_SIZE_LIMIT


def test_keyed_silver_read_avoids_shuffle_and_sort(session, lake):
    keyed_silver = KeyedSilver(session, lake.silver)
    keyed_silver.load(raw_table(session, *(txn(n) for n in range(5000))))
    keyed_silver.merge(
        change_table(session, make_change(1, datetime(2024, 1, 1), 1)), "one change"
    )
    plan = get_executed_plan(keyed_silver.read())
    assert "ShuffledHashJoin" in plan and "Exchange" not in plan and "Sort" not in plan
