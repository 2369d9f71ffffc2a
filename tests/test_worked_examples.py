"""Test queries on small synthetic datasets against manually calculated results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from assaylake.catalog import QUERIES
from assaylake.plans.gold import REQUIRED_SILVER_COLUMNS, read_gold
from assaylake.plans.medallion import run_batch
from assaylake.quality.rules import RuleType
from assaylake.sources.tables import literal_table, table_path
from tests.support import (
    DAY,
    HEADER,
    NOON,
    SCHEMAS,
    make_change,
    csv_line,
    make_rule_entry,
    to_line_rows,
    rows_of,
    make_suite_json,
    txn,
)

DECEMBER = datetime(2023, 12, 1)
JANUARY = datetime(2024, 1, 1)
MEMO_NOT_NULL_SUITE = make_suite_json(make_rule_entry(RuleType.NOT_NULL, "memo"))
FILES = {
    1: ["h", "a", "b", "c"],
    2: ["h", "c", "", "a", "b"],
    3: ["h", "a", "b"],
    4: ["h", "d"],
    5: ["h", "d", "d", "a", "e"],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list):
        for table, rows in tables.items():
            records = [
                tuple(row.values()) if isinstance(row, dict) else row for row in rows
            ]
            path = table_path(str(tmp_path), table)
            literal_table(spark, records, SCHEMAS[table]).write.parquet(path)
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_duplicate_files_require_identical_lines_in_any_order(run):
    result_df = run("csv_resent_files", csv_lines=to_line_rows(FILES))
    actual = rows_of(result_df, "file_id", "original_file_id")
    assert actual == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)]


def test_overlap_is_attributed_to_file_that_introduced_most_shared_lines(run):
    assert rows_of(run("csv_overlapping_files", csv_lines=to_line_rows(FILES))) == [
        (1, 3, 0, None, 0),
        (2, 3, 3, 1, 3),
        (3, 2, 2, 1, 2),
        (4, 1, 0, None, 0),
        (5, 4, 3, 4, 2),
    ]


def test_schema_drift_reports_missing_extra_and_reordered_columns(run):
    renamed = HEADER.replace("amount", "sum")
    reordered = ",".join(reversed(HEADER.split(",")))
    lines = to_line_rows({1: [HEADER, "x"], 2: [f"{renamed},fee"], 3: [reordered]})
    assert rows_of(run("csv_layout_drift", csv_lines=lines)) == [
        (1, "", "", False, True, 1),
        (2, "amount", "fee,sum", False, False, 0),
        (3, "", "", True, True, 0),
    ]


def test_type_inference_spans_all_files_and_skips_malformed_lines(run):
    large_int = 2**53
    files = {
        1: [
            "fee,n,N,amount",
            f"1,{large_int},+7,x",
            f"1.0,{large_int + 1},07,x",
            "junk,junk",
        ],
        2: ["fee,note,unused", "-0.0,a,", "0,A,"],
    }
    assert rows_of(run("silver_typed_passthrough", csv_lines=to_line_rows(files))) == [
        ("N", "IntegerType", 2, 1, 7.0, 7.0, 7.0),
        ("fee", "DoubleType", 4, 2, 0.0, 1.0, 0.5),
        ("n", "LongType", 2, 2, large_int, large_int, large_int),
        ("note", "StringType", 2, 2, None, None, None),
        ("unused", "StringType", 0, 0, None, None, None),
    ]


def test_screened_run_excludes_duplicate_files_and_malformed_lines(run):
    lines = [HEADER, csv_line(1, risk_score="10"), csv_line(2, amount="1,5")]
    files = {1: lines, 2: lines, 3: [HEADER, csv_line(3, risk_score="40", amount="7")]}
    result_df = run(
        "medallion_screened_run", csv_lines=to_line_rows(files), quality_suites=[]
    )
    actual = rows_of(
        result_df,
        "label",
        "value_text",
        "silver_rows",
        "resent_files",
        "malformed_lines",
    )
    assert actual == [("Europe", "25,0000", 2, 1, 1), ("shop", "7,0000", 2, 1, 1)]


def test_quality_trend_flags_newly_failed_rule(run):
    raw_rows = [
        txn(1, memo="m"),
        txn(2, memo="m", arrived_at=DECEMBER),
        txn(3, arrived_at=DECEMBER),
    ]
    raw_rows.append(txn(4, arrived_at=JANUARY))
    result_df = run(
        "quality_run_trend",
        raw_transactions=raw_rows,
        quality_suites=[("baseline", MEMO_NOT_NULL_SUITE)],
    )
    actual = rows_of(result_df, "run_name", "percent_change", "newly_failed")
    assert actual == [
        ("2023-11", None, False),
        ("2023-12", 50.0, True),
        ("2024-01", 50.0, False),
    ]


def test_suite_change_impact_counts_each_pass_fail_combination(run):
    proposed_suite = make_suite_json(
        make_rule_entry(RuleType.IN_SET, "channel", value_set=["web"])
    )
    raw_rows = [txn(1, memo="m"), *[txn(2, memo="m", channel="app")] * 2, *[txn(3)] * 3]
    raw_rows += [txn(4, channel="app")] * 4
    suites = [("baseline", MEMO_NOT_NULL_SUITE), ("proposed", proposed_suite)]
    result_df = run(
        "suite_change_impact", raw_transactions=raw_rows, quality_suites=suites
    )
    assert rows_of(result_df) == [("Europe", 1, 2, 3, 4)]


def test_streamed_corrections_apply_latest_change_per_transaction(run):
    raw_rows = [txn(1, amount="3", timestamp=NOON - 1), txn(2, amount="9")]
    latest_change = make_change(
        2, JANUARY, 2, receiving_address="other", location_region="Asia", risk_score="5"
    )
    changes = [latest_change, make_change(1, DECEMBER, 2, amount="99"), latest_change]
    result_df = run(
        "stream_gold_corrections",
        raw_transactions=raw_rows,
        transaction_changes=changes,
    )
    actual = [row[2:4] for row in rows_of(result_df)]
    assert actual[:2] == [("Europe", "20,0000"), ("Asia", "5,0000")]
    assert actual[2:] == [("other", "10,0000"), ("shop", "3,0000")]


def test_version_history_skips_no_op_changes(run):
    changes = [
        make_change(1, DECEMBER, 1, amount="10.0"),
        make_change(2, JANUARY, 1, amount="11"),
    ]
    result_df = run(
        "silver_version_history", raw_transactions=[txn(1)], transaction_changes=changes
    )
    actual = rows_of(
        result_df, "version_no", "change_id", "valid_from", "valid_to", "amount"
    )
    assert actual == [(1, None, None, JANUARY, 10), (2, 2, JANUARY, None, 11)]


def test_risk_score_drift_compares_each_week_with_prior_weeks(run):
    raw_rows = [
        txn(1, risk_score="5"),
        txn(2, risk_score="95", timestamp=NOON + 7 * DAY),
    ]
    first_week, second_week = rows_of(
        run("risk_score_drift", raw_transactions=raw_rows)
    )
    assert first_week == ("Europe", date(2023, 11, 20), 1, None)
    # Two bins differ between the weeks, each with proportions of 2/11 versus 1/11.
    assert second_week == (
        "Europe",
        date(2023, 11, 27),
        1,
        pytest.approx(2 / 11 * math.log(2)),
    )


def test_write_metrics_count_each_violation(run):
    raw_rows = [
        txn(1, receiving_address=None, amount="none"),
        *[txn(2, location_region="0", amount="n/a")] * 2,
        txn(3, location_region=None, risk_score="-1", amount="2.5"),
    ]
    actual = rows_of(run("silver_write_metrics", raw_transactions=raw_rows))
    assert actual == [(4, 1, 2, 1, 1, 1, 2, Decimal("2.5"))]


def test_batch_reads_export_with_bom_and_multiline_fields(
    spark, tmp_path, suite_path, lake
):
    header = ",".join([*REQUIRED_SILVER_COLUMNS, "memo", "fee"])
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    csv_with_bom = f'\ufeff{header}\r\n{NOON},a,2,sale,Asia,1,"x\n""y"",",3\r\n'
    (export_dir / "1.csv").write_bytes(csv_with_bom.encode())
    (export_dir / "2.csv").write_bytes(
        f"{header}\n{NOON},b,none,sale,Asia,2,,0.5".encode()
    )
    options = {
        "input_format": "export",
        "csv_options": {"multiLine": "true", "escape": '"'},
    }
    silver_df = run_batch(
        spark, str(export_dir), suite_path, lake.root, **options
    ).silver
    assert rows_of(silver_df, "memo", "fee") == [('x\n"y",', 3.0), (None, 0.5)]
    actual = [row[2:4] for row in rows_of(read_gold(spark, lake))]
    assert actual == [("Asia", "1,5000"), ("a", "2,0000"), ("b", "0,0000")]
