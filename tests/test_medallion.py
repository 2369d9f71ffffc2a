"""End-to-end tests of the batch job. All input files, including corrupt ones, are synthetic."""

import logging
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from assaylake.plans import dashboard
from assaylake.plans.gold import REQUIRED_SILVER_COLUMNS, read_gold
from assaylake.plans.medallion import Run, run_batch
from assaylake.plans.queries import silver_preview
from assaylake.quality.rules import RuleType
from assaylake.sources.files import MissingInputError
from assaylake.sources.tables import write_table
from assaylake.statements import load_statement
from tests.support import (
    HEADER,
    NOON,
    csv_line,
    make_rule_entry,
    parquet_files,
    raw_table,
    rows_of,
    run_sql,
    stop,
    make_suite_json,
    txn,
    write_files,
)

VALID_LINES = [
    HEADER,
    csv_line(
        1, receiving_address="a", amount="900", timestamp=NOON - 1, risk_score="1"
    ),
    csv_line(2, receiving_address="a", amount="9", risk_score="2"),
    csv_line(3, receiving_address="b", amount="10.5", risk_score="2"),
]
DIRTY_LINES = [
    HEADER,
    csv_line(
        4, receiving_address="c", amount="100", location_region="0", risk_score="none"
    ),
    csv_line(5, receiving_address="d", amount="1", location_region="Asia"),
]


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(
        tmp_path / "in", {"good.csv": VALID_LINES, "dirty.csv": DIRTY_LINES}
    )


def read_gold_values(spark, lake) -> list[tuple]:
    return [row[2:4] for row in rows_of(read_gold(spark, lake))]


def test_failed_rules_are_logged_without_dropping_rows(
    spark, landing, suite_path, lake, caplog
):
    for _ in range(2):
        result = run_batch(spark, landing, suite_path, lake.root)
    assert not result.quality.success and not result.failed
    assert logging.CRITICAL in [record.levelno for record in caplog.records]
    assert rows_of(result.silver, "txn_id") == [(1,), (2,), (3,), (4,), (5,)]
    expected_risk = [("Asia", "20,0000"), ("Europe", "1,6667"), ("0", "0,0000")]
    assert read_gold_values(spark, lake) == [
        *expected_risk,
        ("c", "100,0000"),
        ("b", "10,5000"),
        ("a", "9,0000"),
    ]
    for table_path in (lake.risk_by_region, lake.top_sales):
        (parquet_file,) = parquet_files(table_path)
        assert pq.read_table(parquet_file)["rank_no"].to_pylist() == [1, 2, 3]


def test_severity_fail_rejects_only_invalid_files(spark, landing, suite_path, lake):
    result = run_batch(spark, landing, suite_path, lake.root, "fail")
    assert result.failed
    assert rows_of(result.silver, "txn_id") == [(1,), (2,), (3,)]
    failures = (
        spark.read.parquet(f"{lake.quality}/files").where("not success").collect()
    )
    assert {Path(row.file_id).name for row in failures} == {"dirty.csv"}


def test_severity_quarantine_stores_invalid_rows_unchanged(
    spark, landing, suite_path, lake
):
    result = run_batch(spark, landing, suite_path, lake.root, "quarantine")
    assert not result.failed
    assert rows_of(result.silver, "txn_id") == [(1,), (2,), (3,), (5,)]
    quarantined = rows_of(
        spark.read.parquet(lake.quarantine), "txn_id", "risk_score", "reasons"
    )
    assert quarantined == [("4", "none", "location_region_invalid,risk_score_format")]


@pytest.mark.parametrize("severity", ["fail", "quarantine"])
def test_strict_run_with_missing_suite_leaves_tables_unchanged(
    spark, landing, lake, severity
):
    write_table(raw_table(spark, txn(9)), lake.silver)
    result = run_batch(spark, landing, lake.table("absent.json"), lake.root, severity)
    assert result.failed and result.silver is None
    assert rows_of(spark.read.parquet(lake.silver), "txn_id") == [(9,)]


def test_export_without_ids_preserves_its_schema(spark, tmp_path, suite_path, lake):
    lines = [
        "timestamp,receiving_address,amount,transaction_type,location_region,ip_prefix,"
        "risk_score,logins",
        *(f"{NOON},a,{n},sale,Asia,172.10,{n}.5,{n}" for n in (1, 3, 2)),
    ]
    export_dir = write_files(tmp_path / "export", {"all.csv": lines})
    result = run_batch(
        spark, export_dir, suite_path, lake.root, "fail", input_format="export"
    )
    assert result.quality.success and not result.failed
    assert result.silver.columns == [
        *lines[0].split(","),
        "data_transacao",
        "hora_transacao",
    ]
    first_row = rows_of(result.silver, "logins", "ip_prefix", "risk_score")[0]
    assert first_row == (1, "172.10", Decimal("1.5"))
    assert read_gold_values(spark, lake) == [("Asia", "2,5000"), ("a", "3,0000")]


def test_severity_fail_rejects_entire_export(spark, landing, suite_path, lake):
    assert run_batch(
        spark, landing, suite_path, lake.root, "fail", input_format="export"
    ).failed
    assert [path.name for path in Path(lake.root).iterdir()] == ["quality"]


def test_restart_with_new_rows_overwrites_complete_and_partial_tables(spark, lake):
    def simulate_partial_write(table_path):
        Path(table_path).mkdir(parents=True)
        Path(table_path, "part-0.parquet").write_text("cut off")

    simulate_partial_write(lake.silver)
    with pytest.raises(InterruptedError):
        Run(lake, "monday", on_stored=stop).build_layers(raw_table(spark, txn(1)))
    simulate_partial_write(lake.risk_by_region)

    extended_df = raw_table(spark, txn(1), txn(2), txn(3, amount="7"))
    assert rows_of(Run(lake, "monday").build_layers(extended_df), "txn_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert read_gold_values(spark, lake) == [("Europe", "20,0000"), ("shop", "7,0000")]


@pytest.mark.parametrize("input_format", ["csv", "export"])
def test_file_missing_required_columns_leaves_silver_unchanged(
    spark, tmp_path, suite_path, lake, input_format
):
    write_table(raw_table(spark, txn(9)), lake.silver)
    input_dir = write_files(tmp_path / "wrong", {"other.csv": ["foo,bar", "1,2"]})
    with pytest.raises(
        MissingInputError, match="lacks the columns timestamp, receiving_address"
    ):
        run_batch(spark, input_dir, suite_path, lake.root, input_format=input_format)
    assert rows_of(spark.read.parquet(lake.silver), "txn_id") == [(9,)]


def test_subsequent_run_clears_stale_quarantine(spark, landing, suite_path, lake):
    for severity, num_quarantined in ("quarantine", 1), ("warn", 0):
        silver_df = run_batch(spark, landing, suite_path, lake.root, severity).silver
        assert (spark.read.parquet(lake.quarantine).count(), silver_df.count()) == (
            num_quarantined,
            5 - num_quarantined,
        )


def test_quarantine_and_report_validate_the_same_raw_values(
    spark, tmp_path, suite_path, lake
):
    validated_columns = ("timestamp", "txn_id", "Amount")
    Path(suite_path).write_text(
        make_suite_json(
            *(
                make_rule_entry(RuleType.MATCHES, column, regex="^[0-9]+$")
                for column in validated_columns
            )
        )
    )
    lines = [
        csv_line(1),
        csv_line(2, timestamp="yesterday"),
        csv_line("+3", timestamp=" 5"),
    ]
    file_lines = [
        f"{HEADER},Amount",
        *(f"{line},1" for line in lines),
        f"{csv_line(4)},one",
    ]
    result = run_batch(
        spark,
        write_files(tmp_path / "in", {"a.csv": file_lines}),
        suite_path,
        lake.root,
        "quarantine",
    )
    assert rows_of(result.quality.report, "rule_no", "unexpected_count") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert rows_of(
        spark.read.parquet(lake.quarantine), "txn_id", "timestamp", "reasons"
    ) == [
        ("+3", " 5", "timestamp_format,txn_id_format"),
        ("2", "yesterday", "timestamp_format"),
        ("4", str(NOON), "Amount_format"),
    ]
    assert rows_of(result.silver, "txn_id", "timestamp") == [(1, NOON)]


def test_wide_file_columns_are_preserved_and_validated(
    spark, tmp_path, suite_path, lake
):
    extra_columns = [f"extra_{index:03d}" for index in range(600)]
    Path(suite_path).write_text(
        make_suite_json(
            make_rule_entry(RuleType.IN_SET, extra_columns[-1], value_set=["ok"])
        )
    )
    lines = [
        f"{csv_line(n)}{',' * 600}{last_value}"
        for n, last_value in [(1, "ok"), (2, "bad")]
    ]
    input_dir = write_files(
        tmp_path / "in", {"wide.csv": [",".join([HEADER, *extra_columns]), *lines]}
    )
    silver_df = run_batch(spark, input_dir, suite_path, lake.root, "quarantine").silver
    assert set(extra_columns) < set(silver_df.columns)
    assert rows_of(silver_df, "txn_id", extra_columns[-1]) == [(1, "ok")]
    assert rows_of(spark.read.parquet(lake.quarantine), "reasons") == [
        ("extra_599_invalid",)
    ]


def test_silver_includes_source_columns_with_inferred_types(
    spark, tmp_path, suite_path, lake
):
    header = ",".join(REQUIRED_SILVER_COLUMNS)
    line = f"{NOON},shop,1,sale,Asia,2"
    files = {
        "1.csv": [f"{header},fee,logins,code", f"{line},1,7,007"],
        "2.csv": [f"{header},code,fee", f"{line},x,0.5"],
    }
    silver_df = run_batch(
        spark, write_files(tmp_path / "in", files), suite_path, lake.root
    ).silver
    generated_columns = "file_id", "line_no", "data_transacao", "hora_transacao"
    extra_columns_df = silver_df.drop(*REQUIRED_SILVER_COLUMNS, *generated_columns)
    assert extra_columns_df.dtypes == [
        ("code", "string"),
        ("fee", "double"),
        ("logins", "int"),
    ]
    assert rows_of(extra_columns_df) == [("007", 1.0, 7), ("x", 0.5, None)]


def test_new_run_does_not_reuse_silver_from_interrupted_run(spark, lake):
    with pytest.raises(InterruptedError):
        Run(lake, "monday", on_stored=stop).build_layers(raw_table(spark, txn(1)))
    assert rows_of(
        Run(lake, "tuesday").build_layers(raw_table(spark, txn(2))), "txn_id"
    ) == [(2,)]


@pytest.mark.parametrize("input_format", ["csv", "export"])
def test_empty_landing_directory_raises_missing_input_error(
    spark, tmp_path, suite_path, lake, input_format
):
    input_dir = write_files(tmp_path / "empty", {})
    with pytest.raises(MissingInputError):
        run_batch(spark, input_dir, suite_path, lake.root, input_format=input_format)
    assert not Path(lake.root).exists()


def test_regions_with_null_mean_rank_last_without_failing_the_run(spark, lake):
    scores = [
        ("Asia", "9" * 34),
        ("Asia", "9" * 34),
        ("Africa", "1e30"),
        (None, "?"),
        ("Z", "-1"),
    ]
    rows = (
        txn(1, location_region=region, risk_score=score) for region, score in scores
    )
    Run(lake).build_layers(raw_table(spark, *rows))
    expected = [("Z", "-1,0000"), ("Africa", None), ("Asia", None), (None, None)]
    assert read_gold_values(spark, lake)[:4] == expected


def test_layer_status_reports_all_layers_when_one_is_unreadable(spark, lake, caplog):
    write_table(raw_table(spark, txn(1)), lake.silver)
    write_table(raw_table(spark), lake.top_sales)
    write_files(Path(lake.quarantine), {"part-0.parquet": ["not Parquet"]})
    assert rows_of(dashboard.layer_status(spark, lake)) == [
        ("quarantine", "unreadable", None),
        ("risk_by_region", "missing", None),
        ("silver", "ready", 1),
        ("top_sales", "empty", 0),
    ]
    assert lake.quarantine in caplog.text


@pytest.mark.parametrize("size", [0, 7, 250])
def test_preview_returns_stored_rows_and_total_row_count(spark, lake, size):
    preview_rows = rows_of(
        dashboard.preview(write_table(spark.range(size), lake.silver))
    )
    assert len(preview_rows) == len(set(preview_rows)) == min(size, 100)
    assert set(preview_rows) <= {(row_id, size) for row_id in range(size)}


def test_preview_is_a_multiset_subset_of_silver(spark, any_dir):
    preview_df = silver_preview(spark, any_dir)
    columns = ", ".join(preview_df.columns[:-1])
    sql = f"SELECT {columns}, count(*) OVER () FROM ({load_statement('silver_transactions')})"
    silver_counts = Counter(run_sql(any_dir, sql).rows)
    preview_counts = Counter(rows_of(preview_df))
    assert preview_counts <= silver_counts and preview_counts.total() == min(
        silver_counts.total(), 100
    )
