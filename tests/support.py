"""Helpers for building small inputs and comparing results. All test data is synthetic."""

import json
import math
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.session import build_session
from assaylake.sources import tables

SCHEMAS = {
    "raw_transactions": tables.RAW_SCHEMA,
    "transaction_changes": tables.CHANGE_SCHEMA,
    "transaction_deletes": tables.DELETE_SCHEMA,
    "csv_lines": tables.LINE_SCHEMA,
    "fraud_reviews": tables.REVIEW_SCHEMA,
    "quality_suites": tables.SUITE_SCHEMA,
}
HEADER = (
    "txn_id,timestamp,sending_address,receiving_address,amount,transaction_type,"
    "location_region,ip_prefix,risk_score,channel,session_seconds"
)
# 2023-11-21 12:00:00 UTC
NOON = 1700568000
DAY = 86400
# Disable broadcast joins and lower the hot-key threshold to exercise skew handling.
LARGE_SCALE_SETTINGS = {
    settings.BROADCAST_BYTES: "-1",
    settings.HOT_KEY_ROWS: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SQL_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class Table(NamedTuple):
    """An in-memory query result with (column name, Spark type) pairs and sorted rows."""

    columns: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> "Table":
        return cls(df.dtypes, rows_of(df))


def create_local_session(warehouse_dir: Path) -> SparkSession:
    overrides = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler and concurrent GC are not worth their overhead on tiny tables.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    session = build_session("assaylake-tests", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


def txn(txn_id: int, **values) -> dict:
    """Build a raw transaction from defaults that pass every rule, overridden by ``values``."""
    defaults = {
        "txn_id": txn_id,
        "timestamp": NOON,
        "sending_address": "payer",
        "receiving_address": "shop",
        "amount": "10",
        "transaction_type": "sale",
        "location_region": "Europe",
        "ip_prefix": "10.1",
        "risk_score": "20",
        "channel": "web",
        "session_seconds": 60,
        "memo": None,
        "arrived_at": datetime(2023, 11, 21, 12, 5),
    }
    return defaults | values


def make_change(change_id: int, changed_at: datetime, txn_id: int, **values) -> dict:
    record = txn(txn_id, **{"arrived_at": changed_at} | values)
    return {"change_id": change_id, "changed_at": changed_at} | record


def raw_table(spark: SparkSession, *rows: dict) -> DataFrame:
    return tables.literal_table(
        spark, [tuple(row.values()) for row in rows], tables.RAW_SCHEMA
    )


def change_table(spark: SparkSession, *rows: dict) -> DataFrame:
    return tables.literal_table(
        spark, [tuple(row.values()) for row in rows], tables.CHANGE_SCHEMA
    )


def to_line_rows(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def line_table(spark: SparkSession, files: dict[int, list[str]]) -> DataFrame:
    return tables.literal_table(spark, to_line_rows(files), tables.LINE_SCHEMA)


def make_rule_entry(rule_type: str, column: str, **kwargs) -> dict:
    return {"expectation_type": rule_type, "kwargs": {"column": column, **kwargs}}


def make_suite_json(*entries) -> str:
    return json.dumps({"expectations": entries})


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(rows, key=sort_key)


def evaluate(
    spark: SparkSession, column_fn, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = tables.literal_table(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    results = df.select("place", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def csv_line(txn_id: int, **values) -> str:
    """Build a CSV line matching ``HEADER`` from valid defaults, overridden by ``values``."""
    record = txn(txn_id, **values)
    return ",".join(str(record[name]) for name in HEADER.split(","))


def stop(*_arguments):
    """Simulate a job crash when patched in place of a pipeline step."""
    raise InterruptedError


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parquet_files(directory: str) -> list[Path]:
    return sorted(Path(directory).rglob("*.parquet"))


def run_sql(data_dir: str, sql: str) -> Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables.table_path(data_dir, name))
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        result = connection.execute(sql)
        types = [(column[0], str(column[1]).lower()) for column in result.description]
        columns = [
            (name, _SQL_TYPES.get(sql_type, sql_type)) for name, sql_type in types
        ]
        return Table(columns, sort_rows(result.fetchall()))


def assert_same_table(found: Table, expected: Table) -> None:
    assert found.columns == expected.columns, f"{found.columns} != {expected.columns}"
    assert len(found.rows) == len(
        expected.rows
    ), f"{len(found.rows)} != {len(expected.rows)} rows"
    for found_row, expected_row in zip(found.rows, expected.rows, strict=True):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
