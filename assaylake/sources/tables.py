"""Readers for a data directory's input tables, and generic Parquet read and write helpers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaylake.sources.files import require_input

RAW_SCHEMA = (
    "txn_id bigint, timestamp bigint, sending_address string, receiving_address string, "
    "amount string, transaction_type string, location_region string, ip_prefix string, "
    "risk_score string, channel string, session_seconds int, memo string, arrived_at timestamp_ntz"
)
CHANGE_SCHEMA = f"change_id bigint, changed_at timestamp_ntz, {RAW_SCHEMA}"
DELETE_SCHEMA = "delete_id bigint, deleted_at timestamp_ntz, txn_id bigint, arrived_at timestamp_ntz"
LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
REVIEW_SCHEMA = "txn_id bigint, reviewed_at timestamp_ntz, is_fraud boolean"
SUITE_SCHEMA = "suite_name string, body string"
# Partition column of tables written by ``store_load``.
LOAD_ID = "load_id"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, failing fast with ``MissingInputError`` if the path is missing."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(require_input(spark, path))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transaction export, inferring the schema from its files."""
    return read_table(spark, table_path(data_dir, "raw_transactions"))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed: full rows for transactions later updated or inserted at the source."""
    return read_table(spark, table_path(data_dir, "transaction_changes"))


def read_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source's transaction delete events."""
    return read_table(spark, table_path(data_dir, "transaction_deletes"), DELETE_SCHEMA)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of the delivered CSV files, one row per line."""
    return read_table(spark, table_path(data_dir, "csv_lines"), LINE_SCHEMA)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fraud labels from manual transaction reviews."""
    return read_table(spark, table_path(data_dir, "fraud_reviews"), REVIEW_SCHEMA)


def read_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON definition of each rule suite."""
    return read_table(spark, table_path(data_dir, "quality_suites"), SUITE_SCHEMA)


def row_count(df: DataFrame) -> Column:
    """Return a stored table's row count, read from its file footers, as a literal column."""
    return F.lit(df.count()).cast("bigint")


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small config table that is inlined in the plan and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the stored rows.

    A partitioned write is rebalanced first: a small partition gets one file, and a skewed one
    is still written by multiple tasks.
    """
    writer = rows.write
    if partition_by:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_load(rows: DataFrame, path: str, load_id: str) -> DataFrame:
    """Append a load to a table as its own partition and return the load's stored rows.

    Rerunning a load overwrites its partition, so retries are idempotent.
    """
    return write_table(rows, f"{path}/{LOAD_ID}={load_id}")


def write_single_file(rows: DataFrame, path: str, *sort_columns: str) -> DataFrame:
    """Overwrite a small report table as a single sorted file and return the stored rows."""
    return write_table(rows.repartition(1).sortWithinPartitions(*sort_columns), path)
