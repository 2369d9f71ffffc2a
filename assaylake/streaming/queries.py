"""Entry points that run each streaming job on a data directory in a fresh lake.

Each function replays a full table through its job in several micro-batches, with a restart
partway through, and returns the final stored output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.functions.numbers import decimal_comma
from assaylake.operators.arrivals import arrival_date
from assaylake.plans.gold import read_gold
from assaylake.plans.queries import BUSINESS_COLUMNS
from assaylake.plans.running_gold import (
    IncrementalLake,
    IncrementalRisk,
    IncrementalTopSales,
)
from assaylake.plans.upsert import KeyedSilver, get_latest_deliveries
from assaylake.quality.rules import STANDARD_RULES
from assaylake.quality.suites import find_suite
from assaylake.sources import tables
from assaylake.sources.lake import Lake
from assaylake.streaming import gold, silver, windows
from assaylake.streaming.feeds import StreamJob
from assaylake.streaming.replay import replay, replay_with_restarts


def stream_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files through validation, Silver and Gold; return both Gold tables."""
    lake = Lake.fresh(spark)
    lines_df = tables.read_lines(spark, data_dir)
    job = partial(
        gold.run_medallion, suite=find_suite(tables.read_suites(spark, data_dir))
    )
    replay_with_restarts(lines_df, job, lake, together=["file_id"])
    silver_df = tables.read_table(spark, lake.silver)
    return read_gold(spark, lake).withColumn("silver_rows", tables.row_count(silver_df))


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions as they arrive and append them to Silver."""
    lake = _replay_raw(spark, data_dir, silver.ingest)
    return tables.read_table(spark, lake.silver).select(
        "txn_id", "arrived_at", *BUSINESS_COLUMNS
    )


def stream_quarantine_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming rows to Silver or quarantine; count them by sink, arrival date and reasons."""
    lake = _replay_raw(spark, data_dir, silver.route)
    accepted_df = tables.read_table(spark, lake.silver).withColumn("reasons", F.lit(""))
    rejected_df = tables.read_table(spark, lake.quarantine)

    def count_sink_rows(sink: str, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(F.lit(sink).alias("sink"), arrival_date(), "reasons")
        return grouped.agg(F.count("*").alias("row_count"))

    return count_sink_rows("silver", accepted_df).unionByName(
        count_sink_rows("quarantine", rejected_df)
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Silver with one row per transaction, then upsert the change feed in micro-batches."""
    lake = Lake.fresh(spark)
    silver_table = KeyedSilver(spark, lake.silver)
    silver_table.load(get_latest_deliveries(tables.read_raw(spark, data_dir)))
    _replay_changes(spark, data_dir, silver.upsert, lake)
    return silver_table.read().select("txn_id", "change_id", *BUSINESS_COLUMNS)


def stream_gold_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to Silver and both Gold tables in micro-batches; return Gold."""
    lake = Lake.fresh(spark)
    IncrementalLake(spark, lake).load(tables.read_raw(spark, data_dir))
    _replay_changes(spark, data_dir, gold.follow_corrections, lake)
    return read_gold(spark, lake)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, regardless of how often or how far apart duplicates arrive."""
    lake = _replay_raw(spark, data_dir, silver.deduplicate)
    deduplicated_df = tables.read_table(spark, lake.table(silver.DISTINCT_RECORDS))
    return deduplicated_df.select(
        "txn_id",
        "timestamp",
        "sending_address",
        "receiving_address",
        "amount",
        "transaction_type",
        "location_region",
        "risk_score",
    )


def stream_risk_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mean risk per region; return it as a number and in Gold's display format."""
    lake = _replay_raw(spark, data_dir, gold.track_risk, IncrementalRisk.COLUMNS)
    metrics_df = tables.read_table(spark, lake.table(gold.RISK_METRICS))
    return metrics_df.withColumn("media_risk_score", decimal_comma(F.col("mean_risk")))


def stream_top_three_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top three latest sales, handling late and out-of-order arrivals."""
    lake = _replay_raw(
        spark, data_dir, gold.track_top_sales, IncrementalTopSales.COLUMNS
    )
    return IncrementalTopSales(spark, lake).table.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in sliding six-hour windows of arrival time."""
    rule_columns = sorted({rule.column for rule in STANDARD_RULES.values()})
    lake = _replay_raw(spark, data_dir, windows.monitor_quality, rule_columns)
    return windows.quality_windows_table(spark, lake).read().drop("month")


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region and hour, counting those over a day late separately."""
    lake = _replay_raw(spark, data_dir, windows.total_hourly_sales)
    return windows.hourly_sales_table(spark, lake).read().drop("month")


def _replay_raw(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    columns: Sequence[str] | None = None,
) -> Lake:
    """Replay all raw rows. For aggregate-only jobs, ``columns`` prunes the input schema."""
    lake, schema = Lake.fresh(spark), StructType.fromDDL(tables.RAW_SCHEMA)
    if columns:
        schema = StructType(
            [schema[name] for name in ("txn_id", "arrived_at", *columns)]
        )
    replay(spark, tables.table_path(data_dir, "raw_transactions"), schema, job, lake)
    return lake


def _replay_changes(
    spark: SparkSession, data_dir: str, job: StreamJob, lake: Lake
) -> None:
    path = tables.table_path(data_dir, "transaction_changes")
    replay(spark, path, tables.CHANGE_SCHEMA, job, lake)
