"""Streaming aggregations over time windows.

Results are partitioned by month, and each micro-batch rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.numbers import total, sum_subtotals
from assaylake.functions.times import (
    HOUR_SECONDS,
    epoch_to_date,
    timestamp_to_epoch,
    epoch_to_timestamp,
    format_year_month,
)
from assaylake.operators.arrivals import LATE_THRESHOLD_SECONDS, arrival_delay
from assaylake.operators.cleaning import clean, event_time
from assaylake.plans.gold import is_sale
from assaylake.quality.rules import RowChecks, fails_any_check, standard_checks
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import materialize
from assaylake.sources.tables import store_load
from assaylake.sources.versioned import VersionedTable
from assaylake.streaming.feeds import foreach_batch_writer, start

# Table of late-arriving sales written by ``total_hourly_sales``.
LATE_SALES = "late_sales"


def quality_windows_table(spark: SparkSession, lake: Lake) -> VersionedTable:
    """Return the table maintained by ``monitor_quality``."""
    return VersionedTable(spark, f"{lake.quality}/windows", partition_by="month")


def hourly_sales_table(spark: SparkSession, lake: Lake) -> VersionedTable:
    """Return the table of totals maintained by ``total_hourly_sales``."""
    return VersionedTable(spark, lake.table("gold/hourly_sales"), partition_by="month")


def monitor_quality(
    feed: DataFrame,
    lake: Lake,
    checks: RowChecks | None = None,
    close_after: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Count rule violations in six-hour arrival-time windows that slide every hour.

    By default windows never close, so files can arrive in any order at a cost of 24 state rows
    per day. For an ordered feed, ``close_after`` (e.g. '2 days') sets a watermark: older windows
    are evicted from state, and late rows for them are dropped.
    """
    checks = standard_checks() if checks is None else checks
    flags = {"bad_rows": fails_any_check(checks), **checks}
    arrival_time = F.timestamp_seconds(timestamp_to_epoch(F.col("arrived_at"))).alias(
        "arrival"
    )
    flagged_df = feed.select(
        arrival_time, *(flag.alias(name) for name, flag in flags.items())
    )
    if close_after:
        flagged_df = flagged_df.withWatermark("arrival", close_after)
    counts_df = flagged_df.groupBy(F.window("arrival", "6 hours", "1 hour")).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in flags),
    )
    window_start = epoch_to_timestamp(F.unix_seconds("window.start"))
    windows_df = counts_df.select(
        window_start.alias("window_start"),
        "row_count",
        *flags,
        format_year_month(window_start).alias("month"),
    )

    def upsert_windows(batch_df: DataFrame, label: str) -> None:
        table = quality_windows_table(batch_df.sparkSession, lake)
        updates_df = materialize(batch_df)
        affected_partitions = table.partitions_of(updates_df)
        merged_df = updates_df
        if table.current():
            merged_df = (
                table.read(affected_partitions)
                .join(updates_df, "window_start", "left_anti")
                .unionByName(merged_df)
            )
        table.replace(merged_df, affected_partitions, label)

    return start(
        foreach_batch_writer(windows_df, upsert_windows, "update"),
        lake,
        "monitor_quality",
        every,
    )


def total_hourly_sales(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Aggregate sales by region and event hour, routing those over a day late to a separate table.

    Lateness is computed from each row's event and arrival times. A watermark would make it depend
    on earlier rows, so one clock running ahead could mark on-time rows as late. Each batch is
    merged into the stored totals, so the streaming query is stateless.
    """
    sales_df = clean(feed).where(is_sale() & event_time().isNotNull())
    is_late = arrival_delay() > LATE_THRESHOLD_SECONDS
    time_columns = {
        "month": format_year_month(epoch_to_date(event_time())),
        "hour_start": event_time() - F.pmod(event_time(), HOUR_SECONDS),
    }
    group_keys = ["location_region", *time_columns]

    def update_totals(batch_df: DataFrame, label: str) -> None:
        store_load(batch_df.where(is_late), lake.table(LATE_SALES), label)
        table = hourly_sales_table(batch_df.sparkSession, lake)
        if table.is_at(label):
            return
        batch_totals_df = materialize(
            batch_df.withColumns(time_columns)
            .groupBy(*group_keys)
            .agg(
                F.count_if(~is_late).alias("sale_count"),
                total(F.when(~is_late, F.col("amount"))).alias("sale_amount"),
                F.count_if(is_late).alias("late_count"),
            )
        )
        affected_partitions = table.partitions_of(batch_totals_df)
        subtotals_df = (
            table.read(affected_partitions).unionByName(batch_totals_df)
            if table.current()
            else batch_totals_df
        )
        totals_df = subtotals_df.groupBy(*group_keys).agg(
            F.sum("sale_count").alias("sale_count"),
            sum_subtotals("sale_amount").alias("sale_amount"),
            F.sum("late_count").alias("late_count"),
        )
        table.replace(totals_df, affected_partitions, label)

    return start(
        foreach_batch_writer(sales_df, update_totals), lake, "hourly_sales", every
    )
