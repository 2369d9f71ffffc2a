"""Streaming jobs that refresh the Gold tables after each micro-batch.

Late rows are always included, so there is no watermark. State is one row per region, plus one
row per address in a keyed table where each batch rewrites only the keys it touches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.operators.cleaning import clean
from assaylake.plans import gold
from assaylake.plans.running_gold import (
    IncrementalLake,
    IncrementalRisk,
    IncrementalTopSales,
    publish,
)
from assaylake.quality.reports import validate
from assaylake.quality.rules import Suite
from assaylake.quality.validation import Subject
from assaylake.sources.deliveries import Deliveries, with_line_numbers
from assaylake.sources.lake import Lake
from assaylake.sources.tables import store_load, write_single_file
from assaylake.streaming.feeds import foreach_batch_writer, start

# The Gold mean risk table with unformatted numeric values.
RISK_METRICS = "gold/risk_figures"


def track_risk(feed: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Maintain the mean risk per region from a feed of raw transactions."""
    region_risk_df = (
        clean(feed)
        .groupBy("location_region")
        .agg(
            F.count("*").alias("row_count"),
            F.count("risk_score").alias("score_count"),
            F.try_avg("risk_score").alias("mean_risk"),
        )
    )

    def refresh_risk(state_df: DataFrame, _label: str) -> None:
        metrics_df = write_single_file(
            state_df, lake.table(RISK_METRICS), "location_region"
        )
        gold.publish_risk(metrics_df, lake)

    return start(
        foreach_batch_writer(region_risk_df, refresh_risk, "complete"),
        lake,
        "track_risk",
        every,
    )


def track_top_sales(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the top latest sales from raw transactions that may arrive out of order."""

    def refresh_top_sales(batch_df: DataFrame, label: str) -> None:
        top_sales = IncrementalTopSales(batch_df.sparkSession, lake)
        top_sales.add(clean(batch_df), label)
        gold.publish_top_sales(top_sales.table.read(), lake)

    return start(
        foreach_batch_writer(feed, refresh_top_sales), lake, "track_top_sales", every
    )


def follow_corrections(
    changes: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Apply a change feed to Silver and both Gold tables of a loaded ``IncrementalLake``."""

    def apply_corrections(batch_df: DataFrame, label: str) -> None:
        IncrementalLake(batch_df.sparkSession, lake).correct(
            batch_df, label, in_order=True
        )

    return start(
        foreach_batch_writer(changes, apply_corrections),
        lake,
        "follow_corrections",
        every,
    )


def run_medallion(
    feed: DataFrame, lake: Lake, suite: Suite, every: str | None = None
) -> StreamingQuery:
    """Process incoming CSV files into a per-batch quality report, Silver and both Gold tables.

    ``feed`` comes from ``read_csv_feed``, or holds numbered lines with no file split across
    batches. Silver has a fixed schema, with unexpected columns in ``other_fields``. Gold is
    updated incrementally from the new rows, and replaying a batch after a restart is idempotent.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        deliveries = Deliveries.of(
            batch_df if "line_no" in batch_df.columns else with_line_numbers(batch_df)
        )
        validate(
            Subject.of_deliveries(deliveries, suite.rules), suite, lake.quality, label
        )
        new_rows_df = store_load(
            clean(deliveries.table(keep_others=True)), lake.silver, label
        )
        risk = IncrementalRisk(spark, lake)
        top_sales = IncrementalTopSales(spark, lake)
        risk.add(new_rows_df, label)
        top_sales.add(new_rows_df, label)
        publish(risk, top_sales, lake)

    return start(foreach_batch_writer(feed, process_batch), lake, "medallion", every)
