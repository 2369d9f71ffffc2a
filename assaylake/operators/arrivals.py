"""Arrival dates, arrival delays and monthly arrival periods."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.times import (
    DAY_SECONDS,
    timestamp_to_epoch,
    timestamp_ntz_literal,
    format_year_month,
)
from assaylake.operators.cleaning import event_time

LATE_THRESHOLD_SECONDS = DAY_SECONDS


def arrival_date() -> Column:
    """Return the date on which a row arrived."""
    return F.col("arrived_at").cast("date").alias("arrival_date")


def arrival_delay() -> Column:
    """Return the seconds from event time to arrival, or null if the timestamp is invalid."""
    return timestamp_to_epoch(F.col("arrived_at")) - event_time()


@dataclass(frozen=True)
class ArrivalPeriod:
    """Time, id and file path bounds of the rows that arrived in one calendar month (``yyyy-MM``).

    ``lowest_path`` is empty if the source file of any row is unknown.
    """

    month: str
    first: datetime
    last: datetime
    lowest_id: int
    highest_id: int
    lowest_path: str
    highest_path: str

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this period. It must be the table the period was computed from.

        Spark cannot skip Parquet data on a TIMESTAMP_NTZ filter, even though the plan shows it as
        pushed down. The path and id ranges provide data skipping instead, to the extent that they
        correlate with time. A late-arriving row widens the id range but not the path range.
        """
        if self.lowest_path:
            df = df.where(_file_path(df).between(self.lowest_path, self.highest_path))
        in_period = F.col("arrived_at").between(
            timestamp_ntz_literal(self.first), timestamp_ntz_literal(self.last)
        )
        txn_id = F.col("txn_id")
        in_id_range = txn_id.between(self.lowest_id, self.highest_id) | txn_id.isNull()
        return df.where(in_id_range & in_period)


def list_arrival_periods(df: DataFrame) -> list[ArrivalPeriod]:
    """Return one period for each month in which rows arrived, oldest first."""
    # Pre-aggregate by day to avoid per-row string operations.
    by_day = _with_paths(df).groupBy(arrival_date(), "path")
    daily_bounds = by_day.agg(
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
        F.min("txn_id").alias("lowest_id"),
        F.max("txn_id").alias("highest_id"),
    )
    bounds = F.min("first"), F.max("last"), F.min("lowest_id"), F.max("highest_id")
    # Calling min and max directly on a string column would force a sort-based aggregation.
    paths = F.collect_set("path")
    by_month = daily_bounds.groupBy(format_year_month(F.col("arrival_date")))
    monthly_bounds = by_month.agg(
        *bounds, F.array_min(paths), F.array_max(paths)
    ).collect()
    return [ArrivalPeriod(*row) for row in sorted(monthly_bounds)]


def _with_paths(df: DataFrame) -> DataFrame:
    """Select the arrival time, id and ``path``, which is empty unless read directly from a file.

    After a shuffle, such as for deduplication, a row's source file may differ between reads.
    """
    try:
        path = F.when(F.input_file_name() != "", _file_path(df)).otherwise("")
        return df.select("arrived_at", "txn_id", path.alias("path"))
    except AnalysisException:
        return df.select("arrived_at", "txn_id", F.lit("").alias("path"))


def _file_path(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")["file_path"]
