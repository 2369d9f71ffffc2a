"""Incremental monthly appends to Silver with exactly-once semantics."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.times import timestamp_ntz_literal, format_year_month
from assaylake.operators.arrivals import ArrivalPeriod, list_arrival_periods
from assaylake.operators.cleaning import clean
from assaylake.operators.joins import lookup_join
from assaylake.operators.skew import row_salt
from assaylake.sources.scratch import scratch_scope, stage
from assaylake.sources.versioned import Version, VersionedTable

log = logging.getLogger(__name__)

_ROWS_PER_FILE = 250_000


def write_files_per_load(
    table: VersionedTable, df: DataFrame, load_key: Column, label: str
) -> None:
    """Overwrite the table in one pass, writing separate files for each value of ``load_key``.

    This reproduces the file layout of running those loads sequentially.
    """
    df = df.withColumn("_load", load_key)
    with scratch_scope(table.spark):
        file_counts_df = df.groupBy("_load").agg(
            F.ceil(F.count("*") / _ROWS_PER_FILE).alias("_files")
        )
        file_ranges = stage(
            file_counts_df.withColumn(
                "_end", F.sum("_files").over(Window.orderBy("_load"))
            )
        )
        file_count = file_ranges.frame.agg(F.max("_end")).first()[0] or 1
        file_index = F.col("_end") - 1 - F.pmod(row_salt(df), F.col("_files"))
        joined_df = lookup_join(df, file_ranges, ["_load"], null_safe=True)
        output_df = joined_df.withColumn("_file", file_index.cast("int"))
        output_df = output_df.repartitionById(file_count, "_file").drop(
            *file_ranges.frame.columns, "_file"
        )
        table.publish(table.prepare(output_df, label, replacing=None))


class IncrementalSilver:
    """An incrementally loaded Silver table, partitioned by transaction date.

    The watermark is stored as the table version's label, so a load's rows and its watermark are
    committed atomically. Late-arriving rows with an earlier ``arrived_at`` are also loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by="data_transacao")

    def create(self, raw_df: DataFrame) -> None:
        """Create an empty table if none exists, so it can be read before the first load."""
        if not self.table.current():
            self.table.overwrite(
                self._as_stored(raw_df.limit(0), ""), datetime.min.isoformat()
            )

    def loaded_until(self) -> datetime:
        """Return the watermark: the latest committed arrival time, or ``datetime.min`` if none."""
        current_version = self.table.current()
        return (
            datetime.fromisoformat(current_version.label)
            if current_version
            else datetime.min
        )

    def pending(self, raw_df: DataFrame) -> list[ArrivalPeriod]:
        """Return the periods still to load, including the rest of a partially loaded month."""
        return list_arrival_periods(
            raw_df.where(
                F.col("arrived_at") > timestamp_ntz_literal(self.loaded_until())
            )
        )

    def write(self, raw_df: DataFrame, period: ArrivalPeriod) -> Version:
        """Write the period's rows to their date partitions and return the uncommitted version."""
        period_df = self._as_stored(period.rows_of(raw_df), period.month)
        return self.table.prepare(
            self.table.balanced(period_df), period.last.isoformat(), replacing=()
        )

    def catch_up(
        self, raw_df: DataFrame, periods: list[ArrivalPeriod] | None = None
    ) -> list[ArrivalPeriod]:
        """Load late-arriving rows, then load and commit all pending periods; return those periods.

        Pass the ``periods`` returned by ``pending`` for the same ``raw_df`` to avoid a scan.
        They are recomputed if the watermark has since reached any of them.
        """
        watermark = self.loaded_until()
        if watermark > datetime.min:
            self._load_stragglers(raw_df)
        if periods is None or any(period.first <= watermark for period in periods):
            periods = self.pending(raw_df)
        for period in periods:
            self.table.publish(self.write(raw_df, period))
        return periods

    def _load_stragglers(self, raw_df: DataFrame) -> None:
        """Append late-arriving rows: those at or before the watermark but missing from Silver.

        Checksums over two columns find the months that differ. Only those are compared row by row.
        """
        watermark = self.loaded_until()
        silver_df = self.table.read()
        expected_df = raw_df.where(
            F.col("arrived_at") <= timestamp_ntz_literal(watermark)
        )
        expected_df = clean(expected_df).withColumn(
            "load_month", format_year_month(F.col("arrived_at"))
        )
        checksum = F.sum(F.xxhash64("txn_id", "arrived_at").cast("decimal(38,0)"))
        expected_checksums, actual_checksums = (
            df.groupBy("load_month").agg(checksum) for df in (expected_df, silver_df)
        )
        mismatched_months = [
            row.load_month
            for row in expected_checksums.subtract(actual_checksums).collect()
        ]
        if not mismatched_months:
            return
        month_filter = F.col("load_month").isin(mismatched_months)
        existing_df = expected_df.limit(0).unionByName(
            silver_df.where(month_filter), allowMissingColumns=True
        )
        with scratch_scope(raw_df.sparkSession):
            missing = stage(
                expected_df.where(month_filter).exceptAll(
                    existing_df.select(expected_df.columns)
                )
            )
            if missing.rows:
                log.warning(
                    "Loading %d rows that came after their period's load", missing.rows
                )
                late_df = self.table.balanced(missing.frame)
                self.table.publish(
                    self.table.prepare(late_df, watermark.isoformat(), replacing=())
                )

    @staticmethod
    def _as_stored(raw_df: DataFrame, month: str) -> DataFrame:
        return clean(raw_df).withColumn("load_month", F.lit(month))
