"""Quarantine invalid rows, record their failure reasons, and release them once corrected."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import clean_number, percent, total
from assaylake.plans.upsert import (
    KeyedSilver,
    get_latest_deliveries,
    get_latest_versions,
)
from assaylake.quality.rules import RowChecks, fails_any_check, failure_reasons
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import materialize, scratch_scope
from assaylake.sources.tables import row_count, write_table
from assaylake.sources.versioned import VersionedTable


class QuarantineSplit(NamedTuple):
    """Raw rows that pass every check, and rejected rows with a ``reasons`` column."""

    accepted: DataFrame
    rejected: DataFrame


def split(raw_df: DataFrame, checks: RowChecks) -> QuarantineSplit:
    """Classify each row as either accepted or rejected, without modifying its values."""
    is_invalid = fails_any_check(checks)
    return QuarantineSplit(
        raw_df.where(~is_invalid),
        raw_df.where(is_invalid).withColumn("reasons", failure_reasons(checks)),
    )


def quarantine_invalid_rows(
    raw_df: DataFrame, checks: RowChecks, quarantine_path: str
) -> QuarantineSplit:
    """Split the rows and overwrite the quarantine table with the rejected ones."""
    accepted_df, rejected_df = split(raw_df, checks)
    return QuarantineSplit(accepted_df, write_table(rejected_df, quarantine_path))


def get_latest_rejected_rows(
    raw_df: DataFrame, checks: RowChecks, silver_df: DataFrame
) -> DataFrame:
    """Return the latest deliveries that fail a check; ``silver_df`` must hold those that pass.

    If a transaction is not in Silver, its latest delivery was rejected. So only the few rejected
    rows need deduplicating again, and the full deduplicated table never has to be materialized.
    """
    rejected_df = get_latest_deliveries(split(raw_df, checks).rejected)
    return rejected_df.join(silver_df.select("txn_id"), "txn_id", "left_anti")


def summarize_reason_overlap(raw_df: DataFrame, checks: RowChecks) -> DataFrame:
    """Aggregate rows, transactions and amounts per combination of failed rules ('' if none)."""
    validated_df = raw_df.select(
        failure_reasons(checks).alias("reasons"),
        "txn_id",
        clean_number(F.col("amount")).alias("amount"),
    )
    return validated_df.groupBy("reasons").agg(
        F.count("*").alias("row_count"),
        percent(F.count("*"), row_count(raw_df)).alias("row_percent"),
        F.count_distinct("txn_id").alias("txn_count"),
        total("amount").alias("amount_sum"),
    )


class SilverWithQuarantine:
    """A keyed Silver table and its quarantine; each transaction is in exactly one of them."""

    def __init__(self, spark: SparkSession, lake: Lake, checks: RowChecks):
        self.silver = KeyedSilver(spark, lake.silver)
        self.quarantine = VersionedTable(spark, lake.quarantine)
        self._replays = lake.table("replays")
        self._checks = checks

    def load(self, raw_df: DataFrame) -> None:
        """Initialize both tables from each transaction's latest delivery."""
        self.silver.load(split(get_latest_deliveries(raw_df), self._checks).accepted)
        self.quarantine.overwrite(
            get_latest_rejected_rows(raw_df, self._checks, self.silver.read()), "base"
        )

    def replay(self, changes_df: DataFrame, run_name: str) -> DataFrame:
        """Release the quarantined transactions whose latest change passes every check.

        Returns the stored outcome per transaction: 'released', 'still_invalid' or 'waiting'.
        Rows are merged into Silver before they are removed from quarantine, and the merge is
        idempotent, so an interrupted replay is completed by the next one.
        """
        quarantined_df = self.quarantine.read()
        with scratch_scope(changes_df.sparkSession):
            corrections_df = materialize(
                get_latest_versions(changes_df).join(
                    quarantined_df, "txn_id", "left_semi"
                )
            )
            outcome_df = write_table(
                self._outcome(quarantined_df, corrections_df),
                f"{self._replays}/run={run_name}",
            )
            released_df = split(corrections_df, self._checks).accepted
            self.silver.merge(released_df, run_name)
            self.quarantine.overwrite(
                quarantined_df.join(released_df, "txn_id", "left_anti"), run_name
            )
        return outcome_df

    def _outcome(
        self, quarantined_df: DataFrame, corrections_df: DataFrame
    ) -> DataFrame:
        validated_df = corrections_df.select(
            "txn_id", "change_id", failure_reasons(self._checks).alias("new_reasons")
        )
        status = (
            F.when(F.col("change_id").isNull(), "waiting")
            .when(F.col("new_reasons") == "", "released")
            .otherwise("still_invalid")
        )
        return quarantined_df.join(validated_df, "txn_id", "left").select(
            "txn_id",
            status.alias("status"),
            "change_id",
            F.col("reasons").alias("old_reasons"),
            "new_reasons",
        )
