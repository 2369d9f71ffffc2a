"""Streaming jobs that maintain Silver and its related tables, exactly once across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.operators.cleaning import clean
from assaylake.plans.quarantine import split
from assaylake.plans.upsert import KeyedSilver
from assaylake.quality.rules import RowChecks, standard_checks
from assaylake.sources.lake import Lake
from assaylake.sources.tables import store_load
from assaylake.streaming.feeds import foreach_batch_writer, start

DISTINCT_RECORDS = "distinct_records"


def ingest(feed: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Clean incoming rows and append them to Silver; the file sink log hides uncommitted files."""
    writer = clean(feed).writeStream.format("parquet").option("path", lake.silver)
    return start(writer, lake, "ingest", every)


def route(
    feed: DataFrame,
    lake: Lake,
    checks: RowChecks | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Clean and append valid rows to Silver, and quarantine the rest with their failure reasons.

    Each batch has its own partition in both tables. If the job fails between the two writes, the
    replayed batch overwrites the Silver partition and adds the missing quarantine partition.
    """
    checks = standard_checks() if checks is None else checks

    def route_batch(batch_df: DataFrame, label: str) -> None:
        accepted_df, rejected_df = split(batch_df, checks)
        store_load(clean(accepted_df), lake.silver, label)
        store_load(rejected_df, lake.quarantine, label)

    return start(foreach_batch_writer(feed, route_batch), lake, "route", every)


def upsert(changes: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Merge a change feed into a previously loaded ``KeyedSilver`` table."""

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        silver_table = KeyedSilver(batch_df.sparkSession, lake.silver)
        if not silver_table.table.is_at(label):
            silver_table.merge(batch_df, label)

    return start(foreach_batch_writer(changes, merge_batch), lake, "upsert", every)


def deduplicate(
    feed: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each record, comparing all columns except ``arrived_at``.

    Duplicates can arrive arbitrarily late, so there is no watermark. Each record's ID and digest
    stay in state indefinitely, which is why ``build_session`` uses the RocksDB state store.
    """
    record_json = F.to_json(
        F.struct(*(column for column in feed.columns if column != "arrived_at"))
    )
    hashed_df = feed.withColumn("_digest", F.unhex(F.sha2(record_json, 256)))
    deduplicated_df = hashed_df.dropDuplicates(["txn_id", "_digest"]).drop("_digest")

    def append_batch(batch_df: DataFrame, label: str) -> None:
        store_load(batch_df, lake.table(DISTINCT_RECORDS), label)

    return start(
        foreach_batch_writer(deduplicated_df, append_batch), lake, "deduplicate", every
    )
