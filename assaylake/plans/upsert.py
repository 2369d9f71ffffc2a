"""Silver tables with one row per transaction, maintained by upserting source change records.

A transaction's current version is its latest change, or its latest delivery if it never changed.
Stored rows record the change that produced them, so duplicate and out-of-order changes are safe.
Deletes are versioned too: a delete supersedes changes up to and including its own timestamp, and
a later change restores the transaction.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.operators.cleaning import clean
from assaylake.operators.joins import broadcast_if_small, fits_broadcast
from assaylake.operators.ranking import latest_per_key
from assaylake.sources.keyed import DELETED, KeyedTable, drop_tombstones
from assaylake.sources.scratch import scratch_scope, stage
from assaylake.sources.versioned import Version, VersionedTable

# Sort key for a transaction's versions. A delivered row has nulls here, so it sorts first.
VERSION_ORDER = ("changed_at", "change_id")
_MAX_CHANGE_ID = (1 << 63) - 1


def get_latest_deliveries(raw: DataFrame) -> DataFrame:
    """Return the raw row with the latest ``arrived_at`` for each transaction."""
    return latest_per_key(raw, ["txn_id"], ["arrived_at"])


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each transaction's latest row by ``changed_at``, then by highest ``change_id``."""
    return latest_per_key(versions, ["txn_id"], VERSION_ORDER)


def to_initial_versions(raw: DataFrame) -> DataFrame:
    """Add null version columns to delivered rows so that they sort before any change record."""
    return raw.withColumns(
        {
            "change_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


class MergeResult(NamedTuple):
    """The Silver rows removed and added by a merge, and the resulting table.

    ``ids`` holds the ``txn_id`` of every inserted, updated or deleted transaction. If there are
    more than a few, reading ``removed`` requires a full scan of Silver and ``needs_scan`` is true.
    """

    removed: DataFrame
    added: DataFrame
    merged: DataFrame
    ids: DataFrame
    needs_scan: bool


class KeyedSilver:
    """Silver keyed by ``txn_id``. A merge writes and shuffles only changed transactions."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, "txn_id")

    def load(self, raw: DataFrame, label: str = "base") -> None:
        """Initialize the table from raw rows, which must be unique by ``txn_id``."""
        self.table.overwrite(clean(to_initial_versions(raw)), label)

    def merge(self, changes: DataFrame, label: str) -> None:
        """Upsert raw change records atomically and idempotently."""
        self._put_winners(clean(changes), label)

    def withdraw(self, deletes: DataFrame, label: str) -> None:
        """Apply delete records (``txn_id``, ``deleted_at``) atomically and idempotently."""
        tombstones = deletes.select(
            "txn_id",
            F.col("deleted_at").alias("changed_at"),
            F.lit(_MAX_CHANGE_ID).alias("change_id"),
            F.lit(True).alias(DELETED),
        )
        self._put_winners(tombstones, label)

    def _put_winners(self, versions: DataFrame, label: str) -> None:
        current = self.table.require_current()
        upserts = get_latest_versions(versions).repartition(current.buckets, "txn_id")
        for layer in self.table.layers(current):
            # A delivered row never supersedes a change, so the scan can skip data with no changes.
            upserts = _filter_newer_rows(
                layer.where(F.col("change_id").isNotNull()), upserts
            )
            upserts = upserts.drop("_stored")
        self.table.put(current, upserts, label)

    def read(self) -> DataFrame:
        """Return the current rows; ``change_id`` and ``changed_at`` are null if never changed."""
        return self.table.read()

    def with_actions(self, base: Version) -> DataFrame:
        """Return the current rows with a ``merge_action`` of 'kept', 'updated' or 'inserted'.

        Rows are compared against ``base``, the version published by ``load``.
        """
        current_rows = self.read()
        is_unchanged = F.col("change_id").isNull()
        base_ids = self.table.read(base).select(
            "txn_id", F.lit("updated").alias("merge_action")
        )
        changed = current_rows.where(~is_unchanged).join(base_ids, "txn_id", "left")
        unchanged = current_rows.where(is_unchanged).withColumn(
            "merge_action", F.lit("kept")
        )
        return unchanged.unionByName(changed.fillna({"merge_action": "inserted"}))

    def delta(self, label: str) -> MergeResult:
        """Return the result of the labelled merge, read from the versions before and after it.

        The result is therefore the same after a restart, and excludes changes rejected as stale.
        """
        before, upserts = self.table.change_of(label)
        after = next(
            version for version in self.table.history() if version.label == label
        )
        ids = upserts.select("txn_id")
        removed, needs_scan = self.table.find(ids, before)
        return MergeResult(
            removed, drop_tombstones(upserts), self.table.read(after), ids, needs_scan
        )


class DatePartitionedSilver:
    """Silver keyed by ``txn_id`` and partitioned by transaction date, for date range queries."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by="data_transacao")

    def load(self, raw: DataFrame, label: str = "base") -> None:
        """Initialize the table from raw rows, which must be unique by ``txn_id``."""
        self.table.overwrite(clean(to_initial_versions(raw)), label)

    def backfill(self, changes: DataFrame, label: str) -> set[str | None]:
        """Upsert raw change records and return the date partitions that were rewritten.

        These are the old and new partitions of each changed transaction. They are replaced
        atomically, so readers never see a moved transaction duplicated or missing.
        """
        table = self.table
        with scratch_scope(table.spark):
            incoming = stage(clean(get_latest_versions(changes)))
            incoming_ids = broadcast_if_small(incoming.select("txn_id"))
            matched = table.read().join(incoming_ids, "txn_id", "left_semi")
            upserts = stage(
                _filter_newer_rows(matched, incoming.frame, "data_transacao")
            )
            updates = upserts.frame.where(F.col("_stored").isNotNull())
            old_dates = updates.select("_stored.data_transacao")
            partitions = table.partitions_of(
                old_dates.union(upserts.frame.select("data_transacao"))
            )

            ids = upserts.select("txn_id")
            added = upserts.frame.drop("_stored")
            unchanged = table.read(partitions).join(
                broadcast_if_small(ids), "txn_id", "left_anti"
            )
            if fits_broadcast(ids):
                # Unchanged rows are still partitioned by date, so rewrite them without a shuffle.
                merged = unchanged.unionByName(
                    table.balanced(added), allowMissingColumns=True
                )
            else:
                merged = table.balanced(
                    unchanged.unionByName(added, allowMissingColumns=True)
                )
            table.publish(table.prepare(merged, label, replacing=partitions))
        return partitions


def _filter_newer_rows(
    stored: DataFrame, incoming: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return incoming rows that are new or supersede a stored row.

    Both inputs must be unique by ``txn_id``. The added ``_stored`` struct holds the superseded
    row's version columns and ``extra_cols``, or is null for inserts. No other column of the stored
    table is read.
    """
    existing = stored.select(
        "txn_id", F.struct(*VERSION_ORDER, *extra_cols).alias("_stored")
    )
    stored_version = F.struct(
        *(F.col("_stored")[name].alias(name) for name in VERSION_ORDER)
    )
    return incoming.join(existing, "txn_id", "left").where(
        F.struct(*VERSION_ORDER) > stored_version
    )
