"""Incremental updates to the Gold tables from Silver changes, avoiding a full rebuild.

Every update is published as a labelled table version. This makes updates atomic, lets a job skip
those already applied, and keeps earlier versions readable.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import mean_from_total, total, sum_subtotals
from assaylake.operators.arrivals import list_arrival_periods
from assaylake.operators.joins import fits_broadcast, lookup_join
from assaylake.operators.ranking import latest_per_key, top_n
from assaylake.plans import gold
from assaylake.plans.upsert import KeyedSilver, MergeResult, get_latest_deliveries
from assaylake.sources.keyed import DELETED, KeyedTable, drop_tombstones
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import materialize, scratch_scope, stage
from assaylake.sources.tables import literal_table
from assaylake.sources.versioned import Version, VersionedTable, VersionLog

_BASE_CHANGES_LABEL = "base-changes"
# Non-null join key derived from the receiving address.
_ADDRESS_KEY = "address_key"
# Tie-breaker for equally recent sales: an added sale takes precedence over the stored one.
_STORED, _ADDED = range(2)


class IncrementalRisk:
    """Mean risk per region, stored as exact counts and sums so that rows can be retracted."""

    # The raw columns on which the result depends.
    COLUMNS = ("location_region", "risk_score")

    def __init__(self, spark: SparkSession, lake: Lake):
        self.table = VersionedTable(spark, lake.table("gold/running_risk"))

    def add(self, silver_rows: DataFrame, label: str) -> None:
        """Add new Silver rows to the running totals."""
        if not self.table.is_at(label):
            existing = [self._stored_totals()] if self.table.current() else []
            self.table.publish(
                self._prepare([*existing, self._totals(silver_rows)], label)
            )

    def apply(self, delta: MergeResult, label: str) -> None:
        """Subtract the delta's removed rows from the totals and add its new rows."""
        if self.table.is_at(label):
            return
        adjustments = self._totals(delta.removed, sign=-1), self._totals(delta.added)
        version = self._prepare([self._stored_totals(), *adjustments], label)
        if (
            not self.table.read(version=version)
            .where(F.col("score_total").isNull())
            .isEmpty()
        ):
            # An overflowed sum cannot be adjusted incrementally, so recompute it from Silver.
            version = self._prepare([self._totals(delta.merged)], label)
        self.table.publish(version)

    def transaction_count(self) -> int:
        """Return the number of aggregated rows, including those without a region or score."""
        return self._stored_totals().agg(F.sum("txn_count")).first()[0] or 0

    def _stored_totals(self) -> DataFrame:
        return self.table.read().drop("mean_risk")

    def _prepare(self, subtotals: list[DataFrame], label: str) -> Version:
        totals = (
            reduce(DataFrame.unionByName, subtotals)
            .groupBy("location_region")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                F.sum("score_count").alias("score_count"),
                sum_subtotals("score_total").alias("score_total"),
            )
            .where(F.col("txn_count") > 0)
        )
        mean = mean_from_total(F.col("score_total"), F.col("score_count"))
        return self.table.prepare(
            totals.withColumn("mean_risk", mean), label, replacing=None
        )

    @staticmethod
    def _totals(df: DataFrame, sign: int = 1) -> DataFrame:
        def apply_sign(aggregate: Column) -> Column:
            return aggregate if sign > 0 else -aggregate

        return df.groupBy("location_region").agg(
            apply_sign(F.count("*")).alias("txn_count"),
            apply_sign(F.count("risk_score")).alias("score_count"),
            apply_sign(total("risk_score")).alias("score_total"),
        )


class IncrementalTopSales:
    """Top sales ranking, backed by a state table of the latest sale per address.

    The ranking alone is not enough state: when a top-ranked address has a newer, smaller sale, any
    other address may move up. Only then is the full state table re-ranked. Otherwise a batch
    writes and ranks only the affected addresses.
    """

    # The raw columns on which the result depends.
    COLUMNS = ("timestamp", "receiving_address", "amount", "transaction_type")

    def __init__(self, spark: SparkSession, lake: Lake):
        self.table = VersionedTable(spark, lake.table("gold/running_top_sales"))
        self.latest = KeyedTable(spark, lake.table("gold/latest_sales"), _ADDRESS_KEY)

    def add(self, silver_rows: DataFrame, label: str) -> None:
        """Upsert sales from new Silver rows; a late-arriving older sale has no effect."""
        current = self.latest.current()
        incoming = _latest_sale_per_address(_select_sales(silver_rows))
        if current is None:
            self.latest.overwrite(incoming, label)
        elif current.label != label:
            incoming = materialize(incoming)
            stored = self.latest.rows_with(incoming)
            self.latest.put(
                current, _latest_sale_per_address(stored.unionByName(incoming)), label
            )
        self._rank(label)

    def apply(self, delta: MergeResult, label: str) -> None:
        """Apply a delta, re-reading Silver only for addresses that lost their latest sale."""
        current = self.latest.require_current()
        if current.label != label:
            self.latest.put(current, self._corrected(delta), label)
        self._rank(label)

    def _corrected(self, delta: MergeResult) -> DataFrame:
        """Return the new latest sale, or a tombstone, for each address the delta changes."""
        added = _select_sales(delta.added).withColumn("role", F.lit(_ADDED))
        stored = self.latest.rows_with(added).withColumn("role", F.lit(_STORED))
        latest_sales = _latest_sale_per_address(stored.unionByName(added), "role")
        upserts = materialize(latest_sales.where(F.col("role") == _ADDED).drop("role"))
        stale_keys = stage(
            self._outdated(delta).join(upserts, _ADDRESS_KEY, "left_anti")
        )
        if not stale_keys.rows:
            return upserts
        sales = _select_sales(delta.merged)
        # Without a broadcast the join would shuffle every sale, so deduplicate first in that case.
        if fits_broadcast(stale_keys):
            sales = lookup_join(sales, stale_keys, [_ADDRESS_KEY], "left_semi")
        else:
            sales = _latest_sale_per_address(sales).join(
                stale_keys.frame, _ADDRESS_KEY, "left_semi"
            )
        # A key-only tombstone ranks below any sale, so it is kept only if the address has no sales.
        candidates = sales.unionByName(stale_keys.frame, allowMissingColumns=True)
        candidates = candidates.withColumn(
            DELETED, F.when(F.col("txn_id").isNull(), True)
        )
        return _latest_sale_per_address(
            upserts.unionByName(candidates, allowMissingColumns=True)
        )

    def _outdated(self, delta: MergeResult) -> DataFrame:
        """Return the address keys whose stored latest sale the delta replaced or deleted.

        Matching on ``txn_id`` is sufficient, so Silver is used to narrow down the candidates only
        when that needs no full scan.
        """
        if delta.needs_scan:
            candidates = self.latest.read()
        else:
            candidates = self.latest.rows_with(_select_sales(delta.removed))
        return candidates.join(delta.ids, "txn_id", "left_semi").select(_ADDRESS_KEY)

    def _rank(self, label: str) -> None:
        if self.table.is_at(label):
            return
        ranking = self._ranking_from_changes(label) if self.table.current() else None
        self.table.overwrite(ranking or gold.top_sales(self.latest.read()), label)

    def _ranking_from_changes(self, label: str) -> DataFrame | None:
        """Rank the previous top sales and changed addresses; None if a full re-rank is needed.

        All other addresses ranked below the last of the previous top sales. A copy of that row is
        added as a sentinel, and the result is valid unless the sentinel appears in the ranking.
        """
        _, changed = self.latest.change_of(label)
        prev_top = self.table.read().withColumn(_ADDRESS_KEY, _address_key())
        sentinel = prev_top.where(F.col("rank_no") == gold.TOP_SALES_LIMIT).withColumn(
            "marker", F.lit(True)
        )
        inputs = (
            prev_top.join(changed, _ADDRESS_KEY, "left_anti"),
            drop_tombstones(changed),
            sentinel,
        )
        candidates = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), inputs
        )
        new_top = top_n(
            candidates,
            [*gold.sales_rank_order(), F.asc_nulls_first("marker")],
            gold.TOP_SALES_LIMIT,
        )
        output_schema = prev_top.drop(_ADDRESS_KEY).schema
        rows = new_top.select(*output_schema.names, "marker").collect()
        if any(row.marker for row in rows):
            return None
        ranking = literal_table(
            self.table.spark, [row[:-1] for row in rows], output_schema.toDDL()
        )
        return ranking.coalesce(1)


def _address_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("receiving_address")), F.lit(""))


def _select_sales(df: DataFrame) -> DataFrame:
    columns = {"timestamp", *gold.SALE_COLUMNS, *gold.TIE_BREAKERS}.intersection(
        df.columns
    )
    return df.where(gold.is_sale()).select(
        _address_key().alias(_ADDRESS_KEY), *sorted(columns)
    )


def _latest_sale_per_address(sales: DataFrame, *tie_breakers: str) -> DataFrame:
    return latest_per_key(
        sales, [_ADDRESS_KEY], [*gold.sale_recency_columns(sales), *tie_breakers]
    )


IncrementalGold = IncrementalRisk | IncrementalTopSales


class IncrementalLake:
    """A keyed Silver table and both Gold tables, updated incrementally from change batches."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.silver = KeyedSilver(spark, lake.silver)
        self._risk = IncrementalRisk(spark, lake)
        self._top_sales = IncrementalTopSales(spark, lake)
        self._lake = lake

    def load(self, raw: DataFrame, changes: DataFrame | None = None) -> None:
        """Run the initial load from each transaction's latest delivery and any ``changes``.

        Completed steps are skipped on a rerun.
        """
        if not self.silver.table.current():
            self.silver.load(get_latest_deliveries(raw))
        if changes is not None and not self.silver.table.has(_BASE_CHANGES_LABEL):
            loaded = [
                target
                for target in (self._risk, self._top_sales)
                if target.table.current()
            ]
            apply_changes(changes, _BASE_CHANGES_LABEL, self.silver, *loaded)
        for target in (self._risk, self._top_sales):
            if not target.table.current():
                target.add(
                    self.silver.read(), self.silver.table.require_current().label
                )
        publish(self._risk, self._top_sales, self._lake)

    def correct(self, changes: DataFrame, label: str, in_order: bool = False) -> None:
        """Apply one batch of changes with ``apply_changes`` and publish Gold."""
        apply_changes(
            changes, label, self.silver, self._risk, self._top_sales, in_order=in_order
        )
        publish(self._risk, self._top_sales, self._lake)

    def withdraw(self, deletes: DataFrame, label: str) -> None:
        """Apply one batch of deletes idempotently and publish Gold."""
        apply_deletes = partial(self.silver.withdraw, deletes)
        _apply_once(apply_deletes, label, self.silver, self._risk, self._top_sales)
        publish(self._risk, self._top_sales, self._lake)

    def transaction_count(self) -> int:
        """Return Silver's row count as of the last completed batch, using Gold to avoid a scan."""
        return self._risk.transaction_count()


def publish(risk: IncrementalRisk, top_sales: IncrementalTopSales, lake: Lake) -> None:
    """Overwrite the two business-facing Gold tables with the current incremental results."""
    gold.publish_risk(risk.table.read(), lake)
    gold.publish_top_sales(top_sales.table.read(), lake)


def apply_changes(
    changes: DataFrame,
    label: str,
    silver: KeyedSilver,
    *targets: IncrementalGold,
    in_order: bool = False,
) -> None:
    """Merge one batch of changes into Silver and propagate it to the Gold tables.

    Steps already committed under this label are skipped, so retries and replays are idempotent.
    Set ``in_order`` if only the latest batch can be replayed, which avoids searching the history.
    A batch interrupted between Silver and Gold is completed before another is merged.
    """
    _apply_once(
        partial(silver.merge, changes), label, silver, *targets, in_order=in_order
    )


def _apply_once(
    update_silver: Callable[[str], None],
    label: str,
    silver: KeyedSilver,
    *targets: IncrementalGold,
    in_order: bool = False,
) -> None:
    is_applied = VersionLog.is_at if in_order else VersionLog.has

    def sync_gold() -> None:
        silver_label = silver.table.require_current().label
        for target in targets:
            if target.table.require_current().label != silver_label:
                with scratch_scope(silver.table.spark):
                    target.apply(silver.delta(silver_label), silver_label)

    sync_gold()
    if not is_applied(silver.table, label):
        update_silver(label)
        sync_gold()


def apply_by_month(
    changes: DataFrame, silver: KeyedSilver, *targets: IncrementalGold
) -> None:
    """Apply complete months of changes in order of arrival, each labelled with its month."""
    for period in list_arrival_periods(changes):
        apply_changes(period.rows_of(changes), period.month, silver, *targets)


def read_all_versions(gold_table: IncrementalGold) -> DataFrame:
    """Return the union of all versions of a Gold table, with each version's label in ``stage``."""
    snapshots = (
        gold_table.table.read(version=version).select(
            F.lit(version.label).alias("stage"), "*"
        )
        for version in gold_table.table.history()
    )
    return reduce(DataFrame.unionByName, snapshots)
