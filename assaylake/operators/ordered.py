"""Row numbers, running totals and lag/lead for groups that may be too large for one task.

A regular window sorts a whole group in one task. Here, groups with hot keys are first
range-partitioned into consecutive slices. The window runs per slice, and a per-slice summary
propagates totals and lag/lead values across slice boundaries. Other groups form a single slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators.joins import lookup_join
from assaylake.operators.ranking import add_row_number
from assaylake.operators.skew import HotKeyDetector
from assaylake.sources.scratch import materialize, stage

_UNSPLIT = -1
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Create instances with ``of``."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
        hot: HotKeyDetector | None = None,
    ) -> "OrderedGroups":
        """Split hot key groups into slices. ``df`` is read repeatedly; stage it if expensive."""
        hot = HotKeyDetector(df, keys) if hot is None else hot
        unsplit = df.withColumns(
            {"_slice": F.lit(_UNSPLIT), "_place": F.lit(0).cast("bigint")}
        )
        if not hot:
            return cls(unsplit, keys, order_by, has_cuts=False)
        # Append the source partition id to the range key so exact duplicates can span slices.
        slices = (
            df.where(hot.matches)
            .withColumn("_source", F.spark_partition_id())
            .repartitionByRange(
                settings.get_shuffle_partitions(df.sparkSession),
                *keys,
                *order_by,
                "_source"
            )
            .sortWithinPartitions(*keys, *order_by)
            .drop("_source")
            .withColumn("_slice", F.spark_partition_id())
            .withColumn("_place", F.monotonically_increasing_id())
        )
        frame = unsplit.where(~hot.matches).unionByName(materialize(slices))
        return cls(frame, keys, order_by, has_cuts=True)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``, preserving the grouping."""
        return replace(self, frame=self.frame.where(condition))

    def annotate(
        self, carry: Sequence[str] = (), weight: str | None = None
    ) -> "OrderedGroups":
        """Add four window columns to ``frame``. Spark prunes any that are never selected.

        ``position`` is the row number in the group, or the running total of ``weight``, and
        ``group_total`` is the group's last position. ``previous`` and ``following`` are structs
        with the ``carry`` columns of the adjacent rows, or null at the group boundaries.
        """
        df = self.frame.withColumns(
            {
                "_weight": F.col(weight) if weight else F.lit(1),
                "_carried": F.struct(*carry) if carry else F.lit(True),
            }
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            *self.order, "_place"
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        annotated = df.withColumns(
            {
                "position": F.sum("_weight").over(running_window),
                "group_total": F.sum("_weight").over(
                    slice_window.rowsBetween(*_ALL_ROWS)
                ),
                "previous": F.lag("_carried").over(slice_window),
                "following": F.lead("_carried").over(slice_window),
            }
        )
        if self.has_cuts:
            annotated = self._bridge_cuts(
                annotated, df.where(F.col("_slice") != _UNSPLIT)
            )
        return replace(self, frame=annotated.drop("_weight", "_carried"))

    def _bridge_cuts(self, annotated: DataFrame, split_df: DataFrame) -> DataFrame:
        summaries = split_df.groupBy(*self.keys, "_slice").agg(
            F.sum("_weight").alias("weight"),
            F.min_by("_carried", "_place").alias("first"),
            F.max_by("_carried", "_place").alias("last"),
        )
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        correction = F.struct(
            (F.sum("weight").over(group_window) - F.col("weight")).alias("offset"),
            F.sum("weight").over(group_window.rowsBetween(*_ALL_ROWS)).alias("total"),
            F.lag("last").over(group_window).alias("previous"),
            F.lead("first").over(group_window).alias("following"),
        )
        corrections = stage(
            summaries.select(*self.keys, "_slice", correction.alias("_around"))
        )
        corrected = {
            "position": F.col("position") + F.coalesce("_around.offset", F.lit(0)),
            "group_total": F.coalesce("_around.total", "group_total"),
            "previous": F.coalesce("previous", "_around.previous"),
            "following": F.coalesce("following", "_around.following"),
        }
        joined = lookup_join(
            annotated, corrections, [*self.keys, "_slice"], "left", null_safe=True
        )
        return joined.withColumns(corrected).drop("_around")


def rank_all(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "rank_no"
) -> DataFrame:
    """Add a global row number, in one task for small inputs and by range partition otherwise."""
    staged = stage(df)
    if staged.rows <= settings.get_hot_key_threshold(df.sparkSession):
        return add_row_number(staged.frame, order_by, output_col)
    numbered = OrderedGroups.of(staged.frame, [], order_by).annotate().frame
    return numbered.select(*df.columns, F.col("position").cast("int").alias(output_col))
