"""Latest-per-key and top-N operators that limit rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_order(value: Column | str, tiebreaker: Column | str) -> list[Column]:
    """Return the standard ranking order: value descending, tiebreaker ascending, nulls last."""
    return [F.desc_nulls_last(value), F.asc_nulls_last(tiebreaker)]


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in ``rank_no``.

    Spark runs the rank filter as a window group limit on both sides of the shuffle, so each task
    shuffles at most ``n`` rows per key, regardless of skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency_cols`` descending with nulls last."""
    newest_first = [F.desc_nulls_last(column) for column in recency_cols]
    return top_per_key(df, keys, newest_first, 1).drop("rank_no")


def add_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "rank_no"
) -> DataFrame:
    """Number the rows of a small aggregate in one task. For large inputs, see ``OrderedGroups``."""
    return df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows of any size input, numbered in ``rank_no``, without a full sort."""
    return add_row_number(df.orderBy(*order_by).limit(n), order_by)
