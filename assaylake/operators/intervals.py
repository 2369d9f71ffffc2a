"""Point-in-time top-N queries over rows with validity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.ranking import top_per_key
from assaylake.sources.scratch import materialize

# The years 1 to 9999 have fewer than 2**22 days.
_LEVELS = 22
_BLOCK_LENGTHS = [2**level for level in range(_LEVELS)]


def top_as_of_each_date(
    df: DataFrame, start: str, end: str, order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows valid on each distinct start date (``as_of_date``).

    A row is valid over ``[start, end)``; a null end is open-ended. Exploding each row by day would
    multiply the table size by the length of the history. Instead, each range is decomposed into
    dyadic intervals (aligned blocks of 1, 2, 4, ... days). Each block keeps its top ``n`` rows,
    and each date ranks only the top rows of the blocks that contain it.
    """
    top_per_range = materialize(
        top_per_key(df, [start, end], order_by, n).drop("rank_no")
    )
    lengths = F.explode(F.lit(_BLOCK_LENGTHS))
    length = F.col("_length")

    start_block = F.ceil(_day_number(start) / length)
    end_block = F.floor(F.coalesce(_day_number(end), F.lit(2**_LEVELS)) / length)
    # At each level, only the outermost blocks of a range can lack a sibling to merge with.
    unpaired = F.array(
        F.when(start_block % 2 == 1, start_block),
        F.when(end_block % 2 == 1, end_block - 1),
    )
    blocks = (
        top_per_range.withColumn("_length", lengths)
        .where(start_block < end_block)
        .withColumn("_block", F.explode(F.array_compact(unpaired)))
    )
    top_per_block = top_per_key(blocks, ["_length", "_block"], order_by, n).drop(
        "rank_no"
    )

    dates = (
        top_per_range.select(F.col(start).alias("as_of_date"))
        .distinct()
        .withColumn("_length", lengths)
        .withColumn("_block", F.floor(_day_number("as_of_date") / length))
    )
    candidates = dates.join(top_per_block, ["_length", "_block"]).drop(
        "_length", "_block"
    )
    return top_per_key(candidates, ["as_of_date"], order_by, n)


def _day_number(date_col: str) -> Column:
    return F.datediff(date_col, F.lit("0001-01-01").cast("date")) + 1
