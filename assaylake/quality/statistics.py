"""Exact metrics for column-level rules: statistics and uniqueness.

Most are aggregates computed in the same scan as the other rules. Uniqueness, distinct counts and
medians need a separate pass over only their columns, in which no task holds an entire column.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.quantiles import exact_quantiles
from assaylake.quality.rules import UNIQUENESS_TYPES, RuleType

SEPARATE_PASS_TYPES = (
    *UNIQUENESS_TYPES,
    RuleType.DISTINCT_COUNT,
    RuleType.DISTINCT_SHARE,
    RuleType.MEDIAN,
)


def to_finite_double(value: Column) -> Column:
    """Cast a value to double, returning null unless its string form is a finite number."""
    number = value.cast("string").try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def statistic_aggregate(
    rule_type: RuleType, value: Column, row_count: Column
) -> Column:
    """Return the statistic's aggregate, or its empty-input value if it needs a separate pass."""
    # Decimal sums are exact; fall back to doubles only on overflow.
    total = F.coalesce(F.try_sum(value).cast("double"), F.sum(value.cast("double")))
    aggregates = {
        RuleType.ROW_COUNT: row_count,
        RuleType.MEAN: F.try_divide(total, F.count(value)),
        RuleType.DEVIATION: F.stddev_samp(value),
        RuleType.MAXIMUM: F.max(value),
        RuleType.MINIMUM: F.min(value),
        RuleType.SUM: total,
        RuleType.DISTINCT_COUNT: F.lit(0),
    }
    return aggregates.get(rule_type, F.lit(None)).cast("double")


def compute_uniqueness_stats(
    df: DataFrame, keys: Sequence[str], values: Sequence[Column], rule_type: RuleType
) -> DataFrame:
    """Compute a uniqueness metric per key, ignoring rows with a null value.

    Distinct count and distinct share rules return ``statistic``. Other rules return ``repeated``,
    the number of rows whose values occur more than once.
    """
    aliases = [f"value_{index}" for index in range(len(values))]
    non_null_df = df.select(*keys, *values).toDF(*keys, *aliases).dropna(subset=aliases)
    distinct_count = F.count("*")
    occurrences = F.col("count")
    aggregates = {
        RuleType.DISTINCT_COUNT: distinct_count,
        RuleType.DISTINCT_SHARE: F.try_divide(distinct_count, F.sum(occurrences)),
    }
    by_key = non_null_df.groupBy(*keys, *aliases).count().groupBy(*keys)
    if rule_type in aggregates:
        return by_key.agg(aggregates[rule_type].cast("double").alias("statistic"))
    return by_key.agg(F.sum(F.when(occurrences > 1, occurrences)).alias("repeated"))


def compute_median(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the exact median per key as ``statistic``; even counts average the middle two."""
    quantiles = dict.fromkeys(["lower", "upper"], Fraction(1, 2))
    values_df = df.select(*keys, value.alias("number"))
    quantiles_df = exact_quantiles(
        values_df, keys, "number", quantiles, exceeded=["upper"]
    )
    median = F.col("lower").cast("double") / 2 + F.col("upper").cast("double") / 2
    return quantiles_df.select(*keys, median.alias("statistic"))
