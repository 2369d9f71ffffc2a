"""Exact quantiles for groups of any size, without fully sorting each group."""

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.numbers import signed_log_bucket
from assaylake.operators.joins import lookup_join
from assaylake.operators.ordered import OrderedGroups
from assaylake.sources.scratch import materialize, stage

# Buckets are about 0.5% wide; the full decimal range needs fewer than 33,000 of them.
_BUCKETS_PER_DOUBLING = 128


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probs: Mapping[str, Fraction],
    weight: str | None = None,
    exceeded: Collection[str] = (),
) -> DataFrame:
    """Return the value at rank ``ceil(p * n)`` of each key's ``n`` values, per ``p`` in ``probs``.

    Quantiles named in ``exceeded`` use the first rank strictly greater than ``p * n`` instead.
    Nulls are ignored, and ``weight`` is an optional frequency column. The first pass counts values
    in narrow buckets to find the bucket containing each rank. The second pass sorts only the
    distinct values in those buckets.
    """
    value = F.col(value_col)
    values = df.select(
        *keys, value_col, (F.col(weight) if weight else F.lit(1)).alias("_weight")
    )
    values = values.withColumn("_band", signed_log_bucket(value, _BUCKETS_PER_DOUBLING))
    count = F.sum(F.when(value.isNotNull(), F.col("_weight"))).alias("_count")
    bucket_keys = [*keys, "_band"]

    ranks = [
        _quantile_rank_in_bucket(keys, probs[name], name in exceeded).alias(name)
        for name in probs
    ]
    buckets = values.groupBy(bucket_keys).agg(count).select(*bucket_keys, *ranks)
    target_buckets = stage(buckets.dropna(how="all", subset=list(probs)))

    candidates = lookup_join(values, target_buckets, bucket_keys, null_safe=True)
    histogram = materialize(
        candidates.groupBy(*bucket_keys, *probs, value_col).agg(count)
    )
    cumulative = (
        OrderedGroups.of(histogram, bucket_keys, [value.asc()])
        .annotate(weight="_count")
        .frame
    )
    quantiles = (
        F.min(F.when(F.col("position") >= F.col(n), value)).alias(n) for n in probs
    )
    return cumulative.groupBy(*keys).agg(*quantiles)


def _quantile_rank_in_bucket(
    keys: Sequence[str], prob: Fraction, exceeded: bool
) -> Column:
    """Return the quantile's 1-based rank within a bucket, or null if it is in another bucket."""
    window = Window.partitionBy(*keys)
    count = F.col("_count")
    scaled = F.sum(count).over(window) * prob.numerator + (
        prob.denominator - 1 + exceeded
    )
    group_rank = F.call_function("div", scaled, F.lit(prob.denominator))
    bucket_rank = group_rank - (F.sum(count).over(window.orderBy("_band")) - count)
    return F.when(bucket_rank.between(1, count), bucket_rank)
