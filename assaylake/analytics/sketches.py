"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import NUMBER_TYPE
from assaylake.functions.times import format_year_month
from assaylake.operators.arrivals import arrival_date
from assaylake.operators.cleaning import NUMBER_COLUMNS
from assaylake.operators.joins import lookup_join
from assaylake.operators.quantiles import exact_quantiles
from assaylake.sources.scratch import materialize, stage

PERCENTILES = (1, 25, 50, 75, 95, 99)

# 2**14 registers take 8 KB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size takes 50 KB and has a rank error within 0.15%.
_KLL_K = 2000
# Below this magnitude, a value with four decimal places round-trips through a double.
_DOUBLE_PRECISION_LIMIT = 1e11
_MERGE_SALT_BUCKETS = 256


def build_daily_address_sketches(raw: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of receivers per region and arrival date."""
    address = F.col("receiving_address")
    # Hash first because the sketch skips empty strings, which count as addresses here.
    hashed = F.when(address.isNotNull(), F.xxhash64(address))
    return raw.groupBy("location_region", arrival_date()).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K).alias("addresses"),
    )


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct receivers per region, by month and for 'all'."""
    periods = F.explode(F.array(format_year_month(F.col("arrival_date")), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("location_region", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias(
                "address_estimate"
            ),
        )
    )


def estimate_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of amount and risk score per region, without interpolation.

    The KLL sketch stores doubles, so a group falls back to exact quantiles if any of its
    estimates is large enough to lose precision.
    """
    keys = ["location_region", "column_name"]
    values = silver.unpivot(
        "location_region", list(NUMBER_COLUMNS), "column_name", "value"
    )
    probabilities = {
        f"p{percentile}": Fraction(percentile, 100) for percentile in percentiles
    }
    value = F.col("value").cast("double")
    kll_k = F.lit(_KLL_K)
    ranks = F.lit([float(probability) for probability in probabilities.values()])
    merged = (
        values.groupBy(*keys, _merge_salt())
        .agg(
            F.count(value).alias("values"),
            F.kll_sketch_agg_double(value, kll_k).alias("sketch"),
        )
        .groupBy(keys)
        .agg(
            F.sum("values").alias("value_count"),
            F.kll_merge_agg_double("sketch", kll_k).alias("sketch"),
        )
        .where(F.col("value_count") > 0)
    )
    approx_quantiles = F.kll_sketch_get_quantile_double("sketch", ranks).alias("rough")
    groups = materialize(merged.select(*keys, "value_count", approx_quantiles))
    too_large = (
        F.greatest(F.array_max("rough"), -F.array_min("rough"))
        >= _DOUBLE_PRECISION_LIMIT
    )
    group_columns = [*keys, "value_count"]
    estimates = groups.where(~too_large).select(
        *group_columns, F.col("rough").cast(f"array<{NUMBER_TYPE}>").alias("estimates")
    )
    if not groups.where(too_large).isEmpty():
        fallback_values = lookup_join(
            values, stage(groups.where(too_large).drop("rough")), keys, null_safe=True
        )
        exact = exact_quantiles(fallback_values, group_columns, "value", probabilities)
        estimates = estimates.union(
            exact.select(*group_columns, F.array(*probabilities))
        )
    return estimates.select(
        "*", F.posexplode("estimates").alias("place", "estimate")
    ).select(
        *keys,
        F.get(F.lit(list(percentiles)), "place").alias("percentile_no"),
        "value_count",
        "estimate",
    )


def find_frequent_receivers(raw: DataFrame, support: float = 0.005) -> DataFrame:
    """Find receivers with a relative frequency of at least ``support``.

    Uses a single-pass frequent-items sketch that never undercounts and is sized to keep the
    overcount below ``support / 4``. False positives are possible, but not below ``support / 2``.
    """
    max_items_tracked = F.lit(ceil(12 / support))
    top_k = F.lit(ceil(2 / support))
    address = F.col("receiving_address")
    partial_sketches = (
        raw.select(address)
        .where(address.isNotNull())
        .groupBy(_merge_salt())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", address, max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to finalize, yields no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
    return merged.select(
        top_items.alias("receiving_address", "row_estimate"), "total_rows"
    ).where(F.col("row_estimate") >= F.col("total_rows") * (support * 0.75))


def _merge_salt() -> Column:
    """Return a salt key for a two-stage merge, so that no single task receives every sketch."""
    return (F.spark_partition_id() % _MERGE_SALT_BUCKETS).alias("merge_group")
