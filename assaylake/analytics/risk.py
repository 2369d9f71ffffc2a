"""Risk score aggregations by region, time, transaction type and IP prefix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.numbers import (
    is_missing,
    mean_from_total,
    total,
    sum_subtotals,
)
from assaylake.functions.times import epoch_to_hour
from assaylake.operators.cleaning import clean, event_time
from assaylake.operators.ordered import rank_all
from assaylake.operators.ranking import descending_order
from assaylake.plans.gold import is_sale

_TREND_WINDOW_DAYS = 7


def compute_zero_fill_bias(raw: DataFrame) -> DataFrame:
    """Compute each region's mean risk and rank with and without zero-imputed scores."""
    cleaned = clean(raw.withColumn("filled", is_missing(F.col("risk_score"))))
    is_imputed = F.col("filled")
    score = F.col("risk_score")
    reported_score = F.when(~is_imputed, score)
    region_stats = cleaned.groupBy("location_region").agg(
        F.count_if(is_imputed).alias("filled_rows"),
        F.count_if(score.isNull()).alias("unparsable_rows"),
        F.count(reported_score).alias("reported_rows"),
        F.try_avg(score).alias("mean_with_fill"),
        F.try_avg(reported_score).alias("mean_reported"),
    )
    for suffix in ("with_fill", "reported"):
        order = descending_order(f"mean_{suffix}", "location_region")
        region_stats = rank_all(region_stats, order, f"rank_{suffix}")
    return region_stats


def compute_weighted_risk(silver: DataFrame) -> DataFrame:
    """Compute amount-weighted and unweighted mean risk per region.

    Only rows with a positive amount and a non-null score are included.
    """
    amount = F.col("amount")
    score = F.col("risk_score")
    # Mask instead of filtering so that Spark does not evaluate the cleaning expressions twice.
    is_valid = (amount > 0) & score.isNotNull()
    weight = F.when(is_valid, amount)
    risk = F.when(is_valid, score).cast("double")
    return (
        silver.groupBy("location_region")
        .agg(
            F.count_if(is_valid).alias("row_count"),
            total(weight).alias("amount_sum"),
            (F.sum(weight * risk) / F.sum(weight.cast("double"))).alias(
                "weighted_risk"
            ),
            F.avg(risk).alias("plain_risk"),
        )
        .where(F.col("row_count") > 0)
    )


def compute_daily_trend(silver: DataFrame) -> DataFrame:
    """Compute volume, sales, mean risk and seven-day rolling mean risk per region and day.

    The rolling mean averages individual scores rather than daily means.
    """
    daily_stats = (
        silver.where(event_time().isNotNull())
        .groupBy("location_region", "data_transacao")
        .agg(
            F.count("*").alias("row_count"),
            total(F.when(is_sale(), F.col("amount"))).alias("sale_amount"),
            *_risk_score_aggregates(),
        )
    )
    rolling_window = (
        Window.partitionBy("location_region")
        .orderBy(F.unix_date("data_transacao"))
        .rangeBetween(1 - _TREND_WINDOW_DAYS, Window.currentRow)
    )
    overflowed = F.bool_or(F.col("score_total").isNull()).over(rolling_window)
    rolling_aggs = {
        "week_total": F.when(
            ~overflowed, F.try_sum("score_total").over(rolling_window)
        ),
        "week_count": F.sum("score_count").over(rolling_window),
    }
    return daily_stats.withColumns(rolling_aggs).select(
        "location_region",
        "data_transacao",
        "row_count",
        "sale_amount",
        mean_from_total(F.col("score_total"), F.col("score_count")).alias("mean_risk"),
        mean_from_total(F.col("week_total"), F.col("week_count")).alias("mean_risk_7d"),
    )


def build_risk_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of volume and mean risk by region, transaction type and hour of day.

    ``total_level`` is the grouping ID, a bitmask of rolled-up dimensions (region 4, type 2, hour 1).
    Pre-aggregating to the finest grain means input rows are aggregated once, not eight times.
    """
    dimensions = ["location_region", "transaction_type", "hour_of_day"]
    pre_aggregated = (
        silver.withColumn("hour_of_day", epoch_to_hour(event_time()))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("rows"),
            total("amount").alias("amount"),
            *_risk_score_aggregates(),
        )
    )
    mean = mean_from_total(sum_subtotals("score_total"), F.sum("score_count"))
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("rows").alias("row_count"),
        sum_subtotals("amount").alias("amount_sum"),
        mean.alias("mean_risk"),
    )
    return cube.select(
        "total_level", *dimensions, "row_count", "amount_sum", "mean_risk"
    )


def rank_prefixes_by_risk(raw: DataFrame) -> DataFrame:
    """Rank IP prefixes by mean risk and count the rows whose prefix needed repair."""
    cleaned = clean(raw.withColumn("repaired", F.col("ip_prefix").contains(",")))
    aggs = {
        "row_count": F.count("*"),
        "repaired_rows": F.count_if("repaired"),
        "address_count": F.count_distinct("receiving_address"),
        "mean_risk": F.try_avg("risk_score"),
    }
    prefixes = cleaned.groupBy("ip_prefix").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    ranked = rank_all(prefixes, descending_order("mean_risk", "ip_prefix"))
    return ranked.select("ip_prefix", "rank_no", *aggs)


def _risk_score_aggregates() -> list[Column]:
    return [
        total("risk_score").alias("score_total"),
        F.count("risk_score").alias("score_count"),
    ]
