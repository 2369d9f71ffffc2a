"""Data quality monitoring over time: violation rates, late arrivals, score drift and outliers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.numbers import clean_number, percent
from assaylake.functions.times import epoch_to_date, truncate_to_week
from assaylake.operators.arrivals import (
    LATE_THRESHOLD_SECONDS,
    arrival_date,
    arrival_delay,
)
from assaylake.operators.cleaning import event_time
from assaylake.operators.joins import lookup_join
from assaylake.operators.quantiles import exact_quantiles
from assaylake.quality.rules import (
    PLAIN_NUMBER_PATTERN,
    VALID_REGIONS,
    RowChecks,
    violation_counts,
)
from assaylake.sources.scratch import materialize, stage
from assaylake.sources.tables import row_count, overwrite_partitions

_SCORE_BINS = 10
_BIN_WIDTH = 10


def count_daily_violations(raw: DataFrame, checks: RowChecks) -> DataFrame:
    """Count total rows and violations per arrival date and rule."""
    return (
        raw.groupBy(arrival_date())
        .agg(F.count("*").alias("row_count"), *violation_counts(checks))
        .unpivot(
            ["arrival_date", "row_count"], list(checks), "rule_name", "unexpected_count"
        )
    )


def record_history(violations: DataFrame, path: str) -> DataFrame:
    """Overwrite the violations' date partitions and return the full history with alert flags.

    Alerts are derived from the stored counts, so reprocessing a day also corrects the days that
    use it as a baseline.
    """
    return flag_violation_spikes(overwrite_partitions(violations, path, "arrival_date"))


def flag_violation_spikes(
    history: DataFrame, lookback_days: int = 7, factor: int = 3
) -> DataFrame:
    """Flag days when a rule's violation rate exceeds ``factor`` times its lookback window rate."""
    lookback = (
        Window.partitionBy("rule_name")
        .orderBy(F.unix_date("arrival_date"))
        .rangeBetween(-lookback_days, -1)
    )
    rows = F.col("row_count")
    unexpected = F.col("unexpected_count")
    prior_rows = F.sum(rows).over(lookback)
    prior_unexpected = F.sum(unexpected).over(lookback)
    wide_type = "decimal(38,0)"
    is_spike = (
        unexpected.cast(wide_type) * prior_rows
        > prior_unexpected.cast(wide_type) * rows * factor
    )
    return history.select(
        "arrival_date",
        "rule_name",
        "row_count",
        "unexpected_count",
        percent(unexpected, rows).alias("unexpected_percent"),
        percent(prior_unexpected, prior_rows).alias("previous_percent"),
        is_spike.eqNullSafe(True).alias("is_alert"),
    )


def estimate_violation_rates(
    raw: DataFrame, checks: RowChecks, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each rule's violation rate from a sample of a table read from Parquet.

    Rows are sampled by a hash that includes their file name and row index. The sample is thus
    deterministic across clusters and split sizes, and exact duplicates are sampled independently.
    """
    row_hash = F.xxhash64(
        F.lit(seed), "txn_id", "_metadata.file_name", "_metadata.row_index"
    )
    sample = raw.where(row_hash / 2.0**64 + 0.5 < fraction)
    return (
        sample.agg(F.count("*").alias("sample_rows"), *violation_counts(checks))
        .unpivot("sample_rows", list(checks), "rule_name", "unexpected_count")
        .select(
            "rule_name",
            row_count(raw).alias("total_rows"),
            "sample_rows",
            F.try_divide("unexpected_count", "sample_rows").alias("estimated_rate"),
        )
    )


def profile_arrival_delays(raw: DataFrame) -> DataFrame:
    """Return delay statistics and the number of distinct transaction dates per arrival date."""
    event_date = epoch_to_date(event_time()).alias("event_date")
    grouped = raw.groupBy(arrival_date(), arrival_delay().alias("delay"), event_date)
    histogram = materialize(grouped.count())
    delay = F.col("delay")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = histogram.groupBy("arrival_date").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(delay.isNull()).alias("no_time_rows"),
        count_rows_where(delay < 0).alias("future_rows"),
        count_rows_where(delay > LATE_THRESHOLD_SECONDS).alias("late_rows"),
        F.max(delay).alias("max_delay"),
        F.count_distinct("event_date").alias("dates_touched"),
    )
    probabilities = {"median_delay": Fraction(1, 2), "p99_delay": Fraction(99, 100)}
    quantiles = exact_quantiles(
        histogram, ["arrival_date"], "delay", probabilities, weight="count"
    )
    return counts.join(quantiles, "arrival_date", "left").select(
        "arrival_date",
        "row_count",
        "no_time_rows",
        "future_rows",
        "late_rows",
        *probabilities,
        "max_delay",
        "dates_touched",
    )


def compute_score_drift(raw: DataFrame) -> DataFrame:
    """Compute each region's weekly score population stability index (PSI) against prior weeks.

    Only well-formed scores count, so a spike in missing values is not mistaken for drift.
    Add-one smoothing keeps the index finite when a bin is empty.
    """
    event_date = epoch_to_date(event_time())
    last_bin_start = F.lit((_SCORE_BINS - 1) * _BIN_WIDTH)
    scores = (
        raw.where(F.col("location_region").isin(*VALID_REGIONS))
        .where(F.col("risk_score").rlike(PLAIN_NUMBER_PATTERN) & event_date.isNotNull())
        .select(
            "location_region",
            truncate_to_week(event_date).alias("week_start"),
            clean_number(F.col("risk_score")).alias("score"),
        )
    )
    capped_score = F.when(F.col("score").isNotNull(), F.least("score", last_bin_start))
    bin_cols = [f"bin_{index}" for index in range(_SCORE_BINS)]
    weekly_counts = (
        scores.withColumn("bin", F.floor(capped_score.cast("int") / _BIN_WIDTH))
        .groupBy("location_region", "week_start")
        .agg(
            F.count("bin").alias("score_count"),
            *(
                F.count_if(F.col("bin") == index).alias(name)
                for index, name in enumerate(bin_cols)
            ),
        )
        .where(F.col("score_count") > 0)
    )
    prior_weeks = (
        Window.partitionBy("location_region")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_psi_term(bin_col: str) -> Column:
        actual = (F.col(bin_col) + 1) / (F.col("score_count") + _SCORE_BINS)
        expected = (F.sum(bin_col).over(prior_weeks) + 1) / (
            F.sum("score_count").over(prior_weeks) + _SCORE_BINS
        )
        return (actual - expected) * F.ln(actual / expected)

    psi = sum(map(compute_psi_term, bin_cols), F.lit(0.0)).alias("stability_index")
    return weekly_counts.select("location_region", "week_start", "score_count", psi)


def find_amount_outliers(silver: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows whose amount is over ``iqr_multiplier`` IQRs outside its type's quartiles."""
    amounts = silver.select("txn_id", "transaction_type", "amount")
    probabilities = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    quartiles = exact_quantiles(amounts, ["transaction_type"], "amount", probabilities)
    # Widen by one IQR at a time, so a bound overflows to null only if no amount can lie beyond it.
    lower = F.col("q1")
    upper = F.col("q3")
    iqr = F.try_subtract("q3", "q1")
    for _ in range(iqr_multiplier):
        lower = F.try_subtract(lower, iqr)
        upper = F.try_add(upper, iqr)
    bounds = stage(quartiles.withColumns({"low": lower, "high": upper}))
    amount = F.col("amount")
    side = F.when(amount < F.col("low"), "low").when(amount > F.col("high"), "high")
    return (
        lookup_join(amounts, bounds, ["transaction_type"], null_safe=True)
        .select(*amounts.columns, *probabilities, side.alias("side"))
        .where(F.col("side").isNotNull())
    )
