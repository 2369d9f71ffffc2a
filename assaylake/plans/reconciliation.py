"""Reconciliation of row counts and amounts between the raw, quarantine and Silver tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import clean_number, total, sum_subtotals
from assaylake.operators.arrivals import arrival_date
from assaylake.plans.upsert import get_latest_deliveries
from assaylake.sources.tables import write_single_file

_ROW_CATEGORIES = ("raw", "dropped", "quarantined", "silver")
_MEASURES = ("rows", "amount")
_MAX_REPORTED_DAYS = 10


class ReconciliationError(RuntimeError):
    """Raised when the stored tables do not reconcile with the raw table."""


def compute_daily_balance(
    raw: DataFrame, quarantine: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return raw, dropped, quarantined and Silver row counts and amounts per arrival date.

    Dropped rows are all but each transaction's latest delivery. They are derived from the raw
    table alone, so a row lost during a load cannot be miscounted as dropped.
    """
    raw_amount = clean_number(F.col("amount"))
    sources = {
        "raw": (raw, raw_amount),
        "latest": (get_latest_deliveries(raw), raw_amount),
        "quarantined": (quarantine, raw_amount),
        "silver": (silver, F.col("amount")),
    }
    source_totals = (
        df.withColumn("amount", amount)
        .groupBy(arrival_date())
        .agg(F.count("*").alias("rows"), total("amount").alias("amount"))
        .withColumn("place", F.lit(category))
        for category, (df, amount) in sources.items()
    )

    def sum_measure(category: str, measure: str) -> Column:
        subtotal = F.when(F.col("place") == category, F.col(measure)).otherwise(0)
        return sum_subtotals(subtotal).alias(f"{category}_{measure}")

    aggregates = [
        sum_measure(category, measure) for category in sources for measure in _MEASURES
    ]
    dropped = {
        f"dropped_{measure}": F.try_subtract(f"raw_{measure}", f"latest_{measure}")
        for measure in _MEASURES
    }
    output_cols = [
        f"{category}_{measure}" for measure in _MEASURES for category in _ROW_CATEGORIES
    ]
    daily = (
        reduce(DataFrame.unionByName, source_totals)
        .groupBy("arrival_date")
        .agg(*aggregates)
    )
    return daily.withColumns(dropped).select("arrival_date", *output_cols)


def reconcile(
    raw: DataFrame, quarantine: DataFrame, silver: DataFrame, path: str
) -> DataFrame:
    """Write and return the daily balance; raise ``ReconciliationError`` on any mismatch."""
    balance = write_single_file(
        compute_daily_balance(raw, quarantine, silver), path, "arrival_date"
    )
    mismatches = balance.where(~(_is_balanced("rows") & _is_balanced("amount"))).take(
        _MAX_REPORTED_DAYS
    )
    if mismatches:
        dates = ", ".join(str(row.arrival_date) for row in mismatches)
        raise ReconciliationError(
            f"Arrivals do not balance, first on {dates}. See {path}"
        )
    return balance


def _is_balanced(measure: str) -> Column:
    raw_total, *subtotals = (
        F.col(f"{category}_{measure}") for category in _ROW_CATEGORIES
    )
    return raw_total.eqNullSafe(reduce(F.try_add, subtotals))
