"""Tests that compare sketch estimates with exact results."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from assaylake.analytics import queries, sketches
from assaylake.operators.cleaning import NUMBER_COLUMNS, clean
from assaylake.sources.tables import read_raw
from tests.support import raw_table, rows_of, txn


def assert_percentiles_within_tolerance(estimates_df, silver_df):
    groups = defaultdict(list)
    for row in silver_df.select("location_region", *NUMBER_COLUMNS).collect():
        for column in NUMBER_COLUMNS:
            if row[column] is not None:
                groups[row.location_region, column].append(row[column])
    actual = rows_of(estimates_df)
    assert len(actual) == len(groups) * len(sketches.PERCENTILES)
    for region, column, percentile, count, estimate in actual:
        values = sorted(groups[region, column])
        quantile = percentile / 100
        min_rank = math.floor((quantile - 0.005) * count)
        max_rank = math.ceil((quantile + 0.005) * count)
        assert count == len(values)
        assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_approx_distinct_receivers_are_within_tolerance(spark, any_dir):
    groups = defaultdict(list)
    for row in read_raw(spark, any_dir).drop("memo").collect():
        for period in ("all", f"{row.arrived_at:%Y-%m}"):
            groups[row.location_region, period].append(row.receiving_address)
    actual = rows_of(queries.approx_distinct_addresses(spark, any_dir))
    assert len(actual) == len(groups)
    for region, period, row_count, estimate in actual:
        assert row_count == len(groups[region, period])
        assert estimate == pytest.approx(
            len(set(groups[region, period]) - {None}), rel=0.03
        )


def test_percentiles_are_within_rank_tolerance(spark, any_dir):
    silver_df = clean(read_raw(spark, any_dir))
    assert_percentiles_within_tolerance(
        queries.approx_value_quantiles(spark, any_dir), silver_df
    )


def test_percentiles_are_within_tolerance_after_merging_full_sketches(spark):
    value = F.col("id").cast("decimal(38,4)")
    columns = {"location_region": F.lit("Asia"), "amount": value, "risk_score": value}
    estimates_df = sketches.estimate_quantiles(
        spark.range(0, 400_000, 1, 16).withColumns(columns)
    )
    for _, _, percentile, _, estimate in estimates_df.collect():
        assert abs(estimate / 400_000 - Decimal(percentile) / 100) < 0.005


def test_percentiles_preserve_precision_of_large_amounts(spark):
    rng = random.Random(1)
    amounts = [f"{rng.randrange(10**25)}.0001" for _ in range(50)]
    silver_df = clean(
        raw_table(spark, *(txn(1, amount=a, location_region=None) for a in amounts))
    )
    assert_percentiles_within_tolerance(
        sketches.estimate_quantiles(silver_df), silver_df
    )


def test_heavy_hitters_include_all_frequent_and_no_rare_addresses(spark, any_dir):
    rows = read_raw(spark, any_dir).select("receiving_address").dropna().collect()
    counts = Counter(address for (address,) in rows)
    actual = rows_of(queries.approx_heavy_receivers(spark, any_dir))
    assert {a for a, count in counts.items() if count >= 0.005 * len(rows)} <= {
        r[0] for r in actual
    }
    for address, estimate, total in actual:
        assert total == len(rows) and counts[address] >= 0.0025 * total
        assert abs(estimate - counts[address]) <= 0.0025 * total


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    address = F.when(F.col("id") % 200 == 0, "heavy").otherwise(
        F.col("id").cast("string")
    )
    raw_df = spark.range(0, 400_000, 1, 16).select(address.alias("receiving_address"))
    ((receiver, estimate, _),) = sketches.find_frequent_receivers(raw_df).collect()
    assert receiver == "heavy" and abs(estimate - 2000) <= 1000
