"""Analytical queries over a data directory. Queries that write tables use a new lake."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.analytics import network, risk, sales, sketches
from assaylake.operators.cleaning import clean
from assaylake.plans.gold import latest_sales
from assaylake.sources.lake import Lake
from assaylake.sources.tables import read_raw, write_table


def latest_sale_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most recent sale of each receiving address."""
    return latest_sales(_load_silver(spark, data_dir)).select(
        "receiving_address",
        "txn_id",
        "amount",
        "location_region",
        "data_transacao",
        "hora_transacao",
    )


def sale_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each address's sales by recency and compare each with the previous sale."""
    return sales.rank_sales_by_recency(_load_silver(spark, data_dir))


def top_three_latest_sales_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest sale per address within each region and return the top three."""
    return sales.get_top_sales_per_region(_load_silver(spark, data_dir))


def top_three_latest_sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily point-in-time snapshots of the top three latest sales."""
    return sales.get_top_sales_by_day(_load_silver(spark, data_dir))


def sales_decimal_comma_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reporting extract of all sales, formatted with decimal commas."""
    extract = sales.build_sales_extract(_load_silver(spark, data_dir))
    return write_table(extract, Lake.fresh(spark).table("gold/sales_extract"))


def receiving_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each receiving address to help assess whether a top sale is an outlier."""
    return sales.build_address_profiles(_load_silver(spark, data_dir))


def risk_zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how imputing missing scores with zero biases each region's mean and rank."""
    return risk.compute_zero_fill_bias(read_raw(spark, data_dir))


def amount_weighted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean risk weighted by transaction amount."""
    return risk.compute_weighted_risk(_load_silver(spark, data_dir))


def daily_region_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write volume, sales and mean risk per region and day, with a seven-day rolling mean."""
    trend = risk.compute_daily_trend(_load_silver(spark, data_dir))
    return write_table(trend, Lake.fresh(spark).table("gold/daily_region_risk"))


def region_type_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and risk by region, type and hour, with all subtotals for drill-down."""
    return risk.build_risk_cube(_load_silver(spark, data_dir))


def ip_prefix_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cleaned IP prefixes by mean risk."""
    return risk.rank_prefixes_by_risk(read_raw(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate monthly and overall distinct receivers."""
    daily = sketches.build_daily_address_sketches(read_raw(spark, data_dir))
    return sketches.estimate_distinct_addresses(
        write_table(daily, Lake.fresh(spark).table("address_sketches"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of amount and risk score per region, to help set rule thresholds."""
    return sketches.estimate_quantiles(_load_silver(spark, data_dir))


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that receive at least 0.5% of transactions."""
    return sketches.find_frequent_receivers(read_raw(spark, data_dir))


def fraud_address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into connected components of scam and phishing payments."""
    return network.find_fraud_rings(read_raw(spark, data_dir))


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfer hops to each address from the nearest fraud recipient."""
    return network.compute_fraud_exposure(read_raw(spark, data_dir))


def address_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk through the payment graph from payers to receivers."""
    return network.compute_network_risk(_load_silver(spark, data_dir))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_raw(spark, data_dir))
