"""Sales analytics per receiving address. Every function takes a Silver DataFrame."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.numbers import (
    decimal_comma,
    mean_from_total,
    total,
    sum_subtotals,
)
from assaylake.operators.cleaning import NUMBER_COLUMNS, event_time
from assaylake.operators.intervals import top_as_of_each_date
from assaylake.operators.ordered import OrderedGroups
from assaylake.operators.ranking import latest_per_key, top_per_key
from assaylake.plans.gold import (
    TIE_BREAKERS,
    TOP_SALES_LIMIT,
    sales_rank_order,
    is_sale,
    latest_sales,
    sale_recency_columns,
)


def build_sales_extract(silver: DataFrame) -> DataFrame:
    """Return all sales, with numeric columns formatted as in the Gold tables."""
    return silver.where(is_sale()).select(
        "txn_id",
        "receiving_address",
        *(decimal_comma(F.col(name)).alias(name) for name in NUMBER_COLUMNS),
        "data_transacao",
        "hora_transacao",
    )


def rank_sales_by_recency(silver: DataFrame) -> DataFrame:
    """Rank each address's sales newest first, adding the previous sale's amount and time gap."""
    tie_breakers = [name for name in TIE_BREAKERS if name in silver.columns]
    sales = silver.where(is_sale()).select(
        "receiving_address", "amount", event_time().alias("happened"), *tie_breakers
    )
    newest_first = [F.desc_nulls_last(name) for name in ("happened", *tie_breakers)]
    groups = OrderedGroups.of(sales, ["receiving_address"], newest_first)
    return groups.annotate(carry=["amount", "happened"]).frame.select(
        "receiving_address",
        F.col("position").alias("recency_no"),
        "txn_id",
        "amount",
        F.col("following.amount").alias("previous_amount"),
        (F.col("happened") - F.col("following.happened")).alias("gap_seconds"),
    )


def get_top_sales_per_region(silver: DataFrame, n: int = TOP_SALES_LIMIT) -> DataFrame:
    """Return the ``n`` largest latest sales per region.

    Each address is ranked only in the region of its latest sale.
    """
    return top_per_key(
        latest_sales(silver), ["location_region"], sales_rank_order(), n
    ).select(
        "location_region",
        "rank_no",
        "receiving_address",
        "amount",
        "data_transacao",
        "hora_transacao",
    )


def get_top_sales_by_day(silver: DataFrame, n: int = TOP_SALES_LIMIT) -> DataFrame:
    """Return the top ``n`` latest sales as of the end of each day that has a sale.

    Only an address's last sale of the day is eligible, and it stays valid until the address's next
    sale date. This limits the window to one row per address and day, even for skewed keys.
    """
    output_columns = ["receiving_address", "txn_id", "amount", "data_transacao"]
    sales = silver.where(is_sale() & event_time().isNotNull())
    daily_latest = latest_per_key(
        sales, ["receiving_address", "data_transacao"], sale_recency_columns(sales)
    )
    window = Window.partitionBy("receiving_address").orderBy("data_transacao")
    intervals = daily_latest.select(
        *output_columns, F.lead("data_transacao").over(window).alias("replaced_on")
    )
    top_n = top_as_of_each_date(
        intervals, "data_transacao", "replaced_on", sales_rank_order(), n
    )
    return top_n.select("as_of_date", "rank_no", *output_columns)


def build_address_profiles(silver: DataFrame) -> DataFrame:
    """Aggregate payers, sales, mean risk, date range and main region per receiving address."""
    # A struct key is never null, so the join can reuse the partitioning of both aggregations.
    keyed = silver.withColumn("address", F.struct("receiving_address"))
    sale_amount = F.when(is_sale(), F.col("amount"))
    per_region = keyed.groupBy("address", "location_region").agg(
        F.count("*").alias("rows"),
        F.count_if(is_sale()).alias("sales"),
        total(sale_amount).alias("sold"),
        F.max(sale_amount).alias("largest"),
        total("risk_score").alias("score_total"),
        F.count("risk_score").alias("scores"),
        F.min("data_transacao").alias("first"),
        F.max("data_transacao").alias("last"),
    )
    region = F.col("location_region")
    frequency_sort_key = F.when(region.isNotNull(), F.struct(-F.col("rows"), region))
    aggs = {
        "sale_count": F.sum("sales"),
        "sale_amount": sum_subtotals("sold"),
        "max_sale": F.max("largest"),
        "mean_risk": mean_from_total(sum_subtotals("score_total"), F.sum("scores")),
        "first_date": F.min("first"),
        "last_date": F.max("last"),
        "main_region": F.min(frequency_sort_key)["location_region"],
    }
    profiles = per_region.groupBy("address").agg(
        F.sum("rows").alias("row_count"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    payers = keyed.groupBy("address").agg(
        F.count_distinct("sending_address").alias("payer_count")
    )
    return profiles.join(payers, "address").select(
        "address.receiving_address", "row_count", "payer_count", *aggs
    )
