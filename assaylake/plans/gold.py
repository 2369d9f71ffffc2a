"""The two Gold tables: mean risk per region, and top sales among each address's latest sale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.numbers import decimal_comma
from assaylake.operators.cleaning import event_time
from assaylake.operators.ranking import (
    descending_order,
    latest_per_key,
    add_row_number,
    top_n,
)
from assaylake.sources.lake import Lake
from assaylake.sources.tables import read_table, write_single_file

TOP_SALES_LIMIT = 3
# Raw columns required to build the two Gold tables.
REQUIRED_SILVER_COLUMNS = (
    "timestamp",
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "risk_score",
)
SALE_COLUMNS = (
    "receiving_address",
    "txn_id",
    "amount",
    "data_transacao",
    "hora_transacao",
)
# Tie-breakers for sales in the same second, in priority order. Columns not in Silver are skipped.
TIE_BREAKERS = ("txn_id", "file_id", "line_no", "arrived_at")

_RISK_SCHEMA = "rank_no int, location_region string, media_risk_score string"
_TOP_SALES_SCHEMA = (
    "rank_no int, receiving_address string, amount string, data_transacao date, "
    "hora_transacao string"
)


def is_sale() -> Column:
    """Return a predicate matching the exact transaction type 'sale', not other spellings."""
    return F.col("transaction_type") == "sale"


def sale_recency_columns(sales_df: DataFrame) -> list[Column]:
    """Return the sort keys that order sales by recency.

    Without transaction ids, the larger amount is the final tie-breaker for sales in the same
    second, which keeps reruns deterministic.
    """
    tie_breakers = [name for name in TIE_BREAKERS if name in sales_df.columns]
    if "txn_id" not in tie_breakers:
        tie_breakers.append("amount")
    return [event_time(), *map(F.col, tie_breakers)]


def sales_rank_order() -> list[Column]:
    """Return the sort order used to rank sales."""
    return descending_order("amount", "receiving_address")


def latest_sales(silver: DataFrame) -> DataFrame:
    """Return the latest sale for each receiving address; null addresses form one group."""
    return latest_per_key(
        silver.where(is_sale()), ["receiving_address"], sale_recency_columns(silver)
    )


def top_sales(latest: DataFrame, n: int = TOP_SALES_LIMIT) -> DataFrame:
    """Return the top ``n`` of the latest sales per address, ranked by amount in ``rank_no``."""
    output_columns = [name for name in SALE_COLUMNS if name in latest.columns]
    return top_n(latest.select(output_columns), sales_rank_order(), n).select(
        "rank_no", *output_columns
    )


def mean_risk_by_region(silver: DataFrame) -> DataFrame:
    """Return the unweighted ``mean_risk`` per raw region value, including invalid and null ones."""
    return silver.groupBy("location_region").agg(
        F.try_avg("risk_score").alias("mean_risk")
    )


def publish_risk(mean_risk_df: DataFrame, lake: Lake) -> DataFrame:
    """Rank regions by ``mean_risk`` and overwrite their Gold table.

    Numbers are formatted as decimal-comma strings only here, after all numeric sorting is done.
    """
    ranked_df = add_row_number(
        mean_risk_df, descending_order("mean_risk", "location_region")
    )
    formatted_risk = decimal_comma(F.col("mean_risk")).alias("media_risk_score")
    output_df = ranked_df.select("rank_no", "location_region", formatted_risk)
    return write_single_file(output_df, lake.risk_by_region, "rank_no")


def publish_top_sales(ranked_df: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the top sales Gold table with the output of ``top_sales``."""
    output_df = ranked_df.drop("txn_id").withColumn(
        "amount", decimal_comma(F.col("amount"))
    )
    return write_single_file(output_df, lake.top_sales, "rank_no")


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Union both Gold tables with shared ``gold_table``, ``label`` and ``value_text`` columns."""

    def normalize_schema(
        table_name: str, df: DataFrame, label_column: str, value_column: str
    ) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {label_column: "label", value_column: "value_text"}
        )
        return renamed_df.select(F.lit(table_name).alias("gold_table"), "*")

    risk_df = read_table(spark, lake.risk_by_region, _RISK_SCHEMA)
    sales_df = read_table(spark, lake.top_sales, _TOP_SALES_SCHEMA)
    return normalize_schema(
        "risk_by_region", risk_df, "location_region", "media_risk_score"
    ).unionByName(
        normalize_schema("top_sales", sales_df, "receiving_address", "amount"),
        allowMissingColumns=True,
    )
