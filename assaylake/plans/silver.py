"""Writing and querying a Silver table that holds one row per raw row."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from assaylake.functions.numbers import is_missing, total
from assaylake.functions.text import named
from assaylake.operators.cleaning import CLEANED_COLUMNS, clean
from assaylake.plans.gold import is_sale
from assaylake.quality.rules import RowChecks
from assaylake.sources.deliveries import map_headers_to_columns
from assaylake.sources.tables import literal_table, write_table


def store_with_metrics(
    raw: DataFrame, path: str, checks: RowChecks
) -> dict[str, int | Decimal]:
    """Overwrite Silver and return the data quality metrics observed during the write."""
    flags = {**checks, "amount_zero_filled": is_missing(F.col("amount").cast("string"))}
    raw_flags = F.struct(*(flag.alias(name) for name, flag in flags.items()))
    metrics = Observation()
    silver = clean(raw.withColumn("_raw", raw_flags)).observe(
        metrics,
        F.count("*").alias("rows_written"),
        *(F.count_if(F.col("_raw")[name]).alias(name) for name in flags),
        F.count_if(F.col("amount").isNull()).alias("amount_unparsable"),
        total("amount").alias("amount_sum"),
    )
    write_table(silver.drop("_raw"), path)
    return metrics.get


def sales_between(silver: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the sales in an inclusive date range; other date partitions are pruned."""
    return silver.where(
        F.col("data_transacao").between(start_date, end_date) & is_sale()
    )


def summarize_passthrough_columns(silver: DataFrame) -> DataFrame:
    """Profile the source columns that pass through to Silver without cleaning.

    Return one row per header name with its stored type, non-null and distinct counts, and the
    min, max and mean of numeric columns.
    """
    columns = {
        n: c
        for n, c in map_headers_to_columns(silver).items()
        if n not in CLEANED_COLUMNS
    }
    types = [silver.schema[column].dataType for column in columns.values()]

    def to_cell_struct(column: str) -> Column:
        data_type = silver.schema[column].dataType
        value = named(column)
        null = F.lit(None)
        if data_type == StringType():
            return F.struct(value, null, null)
        # Also keep integers as bigint, since a double cannot represent every 64-bit value.
        return F.struct(null, null if data_type == DoubleType() else value, value)

    cell_type = "struct<text string, whole bigint, number double>"
    row = F.array(
        *(to_cell_struct(column).cast(cell_type) for column in columns.values())
    )
    cells = silver.select(F.posexplode(row.cast(f"array<{cell_type}>"))).select(
        "pos", "col.*"
    )
    histogram = (
        cells.dropna(how="all", subset=["text", "number"])
        .groupBy(*cells.columns)
        .count()
    )
    stats = histogram.groupBy("pos").agg(
        F.sum("count").alias("non_null_rows"),
        F.count("*").alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        (F.sum(F.col("number") * F.col("count")) / F.sum("count")).alias("mean_value"),
    )
    metadata_rows = [
        (pos, name, type(types[pos]).__name__) for pos, name in enumerate(columns)
    ]
    schema = "pos int, column_name string, stored_type string"
    metadata = literal_table(silver.sparkSession, metadata_rows, schema)
    summary = metadata.join(stats, "pos", "left").drop("pos")
    return summary.fillna(0, ["non_null_rows", "distinct_values"])
