"""Data profiling for the raw table: column statistics, duplicates and the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import (
    clean_number,
    is_none_placeholder,
    is_number,
    loses_digits,
    percent,
)
from assaylake.functions.text import named, to_format_mask
from assaylake.operators.cleaning import NUMBER_COLUMNS, repaired_prefix
from assaylake.operators.joins import lookup_join
from assaylake.quality.rules import REGION_RULE, RISK_FORMAT_RULE
from assaylake.sources.scratch import stage
from assaylake.sources.tables import literal_table, row_count


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, empty and distinct counts, length range and mode for each string column."""
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value_counts = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = literal_table(
        df.sparkSession,
        [(column, None, 0) for column in columns],
        "column_name string, value string, count bigint",
    )
    value, count = F.col("value"), F.col("count")
    frequency_sort_key = F.when(value.isNotNull(), F.struct(-count, value))
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min(frequency_sort_key)["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )


def profile_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's format masks, such as ``9,9`` or ``a/a``, with a count and example."""
    # Pre-aggregating by value uses a hash aggregation and leaves far fewer strings to mask.
    value_counts = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    return value_counts.groupBy(
        "column_name", to_format_mask(F.col("value")).alias("shape")
    ).agg(F.sum("count").alias("row_count"), F.min("value").alias("example"))


def audit_numeric_cleaning(raw_df: DataFrame) -> DataFrame:
    """Count the amounts and scores that decimal conversion fills, loses, rounds or preserves."""
    raw_value = F.col("value")
    outcome = (
        F.when(raw_value.rlike(r"\A[0-9]{1,34}+(?:\.[0-9]{0,4}+)?+\z"), "kept")
        .when(raw_value.isNull(), "null_filled")
        .when(is_none_placeholder(raw_value), "none_filled")
        .when(~is_number(raw_value), "unparsable")
        .when(clean_number(raw_value).isNull(), "overflow")
        .when(loses_digits(raw_value), "rounded")
        .otherwise("kept")
    )
    return (
        _unpivot_columns(raw_df, NUMBER_COLUMNS)
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("row_percent", percent(F.col("row_count"), row_count(raw_df)))
    )


def compare_raw_and_silver(raw_df: DataFrame) -> DataFrame:
    """Count null and invalid values per column before (Raw) and after (Silver) cleaning."""

    def build_metrics(
        name: str, invalid: Column, cleaned: Column, still_invalid: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("raw_nulls"),
            F.count_if(invalid).alias("raw_invalid"),
            F.count_if(cleaned.isNull()).alias("silver_nulls"),
            F.count_if(still_invalid).alias("silver_invalid"),
        )

    is_malformed = RISK_FORMAT_RULE.broken_by
    numbers = {name: clean_number(F.col(name)) for name in NUMBER_COLUMNS}
    prefix = F.col("ip_prefix")
    region = F.col("location_region")
    cleaned_prefix = repaired_prefix(prefix)
    metrics = F.array(
        *(
            build_metrics(name, is_malformed(F.col(name)), col, col < 0)
            for name, col in numbers.items()
        ),
        build_metrics(
            "ip_prefix",
            is_malformed(prefix),
            cleaned_prefix,
            is_malformed(cleaned_prefix),
        ),
        build_metrics(
            "location_region", REGION_RULE.broken_by(), region, REGION_RULE.broken_by()
        ),
    )
    return raw_df.agg(metrics.alias("figures")).select(F.inline("figures"))


def find_duplicate_transactions(raw_df: DataFrame) -> DataFrame:
    """Classify duplicate transactions as an exact 'copy', 'resent' unchanged, or a 'conflict'.

    Duplicates are detected by ID first, so only their rows are compared in full. Each delivery
    contains one version of a transaction, so delivery counts can be summed across versions.
    """
    duplicate_ids = stage(
        raw_df.groupBy("txn_id").count().where(F.col("count") > 1).select("txn_id")
    )
    payload_cols = [
        named(column) for column in raw_df.columns if column != "arrived_at"
    ]
    by_delivery = lookup_join(raw_df, duplicate_ids, ["txn_id"], "left_semi").groupBy(
        *payload_cols, "arrived_at"
    )
    versions_df = (
        by_delivery.agg(F.count("*").alias("_rows"))
        .groupBy(payload_cols)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.count("*").alias("_deliveries"),
            F.min("arrived_at").alias("_first"),
            F.max("arrived_at").alias("_last"),
        )
    )
    version_count = F.count("*")
    delivery_count = F.sum("_deliveries")
    duplicate_type = F.when(version_count > 1, "conflict").when(
        delivery_count > 1, "resent"
    )
    return versions_df.groupBy("txn_id").agg(
        F.sum("_rows").alias("row_count"),
        delivery_count.alias("delivery_count"),
        version_count.alias("version_count"),
        duplicate_type.otherwise("copy").alias("kind"),
        F.min("_first").alias("first_arrived_at"),
        F.max("_last").alias("last_arrived_at"),
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into long format, with ``column_name`` and ``value``."""
    return df.unpivot([], [named(column) for column in columns], "column_name", "value")
