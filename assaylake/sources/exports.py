"""Read an export (one or more CSV files with the same header) with Spark's built-in CSV reader.

This is the cheapest ingestion path when all files are known to share a schema. For files whose
schemas differ, or to trace rows back to their source lines, see ``deliveries``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from assaylake.operators.cleaning import CLEANED_COLUMNS
from assaylake.sources.files import require_nonempty_input


class Export(NamedTuple):
    """The raw rows and the ``schema`` that type rules check.

    Columns converted during cleaning stay as raw strings in ``rows``, regardless of ``schema``.
    """

    rows: DataFrame
    schema: StructType


def read_export(
    spark: SparkSession, path: str, schema: str | None = None, **csv_options: str | bool
) -> Export:
    """Read CSV files with a header. Without ``schema``, types are inferred in an extra pass.

    A header that does not match the schema fails the read instead of misaligning the columns.
    """
    options = {"header": True, "enforceSchema": False, **csv_options}
    require_nonempty_input(spark, path)
    if schema:
        source_schema = StructType.fromDDL(schema)
    else:
        source_schema = spark.read.options(**options).csv(path, inferSchema=True).schema
    read_fields = [
        (
            StructField(field.name, StringType())
            if field.name in CLEANED_COLUMNS
            else field
        )
        for field in source_schema
    ]
    return Export(
        spark.read.options(**options).csv(path, StructType(read_fields)), source_schema
    )
