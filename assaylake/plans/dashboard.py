"""Dashboard queries that inspect the lake without loading full tables."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from assaylake.plans.upsert import KeyedSilver
from assaylake.sources import files
from assaylake.sources.lake import Lake
from assaylake.sources.tables import literal_table, row_count
from assaylake.sources.versioned import VersionedTable, VersionLog

log = logging.getLogger(__name__)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the Parquet, versioned or keyed table at ``path``; return None if there are no files."""
    version = VersionLog(spark, path).current()
    if version is None:
        return spark.read.parquet(path) if files.list_names(spark, path) else None
    table = KeyedSilver(spark, path) if version.buckets else VersionedTable(spark, path)
    return table.read()


def layer_paths(lake: Lake) -> dict[str, str]:
    """Map the name of each layer shown on the dashboard to its path."""
    return {
        "risk_by_region": lake.risk_by_region,
        "top_sales": lake.top_sales,
        "silver": lake.silver,
        "quarantine": lake.quarantine,
    }


def layer_status(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each layer's status ('missing', 'empty', 'ready' or 'unreadable') and row count.

    If a layer is unreadable, the error is logged and the other layers are still reported.
    """
    statuses = [
        (layer, *_inspect_layer(spark, path))
        for layer, path in layer_paths(lake).items()
    ]
    return literal_table(
        spark, statuses, "layer string, status string, row_count bigint"
    )


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Return ``n`` arbitrary rows of a stored table, with ``total_rows`` from the file footers."""
    return df.withColumn("total_rows", row_count(df)).limit(n)


def _inspect_layer(spark: SparkSession, path: str) -> tuple[str, int | None]:
    try:
        if not files.exists(spark, path):
            return "missing", None
        df = read_if_exists(spark, path)
        num_rows = 0 if df is None else df.count()
    except (PySparkException, Py4JJavaError) as error:
        log.error("Cannot read %s: %s", path, error)
        return "unreadable", None
    return ("ready" if num_rows else "empty"), num_rows
