"""Size thresholds for operators, read from the Spark config so they can be tuned per cluster."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.assaylake.broadcastBytes"
HOT_KEY_ROWS = "spark.assaylake.hotKeyRows"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size in bytes for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a hot key may be split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
