"""Compaction of the small files produced by incremental loads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 << 20
_PARTITIONS_PER_BATCH = 100


def get_partition_sizes(table: VersionedTable) -> DataFrame:
    """Return the ``file_count`` and ``size_bytes`` of each ``partition`` in the table."""
    by_partition = table.data_files().groupBy("partition")
    return by_partition.agg(
        F.count("*").alias("file_count"), F.sum("length").alias("size_bytes")
    )


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> set[str | None]:
    """Compact partitions with more files than their size requires and return their values.

    Each task coalesces several files of one partition into one, which avoids a shuffle. Files are
    replaced atomically, so an interrupted run neither loses nor duplicates rows. The version
    label is preserved because the table still contains the same loads.
    """
    target_file_count = F.ceil(F.col("size_bytes") / target_bytes)
    fragmented_df = get_partition_sizes(table).where(
        F.col("file_count") > target_file_count
    )
    plan = fragmented_df.select("partition", target_file_count).collect()
    for start in range(0, len(plan), _PARTITIONS_PER_BATCH):
        file_counts, base_version = (
            dict(plan[start : start + _PARTITIONS_PER_BATCH]),
            table.current(),
        )
        partition_dfs = (
            table.read([name], base_version).coalesce(count)
            for name, count in file_counts.items()
        )
        # Spark runs a union of single-partition inputs as one task; the empty input prevents that.
        compacted_df = reduce(
            DataFrame.union, partition_dfs, table.read([], base_version)
        )
        table.publish(
            table.prepare(
                compacted_df,
                base_version.label,
                replacing=file_counts,
                base=base_version,
            )
        )
    return {partition for partition, _ in plan}
