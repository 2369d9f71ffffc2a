"""A large merge-on-read table with one row per key, optimized for small upserts.

Rows are stored in a few layers, with newer layers overriding older ones. An upsert writes only its
own rows as a new layer, which is compacted into the previous layer once it exceeds a fraction of
that layer's size. All layers are bucketed and sorted by key, so reads, upserts and compaction do
not shuffle them.
"""

import dataclasses
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake import settings
from assaylake.sources import files
from assaylake.sources.versioned import Version, VersionLog

# Tombstone column: true in rows that mark their key as deleted, null otherwise.
DELETED = "_deleted"

# A layer is compacted into the previous one once it exceeds this fraction of that layer's size.
_MAX_LAYER_RATIO = 0.25
# Lookups of up to this many keys use a filter, which enables bucket pruning and page skipping.
_MAX_KEYS_IN_FILTER = 100


class LookupResult(NamedTuple):
    """The rows matched by a key lookup, and whether reading them requires a full table scan."""

    rows: DataFrame
    needs_scan: bool


class KeyedTable(VersionLog):
    """A bucketed Parquet table with a unique, non-null ``key`` and atomic commits."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        # The catalog would resolve a relative path against the warehouse directory.
        super().__init__(spark, files.qualify_path(spark, path))
        self.key = key
        # Layer folders are immutable, so cache to avoid relisting thousands of bucket files.
        self._open = lru_cache(maxsize=32)(self._read)
        self._size = lru_cache(maxsize=32)(self._measure)

    def overwrite(self, df: DataFrame, label: str) -> None:
        """Publish a new version that replaces the table's contents with ``df``.

        The bucket count equals the shuffle partition count, so data that was just grouped by the
        key is written without another shuffle.
        """
        num_buckets = settings.get_shuffle_partitions(self.spark)
        current = self.current()
        folder = self._write(df.repartition(num_buckets, self.key), num_buckets)
        version_number = current.number + 1 if current else 1
        self.publish(
            Version(version_number, label, df.schema.jsonValue(), [folder], num_buckets)
        )

    def put(self, base: Version, df: DataFrame, label: str) -> None:
        """Upsert ``df`` by key as the next version after ``base``, then compact if needed."""
        folder = self._write(df.repartition(base.buckets, self.key), base.buckets)
        base_schema = StructType.fromJson(base.schema)
        schema = StructType(
            base_schema.fields
            + [f for f in df.schema if f.name not in base_schema.names]
        )
        folders = [*base.folders, folder]
        self.publish(
            Version(base.number + 1, label, schema.jsonValue(), folders, base.buckets)
        )

        sizes = [self._size(name) for name in folders]
        start_layer = len(folders) - 1
        while (
            start_layer
            and sum(sizes[start_layer:]) > sizes[start_layer - 1] * _MAX_LAYER_RATIO
        ):
            start_layer -= 1
        self.consolidate(start_layer)

    def consolidate(self, start_layer: int = 0) -> None:
        """Compact the layers from ``start_layer`` onward into one, preserving rows and label."""
        current = self.require_current()
        if len(current.folders) > start_layer + 1:
            compacted_folder = self._write(
                self._combined(current, start_layer), current.buckets
            )
            folders = [*current.folders[:start_layer], compacted_folder]
            self.publish(
                dataclasses.replace(current, number=current.number + 1, folders=folders)
            )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table at ``version`` (default: the latest)."""
        return drop_tombstones(self._combined(version or self.require_current()))

    def rows_with(
        self, keys_df: DataFrame, version: Version | None = None
    ) -> DataFrame:
        """Return the rows whose key is in ``keys_df``, which must be cheap to evaluate twice."""
        return self.find(keys_df, version).rows

    def find(self, keys_df: DataFrame, version: Version | None = None) -> LookupResult:
        """Like ``rows_with``, but flag lookups that need a full scan so callers can skip them."""
        df, keys_df = self.read(version), keys_df.select(self.key)
        key_values = [key for (key,) in keys_df.take(_MAX_KEYS_IN_FILTER + 1)]
        if len(key_values) > _MAX_KEYS_IN_FILTER:
            return LookupResult(
                df.join(keys_df, self.key, "left_semi"), needs_scan=True
            )
        return LookupResult(
            df.where(F.col(self.key).isin(key_values)), needs_scan=False
        )

    def layers(self, version: Version) -> list[DataFrame]:
        """Return a version's layers, oldest first, partitioned by key and including tombstones."""
        schema_ddl = StructType.fromJson(version.schema).toNullable().toDDL()
        return [
            self._open(name, schema_ddl, version.buckets) for name in version.folders
        ]

    def change_of(self, label: str) -> tuple[Version, DataFrame]:
        """Return the version before the ``put`` with this label, and the rows it upserted."""
        after, before = next(
            (version, previous)
            for version, previous in pairwise(self.history())
            if version.label == label and previous.label != label
        )
        return before, self.layers(after)[-1]

    def _combined(self, version: Version, start_layer: int = 0) -> DataFrame:
        layer_dfs: list[DataFrame] = []
        max_hash_join_bytes = (
            settings.get_broadcast_threshold(self.spark) * version.buckets
        )
        for folder, layer_df in list(zip(version.folders, self.layers(version)))[
            start_layer:
        ]:
            keys_df = layer_df.select(self.key)
            # A hash join holds each bucket's newer keys in memory and avoids sorting older rows.
            if layer_dfs and self._size(folder) <= max_hash_join_bytes:
                keys_df = keys_df.hint("shuffle_hash")
            layer_dfs = [
                layer_df,
                *(df.join(keys_df, self.key, "left_anti") for df in layer_dfs),
            ]
        return reduce(DataFrame.unionByName, layer_dfs)

    def _write(self, df: DataFrame, num_buckets: int) -> str:
        folder = self._new_folder()
        with _temp_catalog_table(self.spark) as table_name:
            writer = (
                df.write.format("parquet")
                .bucketBy(num_buckets, self.key)
                .sortBy(self.key)
            )
            writer.saveAsTable(table_name, path=f"{self._data}/{folder}")
        return folder

    def _read(self, folder: str, schema_ddl: str, num_buckets: int) -> DataFrame:
        with _temp_catalog_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION :folder",
                {"folder": f"{self._data}/{folder}"},
            )
            return self.spark.table(table_name)

    def _measure(self, folder: str) -> int:
        return files.size_bytes(self.spark, f"{self._data}/{folder}")


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out tombstone rows and drop the tombstone column, if present."""
    return (
        df.where(F.col(DELETED).isNull()).drop(DELETED) if DELETED in df.columns else df
    )


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only supports bucketing via the catalog.

    Dropping the table on exit deletes no files, and DataFrames already read from it stay valid.
    """
    table_name = f"assaylake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
