"""Versioned Parquet tables with atomic commits, safe to read during a write.

An in-place overwrite corrupts the table if the job fails partway. Instead, every write goes to a
new folder, and a small JSON manifest, written last, lists the folders in the next version.
A failed job therefore leaves the table unchanged, and unmodified folders are shared between
versions. Concurrent writers to the same table are not supported.
"""

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.functions.text import named
from assaylake.sources import files

# Partition values as strings. None denotes the null partition, or an entire unpartitioned table.
Partitions = Collection[str | None]

_LOG_FOLDER = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot. ``label`` identifies the load or batch that produced it."""

    number: int
    label: str
    schema: dict
    folders: list[str]
    buckets: int | None = None


class VersionLog:
    """A commit log of numbered manifests, each listing the data folders of one table version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._data = f"{path}/data"

    def history(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for number in range(self._newest_number(), 0, -1):
            yield Version(
                **json.loads(files.read_text(self.spark, self._file_of(number)))
            )

    def current(self) -> Version | None:
        """Return the latest version, or None if none has been published."""
        return next(self.history(), None)

    def require_current(self) -> Version:
        """Return the latest version, or raise ``MissingInputError`` if none has been published."""
        current = self.current()
        if current is None:
            raise files.MissingInputError(
                f"No version has been published at {self.path}"
            )
        return current

    def has(self, label: str) -> bool:
        """Return whether any version has this label."""
        return any(version.label == label for version in self.history())

    def is_at(self, label: str) -> bool:
        """Return whether the latest version has this label, e.g. to detect a replayed batch."""
        current = self.current()
        return current is not None and current.label == label

    def publish(self, version: Version) -> None:
        """Commit a prepared version, raising if another was published in the meantime."""
        manifest = json.dumps(dataclasses.asdict(version))
        files.write_text_atomically(self.spark, self._file_of(version.number), manifest)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders unreferenced by the last ``keep_versions`` versions, for retention cleanup.

        Do not call during a write: the folders of an uncommitted version would appear unused.
        """
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        used = {
            folder
            for version in islice(self.history(), keep_versions)
            for folder in version.folders
        }
        partly_used = {folder.partition("/")[0] for folder in used} - used
        candidates = set(files.list_names(self.spark, self._data)) - partly_used
        for folder in partly_used:
            partitions = files.list_names(self.spark, f"{self._data}/{folder}")
            candidates.update(f"{folder}/{name}" for name in partitions)
        return [f"{self._data}/{folder}" for folder in sorted(candidates - used)]

    def _newest_number(self) -> int:
        """Use exponential search over the contiguous version numbers to avoid listing a long log."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._file_of(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _file_of(self, number: int) -> str:
        return f"{self.path}/{_LOG_FOLDER}/{number:012d}.json"

    @staticmethod
    def _new_folder() -> str:
        return f"write_id=w{uuid.uuid4().hex}"


class VersionedTable(VersionLog):
    """A Parquet table with atomic commits, optionally partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path)
        self.partition_by = partition_by

    def read(
        self, partitions: Partitions | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a version (default: the latest), optionally pruned to the given partitions."""
        version = version or self.require_current()
        schema = StructType.fromJson(version.schema)
        folders = version.folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{folder}" for folder in folders))
        return df.select(*map(named, schema.names))

    def data_files(self) -> DataFrame:
        """List each current file's ``partition`` (as a string) and ``length`` without opening it."""
        paths = [f"{self._data}/{folder}" for folder in self.require_current().folders]
        files_df = self.spark.read.format("binaryFile").load(paths)
        value = F.regexp_extract("path", r"=([^/=]*)/[^/]*\z", 1)
        has_value = (value != _NULL_PARTITION) & F.lit(self.partition_by is not None)
        return files_df.select(F.when(has_value, value).alias("partition"), "length")

    def partition_value(self) -> Column:
        """Return each row's partition value as a string column."""
        return (F.col(self.partition_by) if self.partition_by else F.lit(None)).cast(
            "string"
        )

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Collect the distinct partition values in ``df``; the driver gets one row per partition."""
        return {
            row[0] for row in df.select(self.partition_value()).distinct().collect()
        }

    def overwrite(self, df: DataFrame, label: str) -> None:
        """Atomically overwrite the entire table with ``df``."""
        self.publish(self.prepare(self.balanced(df), label, replacing=None))

    def replace(self, df: DataFrame, partitions: Partitions, label: str) -> None:
        """Atomically replace ``partitions`` with ``df``, dropping any that receive no rows."""
        self.publish(self.prepare(self.balanced(df), label, replacing=partitions))

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so small partitions get one file and large ones multiple write tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def prepare(
        self,
        df: DataFrame,
        label: str,
        replacing: Partitions | None,
        base: Version | None = None,
    ) -> Version:
        """Write the next version's data files, which stay invisible to readers until published.

        The new version follows ``base`` (default: the latest version) and retains its partitions
        that are not in ``replacing``. Pass ``replacing=None`` to replace all partitions.
        """
        base_version = base or self.current()
        folder = self._new_folder()
        target_path = f"{self._data}/{folder}"
        if self.partition_by:
            df.write.partitionBy(self.partition_by).parquet(target_path)
            folders = [
                f"{folder}/{name}" for name in files.list_names(self.spark, target_path)
            ]
        else:
            df.write.parquet(target_path)
            folders = [folder]
        fields = df.schema.fields
        if base_version and replacing is not None:
            folders += [
                existing
                for existing in base_version.folders
                if _parse_partition_value(existing) not in replacing
            ]
            base_schema = StructType.fromJson(base_version.schema)
            fields = base_schema.fields + [
                field for field in fields if field.name not in base_schema.names
            ]
        number = base_version.number + 1 if base_version else 1
        return Version(number, label, StructType(fields).jsonValue(), folders)


def find_version_logs(spark: SparkSession, root: str) -> list[VersionLog]:
    """Find the logs of versioned tables one or two levels below the lake's ``root``."""
    log_paths = files.glob_paths(spark, f"{root}/{{*,*/*}}/{_LOG_FOLDER}")
    return [VersionLog(spark, path.rpartition("/")[0]) for path in log_paths]


def _parse_partition_value(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)
