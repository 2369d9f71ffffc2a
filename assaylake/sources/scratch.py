"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and has a
measured size, which determines whether it can be broadcast.
"""

import tempfile
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from assaylake.functions.text import named
from assaylake.sources.files import ManagedFolder

# Per-row and per-value overhead of Spark's row format, excluding variable-length content.
_ROW_BYTES = 16
_SLOT_BYTES = 8
_WIDE_DECIMAL_BYTES = 16

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_current_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class Staged:
    """A materialized intermediate table with its row count and variable-length bytes per column."""

    frame: DataFrame
    rows: int
    content_bytes: Mapping[str, int]
    folders: tuple[ManagedFolder, ...]

    @property
    def size_bytes(self) -> int:
        """Estimated in-memory size in bytes."""
        columns = self.frame.columns
        content_size = sum(self.content_bytes.get(column, 0) for column in columns)
        return self.rows * (_ROW_BYTES + _SLOT_BYTES * len(columns)) + content_size

    def select(self, *columns: str, **numbers: Column) -> "Staged":
        """Select ``columns`` and append the derived numeric columns in ``numbers``."""
        return replace(
            self, frame=self.frame.withColumns(numbers).select(*columns, *numbers)
        )

    def renamed(self, **new_names: str) -> "Staged":
        """Return the table with the given columns renamed."""
        columns = self.frame.columns
        sizes = {
            new_names.get(name, name): self.content_bytes.get(name, 0)
            for name in columns
        }
        return replace(self, frame=self.frame.toDF(*sizes), content_bytes=sizes)

    def union(self, *others: "Staged") -> "Staged":
        """Union tables with the same stored schema in a single scan to keep the plan small."""
        tables = self, *others
        folders = tuple(folder for table in tables for folder in table.folders)
        reader = self.frame.sparkSession.read.schema(self.frame.schema)
        return Staged(
            reader.parquet(*(folder.path for folder in folders)),
            sum(table.rows for table in tables),
            sum((Counter(table.content_bytes) for table in tables), Counter()),
            folders,
        )

    def remove(self) -> None:
        """Delete the table's files early. The table must not be read afterwards."""
        for folder in self.folders:
            folder.remove()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="assaylake-", ignore_cleanup_errors=True)


def new_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new folder in the active scratch scope, or in the scratch root if there is none."""
    scope = _current_scope.get()
    return ManagedFolder(
        spark, scope.path if scope else get_scratch_root(spark), purpose
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit.

    Jobs that write out their results run in a scope. A DataFrame built in the block must not be
    used after it, since it may read those tables.
    """
    folder = new_scratch_folder(spark, "scope")
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back to avoid recomputation."""
    return _write(df, new_scratch_folder(df.sparkSession, "table"))


def stage(df: DataFrame) -> Staged:
    """Like ``materialize``, but collect row count and size metrics during the write."""
    folder = new_scratch_folder(df.sparkSession, "stage")
    observation = Observation()
    size_exprs = [
        _content_bytes(field).alias(f"_{i}") for i, field in enumerate(df.schema)
    ]
    staged_df = _write(
        df.observe(observation, F.count("*").alias("rows"), *size_exprs), folder
    )
    metrics = observation.get
    content_bytes = {name: metrics[f"_{i}"] or 0 for i, name in enumerate(df.columns)}
    return Staged(staged_df, metrics["rows"], content_bytes, (folder,))


def _write(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    df.write.option(_WRITE_SUCCESS_MARKER, False).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _content_bytes(field: StructField) -> Column:
    match field.dataType:
        case StringType() | BinaryType():
            return F.sum(F.octet_length(named(field.name)))
        case ArrayType() | MapType() | StructType():
            return F.sum(F.octet_length(F.to_json(named(field.name))))
        case DecimalType():
            return F.count("*") * _WIDE_DECIMAL_BYTES
        case _:
            return F.lit(0)
