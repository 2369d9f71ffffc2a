"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing or empty."""


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path``, which may be a glob, or raise ``MissingInputError`` if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"Input not found: {path}")
    return path


def require_nonempty_input(spark: SparkSession, path: str) -> str:
    """Like ``require_input``, but also treat an empty folder or file as missing."""
    if spark.read.text(require_input(spark, path)).isEmpty():
        raise MissingInputError(f"Nothing to read at {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, skipping marker and hidden files; empty if missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file; raise if ``path`` exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        """Path of the folder, which is created on first write."""
        return self._path

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = _resolve_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
