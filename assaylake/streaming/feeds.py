"""Helpers for reading a landing directory as a stream and starting streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from assaylake.sources.deliveries import with_file_metadata
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import scratch_scope

StreamJob = Callable[[DataFrame, Lake], StreamingQuery]
# Takes a micro-batch and its label. On restart, an interrupted batch is replayed with that label.
BatchHandler = Callable[[DataFrame, str], None]

# By default Spark silently skips files more than a week older than the newest one it has seen,
# which would drop files that are moved into the directory late.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files arriving anywhere under ``landing_dir``."""
    return feed_reader(spark, files_per_batch).schema(schema).parquet(landing_dir)


def read_csv_feed(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from CSV files arriving anywhere under ``landing_dir``."""
    return with_file_metadata(feed_reader(spark, files_per_batch).text(landing_dir))


def start(
    writer: DataStreamWriter, lake: Lake, job_name: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. '1 minute'), or availableNow if None."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = lake.table(f"checkpoints/{job_name}")
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )


def foreach_batch_writer(
    df: DataFrame, handler: BatchHandler, output_mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that runs ``handler`` on each micro-batch, then frees its scratch space."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, f"batch_{batch_id:09d}")

    return df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def feed_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader that processes each file once, regardless of age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
