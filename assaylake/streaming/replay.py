"""Replay a stored table through a streaming job, to backfill a lake or test the job.

Rows are split into several micro-batches, and the job is stopped partway through and restarted
from its checkpoint.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.sources import files
from assaylake.sources.lake import Lake
from assaylake.sources.scratch import new_scratch_folder
from assaylake.sources.tables import read_table
from assaylake.streaming.feeds import StreamJob, feed_reader, read_feed

_NUM_BATCHES = 3


def replay(
    spark: SparkSession, path: str, schema: StructType | str, job: StreamJob, lake: Lake
) -> None:
    """Replay a Parquet table of transactions, in place if it has at least one file per batch."""
    df = read_table(spark, path, schema)
    path_parts = [file.rpartition("/") for file in df.inputFiles()]
    file_names = sorted(name for _, _, name in path_parts)
    # The feed reader skips partition discovery, so a partitioned table must also be copied.
    if len(file_names) < _NUM_BATCHES or any(
        "=" in folder for folder, _, _ in path_parts
    ):
        replay_with_restarts(df, job, lake, together=["txn_id", "arrived_at"])
        return
    files_per_batch = ceil((len(file_names) - 1) / (_NUM_BATCHES - 1))
    # The first run reads a single file, and the restart picks up the rest.
    for glob_pattern in (file_names[0], "*"):
        reader = feed_reader(spark, files_per_batch).option(
            "pathGlobFilter", glob_pattern
        )
        job(reader.schema(schema).parquet(path), lake).awaitTermination()


def replay_with_restarts(
    df: DataFrame, job: StreamJob, lake: Lake, together: Sequence[str]
) -> None:
    """Copy ``df`` to the lake's landing directory in batches, restarting the job for each.

    Rows are hash-partitioned on ``together``: equal keys share a batch, with no time ordering.
    """
    spark = df.sparkSession
    landing_dir = lake.table("landing")
    staging_folder = new_scratch_folder(spark, "waves")
    batch_index = F.pmod(F.xxhash64(*together), _NUM_BATCHES)
    df.withColumn("wave", batch_index).write.partitionBy("wave").parquet(
        staging_folder.path
    )
    if not files.list_names(spark, staging_folder.path):
        # Write one batch even for an empty table, so that the job creates its outputs.
        df.write.parquet(f"{staging_folder.path}/wave=0")
    for name in files.list_names(spark, staging_folder.path):
        files.move(spark, f"{staging_folder.path}/{name}", f"{landing_dir}/{name}")
        job(read_feed(spark, landing_dir, df.schema), lake).awaitTermination()
    staging_folder.remove()
