"""Helpers for reading, replaying and deduplicating feeds as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs
from platewatch.sources.feeds import Feeds
from platewatch.sources.schemas import FEED_SCHEMAS
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder
from platewatch.storage.tables import to_ddl

REPLAY_BATCHES = 3
_REPLAY_FILE_BYTES = 2 << 20
_COPY_SLICES = 256


def read_landing_stream(
    spark: SparkSession, landing_dir: str, feed: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing directory using the feed's declared schema."""
    reader = spark.readStream.schema(to_ddl(FEED_SCHEMAS[feed]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def replay_as_stream(
    feeds: Feeds, feed: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored feed in micro-batches to backfill a streaming job's table.

    A feed with enough files is read in place; otherwise it is first repartitioned into a scratch directory.
    """
    spark = feeds.spark
    source_df = feeds.read(feed)
    landing_dir = feeds.parquet_path(feed)
    file_count = len(source_df.inputFiles()) if files.exists(spark, landing_dir) else 0
    if file_count < num_batches:
        target_file_count = (
            files.size(spark, landing_dir) // _REPLAY_FILE_BYTES if file_count else 0
        )
        file_count = num_batches * min(
            1 + target_file_count // num_batches, spark.sparkContext.defaultParallelism
        )
        landing_dir = files.join_path(make_scratch_folder(spark, "landing"), feed)
        source_df.repartition(file_count).write.parquet(landing_dir)
    return read_landing_stream(
        spark, landing_dir, feed, math.ceil(file_count / num_batches)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the first micro-batch that contains it.

    A single ``dropDuplicates`` would shuffle all duplicates of a row to one task. To limit skew, rows are first
    deduplicated with a salt derived from the input partition ID, so at most one copy per salt reaches that task.
    """
    salted_df = with_exprs(stream, _slice=f"spark_partition_id() % {_COPY_SLICES}")
    return salted_df.dropDuplicates().drop("_slice").dropDuplicates()
