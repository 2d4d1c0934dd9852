"""Streaming table sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.storage import files
from platewatch.storage.tables import Schema
from platewatch.storage.versions import VersionedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_available_batches(
    stream: DataFrame,
    output_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each available micro-batch. The last batch may be replayed after a restart.

    Unless the session configures another state store, RocksDB is used so that state is not limited by heap size.
    """
    conf = stream.sparkSession.conf
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", files.join_path(output_dir, "progress")
    )
    with ExitStack() as cleanup:
        if conf.get(STATE_STORE_SETTING, None) is None:
            conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
            cleanup.callback(conf.unset, STATE_STORE_SETTING)
        query = writer.trigger(availableNow=True).foreachBatch(batch_handler).start()
    query.awaitTermination()


def output_table(
    spark: SparkSession, output_dir: str, schema: Schema
) -> VersionedTable:
    """Return the versioned table in a streaming job's output directory."""
    return VersionedTable(spark, files.join_path(output_dir, "table"), schema)


@dataclass(frozen=True)
class MergedTable:
    """A keyed table that merges batches with ``combine``, an associative and commutative aggregation.

    Tables smaller than ``small_bytes`` are rewritten on every batch. For larger tables, each batch is aggregated
    and appended as a delta. Compaction is deferred until the deltas reach ``added_share`` of the snapshot size
    or the directory limit, so the cost of a batch scales with the batch size rather than the table size.
    """

    schema: Schema
    combine: Callable[[DataFrame], DataFrame]
    small_bytes: int = 1 << 30
    added_share: float = 0.25

    def merge(self, output_dir: str, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently, skipping the write if it replays the last committed batch."""
        spark = batch_df.sparkSession
        label = f"batch{batch_id}"
        table = output_table(spark, output_dir, self.schema)
        incoming_df = batch_df.select(*self.schema)
        if table.label() == label:
            # Force evaluation with a no-op write: the state store only advances if the batch is computed.
            incoming_df.write.format("noop").mode("overwrite").save()
        elif table.is_due_for_rewrite(self.added_share, self.small_bytes):
            table.replace(self.combine(table.read().union(incoming_df)), label)
        else:
            table.append(self.combine(incoming_df), label)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table, merging any uncompacted deltas."""
        table = output_table(spark, output_dir, self.schema)
        return (
            self.combine(table.read()).select(*self.schema)
            if len(table.parts()) > 1
            else table.read()
        )


def count_table(keys: Schema, count_cols: Sequence[str]) -> MergedTable:
    """Define a table that keeps running totals of ``count_cols`` per key."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))

    return MergedTable({**keys, **dict.fromkeys(count_cols, "bigint")}, sum_counts)
