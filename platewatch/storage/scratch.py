"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from platewatch.storage import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SETUP_LOCK = threading.Lock()
# Small row groups limit reader and writer memory usage, even when individual values are large.
_ROW_GROUP_BYTES = 16 << 20

COMPACT_CODEC = "zstd"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active ``releasing_shuffles`` contexts and the original config value to restore.
_active_cleanup_scopes: dict[SparkSession, tuple[int, str | None]] = {}
_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session may leave it unset and use its warehouse."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            folder = _create_folder(
                spark, spark.conf.get("spark.sql.warehouse.dir"), "scratch"
            )
        if not checkpoint_dir:
            sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return _create_folder(spark, get_shared_folder(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, pinning the partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, purpose: str, compression: str = "snappy"
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, enabling predicate pushdown and column pruning downstream."""
    parent = _work_folder.get() or get_shared_folder(rows.sparkSession)
    return _materialize_at(
        rows,
        files.join_path(_create_folder(rows.sparkSession, parent, purpose), "rows"),
        compression,
    )


def materialize_compact(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialize``, but with stronger compression and shuffle file cleanup to limit disk use in long jobs."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, purpose, COMPACT_CODEC)


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize_compact``, but delete the files on exit. Other data materialized in the context is kept."""
    with files.work_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as folder:
        with releasing_shuffles(rows.sparkSession):
            materialized_df = _materialize_at(
                rows, files.join_path(folder, purpose), COMPACT_CODEC
            )
        yield materialized_df


@contextmanager
def releasing_stored_rows(spark: SparkSession) -> Iterator[None]:
    """Delete files written by ``materialize`` in this context when it exits, rather than at application exit.

    Intended for jobs that write their output elsewhere: DataFrames backed by these files are unusable afterwards.
    """
    with files.work_folder(spark, get_shared_folder(spark)) as folder:
        token = _work_folder.set(folder)
        try:
            yield
        finally:
            _work_folder.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete the shuffle files of each query in this context as soon as it finishes.

    Otherwise they remain until JVM garbage collection, so disk usage accumulates across a job's steps.
    The session's original setting is restored when the last thread exits the context.
    """
    with _SETUP_LOCK:
        ref_count, original_value = _active_cleanup_scopes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _active_cleanup_scopes[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _SETUP_LOCK:
            ref_count, original_value = _active_cleanup_scopes.pop(spark)
            if ref_count > 1:
                _active_cleanup_scopes[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _materialize_at(rows: DataFrame, path: str, compression: str) -> DataFrame:
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = files.join_path(parent, f"platewatch-{purpose}-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, folder)
    return folder
