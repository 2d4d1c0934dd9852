"""Plain Parquet tables: read with an explicit schema, write, and replace tables that are in use."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import select_exprs
from platewatch.storage import files
from platewatch.storage.scratch import COMPACT_CODEC, releasing_shuffles

# Maps column names to SQL types, in column order.
Schema = Mapping[str, str]

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return select_exprs(
        spark.range(0),
        **{name: f"CAST(NULL AS {data_type})" for name, data_type in schema.items()},
    )


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet files with an explicit schema. Columns missing from the files are null."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def write_files(
    rows: DataFrame, path: str, mode: str = "error", *, completes: bool = True
) -> None:
    """Write highly compressed Parquet files and clean up the query's shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        writer = (
            rows.write
            if completes
            else rows.write.option(_SUCCESS_MARKER_SETTING, "false")
        )
        writer.parquet(path, mode=mode, compression=COMPACT_CODEC)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files."""
    return write_in_parts([rows], path)


def write_in_parts(parts: Sequence[DataFrame], path: str) -> DataFrame:
    """Like ``write_table``, but write parts sequentially so only one part's shuffle files are on disk at a time.

    The ``_SUCCESS`` marker is only written with the last part.
    """
    for part_number, part_df in enumerate(parts, start=1):
        write_files(
            part_df,
            path,
            "overwrite" if part_number == 1 else "append",
            completes=part_number == len(parts),
        )
    return parts[0].sparkSession.read.schema(parts[0].schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker, meaning its write finished."""
    return files.exists(spark, files.join_path(path, "_SUCCESS"))


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables to temporary paths, move them into place once all writes succeed, and read them back.

    A table may be derived from the one it replaces. Previous versions are moved to ``_retired`` in the
    same folder so they can be restored; expiring them is left to the storage retention policy.
    """
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    temp_paths = {
        name: files.join_path(folder, "_incoming", f"{name}-{version_id}")
        for name in tables
    }
    run_concurrently(
        spark,
        {
            name: partial(write_files, df, temp_paths[name])
            for name, df in tables.items()
        },
    )
    for name in tables:
        target_path = files.join_path(folder, name)
        if files.exists(spark, target_path):
            files.move(
                spark,
                target_path,
                files.join_path(folder, "_retired", version_id, name),
            )
        files.move(spark, temp_paths[name], target_path)
    return {
        name: spark.read.schema(df.schema).parquet(files.join_path(folder, name))
        for name, df in tables.items()
    }
