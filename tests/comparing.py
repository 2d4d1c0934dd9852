"""Test helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.schemas import FEED_SCHEMAS
from platewatch.storage.scratch import get_shared_folder

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding doubles to twelve significant digits."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collected_rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = multiset(actual)
    expected_counts = multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected[:3]}, missing rows {missing[:3]}"


def assert_zstd_parquet(df: DataFrame) -> None:
    paths = df.inputFiles()
    assert paths and all(path.endswith(".zstd.parquet") for path in paths), paths


def list_scratch_files(spark: SparkSession) -> set[Path]:
    """Return the Parquet files in the session's shared scratch folder."""
    return set(Path(get_shared_folder(spark)).rglob("*.parquet"))


def run_duckdb(query: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the feeds in a folder and return its schema (as Spark dtypes) and rows."""
    connection = duckdb.connect()
    for feed in FEED_SCHEMAS:
        connection.sql(f"CREATE VIEW {feed} AS FROM '{folder}/{feed}.parquet'")
    result = connection.sql(query)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in result.types
    ]
    return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    expected_dtypes, expected_rows = run_duckdb(query, folder)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)
