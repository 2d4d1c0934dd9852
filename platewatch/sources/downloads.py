"""Ingestion of raw downloads, which use agency field names, span multiple files and have no row IDs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from platewatch.functions.columns import with_exprs, literal, named, select_exprs
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.operators.numbering import with_exclusive_running_total
from platewatch.sources.formats import FILE_PATH, SOURCE_FORMATS
from platewatch.sources.schemas import FEED_SCHEMAS
from platewatch.storage.scratch import checkpoint, materialize_compact

log = logging.getLogger(__name__)

_ADDED_ON_LANDING = ("row_id", "landed_at", "file_name")


def read_download(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's files with its declared schema, parsing them once into scratch Parquet.

    If any record lacks a ``row_id``, all records are numbered from 1 by file path, then by position in the file. An
    outbreak's null ``file_name`` defaults to its source file or part-file directory directly under the feed directory.
    """
    schema = FEED_SCHEMAS[feed]
    parsed = SOURCE_FORMATS[feed].read_with_paths(spark, path, schema)
    observation = Observation()
    metrics = named(
        _records="count(*)", **{column: f"count({column})" for column in schema}
    )
    # Each file is read by a single task, so its records get consecutive IDs.
    records = materialize_compact(
        parsed.withColumn("_id", monotonically_increasing_id()).observe(
            observation, *metrics
        ),
        feed,
    )
    non_null_counts = observation.get
    n_records = non_null_counts["_records"]

    if non_null_counts.get("row_id", n_records) < n_records:
        records = _with_positions(records)
    if "file_name" in schema:
        path_segment = f"substring_index(substring_index({FILE_PATH}, {literal(f'/{feed}/')}, -1), '/', 1)"
        records = with_exprs(
            records,
            file_name=f"coalesce(file_name, url_decode(replace({path_segment}, '+', '%2B')))",
        )
    all_null_cols = [
        column
        for column in schema
        if not non_null_counts[column] and column not in _ADDED_ON_LANDING
    ]
    if all_null_cols and n_records:
        log.warning("no record in %s has %s", path, ", ".join(all_null_cols))
    log.info("%s: %d records loaded", feed, n_records)
    return records.select(*schema)


def _with_positions(records: DataFrame) -> DataFrame:
    per_file = records.groupBy(FILE_PATH).agg(
        *named(_records="count(*)", _first_id="min(_id)")
    )
    running_totals = with_exclusive_running_total(
        per_file, "_earlier", "_records", [FILE_PATH]
    )
    offsets = checkpoint(
        select_exprs(running_totals, FILE_PATH, _shift="_earlier + 1 - _first_id")
    )
    return with_exprs(
        join_lookups(records, Lookup(offsets, [FILE_PATH]), spread_by=["_id"]),
        row_id="_id + _shift",
    )
