"""Publish the gold tables, register them in the SQL catalog and validate them."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs, create_parameter_df
from platewatch.plans.builds import (
    write_scratch_star,
    write_adverse_events,
    write_species,
    write_star,
    write_yearly_summary,
)
from platewatch.quality.sql_script import run_quality_script
from platewatch.quality.validation import table_sizes, validate_star
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder
from platewatch.storage.tables import is_complete, publish_tables
from platewatch.warehouse.catalog import register_with_views
from platewatch.warehouse.model import StoredWarehouse
from platewatch.warehouse.schemas import GOLD_TABLES
from platewatch.warehouse.views import VIEW_INPUTS

log = logging.getLogger(__name__)


def publish(spark: SparkSession, staging_dir: str, gold_dir: str) -> DataFrame:
    """Replace the gold tables with the staged ones and return each table's status and published row count.

    Tables that are missing or partially written in staging are skipped, leaving their gold copies unchanged.
    """
    staged_readers = {}
    for name in GOLD_TABLES:
        path = files.join_path(staging_dir, name)
        if is_complete(spark, path):
            staged_readers[name] = partial(spark.read.parquet, path)
        else:
            log.warning(
                "%s is not staged in %s; its gold copy stays as it is",
                name,
                staging_dir,
            )
    publish_tables(spark, run_concurrently(spark, staged_readers), gold_dir)
    statuses = [
        (name, "published" if name in staged_readers else "skipped")
        for name in GOLD_TABLES
    ]
    status_df = create_parameter_df(spark, ["TableName", "Status"], statuses)
    if not staged_readers:
        return with_exprs(status_df, RowCount="bigint(NULL)")
    return status_df.join(
        table_sizes(StoredWarehouse(spark, gold_dir), list(staged_readers)),
        "TableName",
        "left",
    )


def refresh_catalog(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Re-register the ten tables and two views and return their row counts, queried through SQL."""
    register_with_views(spark, gold_dir)
    object_kinds = {
        **dict.fromkeys(GOLD_TABLES, "table"),
        **dict.fromkeys(VIEW_INPUTS, "view"),
    }
    count_queries = (
        f"SELECT '{name}' AS ObjectName, '{kind}' AS ObjectKind, count(*) AS RowCount FROM {name}"
        for name, kind in object_kinds.items()
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def write_scratch_tables(
    spark: SparkSession, input_dir: str, *, with_summary: bool = True
) -> str:
    """Write the gold tables to a scratch directory and return its path."""
    scratch_dir = make_scratch_folder(spark, "tables")
    # The star schema build uses the most disk space, so nothing runs concurrently with it.
    write_star(spark, input_dir, scratch_dir)
    jobs = {"adverse events": write_adverse_events, "species": write_species}
    if with_summary:
        jobs["yearly summary"] = write_yearly_summary
    run_concurrently(
        spark,
        {
            name: partial(job, spark, input_dir, scratch_dir)
            for name, job in jobs.items()
        },
    )
    return scratch_dir


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all gold tables except the yearly summary, and return the publish report."""
    return publish(
        spark,
        write_scratch_tables(spark, data_dir, with_summary=False),
        make_scratch_folder(spark, "gold"),
    )


def gold_catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the gold tables, and return the row count of each table and view."""
    return refresh_catalog(spark, write_scratch_tables(spark, data_dir))


def star_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return its validation report."""
    return validate_star(spark, write_scratch_star(spark, data_dir))


def sql_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, run the SQL data quality script on it and return the final summary."""
    return run_quality_script(
        spark,
        write_scratch_star(spark, data_dir),
        make_scratch_folder(spark, "quality"),
    )
