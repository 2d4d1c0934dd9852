"""Land outbreak downloads as dated snapshots and track changes between them."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.functions.numbers import is_plain_decimal, sum_or_zero
from platewatch.functions.text import is_present
from platewatch.operators.changes import diff_by_key
from platewatch.operators.picking import first_rows
from platewatch.operators.totals import with_total_group
from platewatch.sources.feeds import Feeds
from platewatch.sources.schemas import OUTBREAK_SCHEMA
from platewatch.staging.outbreaks import (
    COUNT_DIGITS,
    ONSET_YEAR,
    filter_latest_snapshot,
    latest_snapshot_filters,
    parse_people_count,
)
from platewatch.storage import files
from platewatch.storage.scratch import checkpoint, make_scratch_folder
from platewatch.storage.tables import to_ddl, empty_table
from platewatch.storage.versions import VersionedTable

log = logging.getLogger(__name__)

FIRST_EXPORTED_YEAR = 2012
SNAPSHOT_SCHEMA = {"row_id": "bigint", "snapshot_date": "date", **OUTBREAK_SCHEMA}


def filter_recent_records(reports_df: DataFrame) -> DataFrame:
    """Return the latest snapshot's records from ``FIRST_EXPORTED_YEAR`` onward, for all transmission modes."""
    return filter_latest_snapshot(reports_df).filter(
        f"{ONSET_YEAR} >= {FIRST_EXPORTED_YEAR}"
    )


def profile_records(records_df: DataFrame) -> DataFrame:
    """Compute the record count, year range, state count and health outcome totals, per year and overall."""

    def sum_people_counts(column: str) -> str:
        decimal_expr = f"CASE WHEN {is_plain_decimal(column, COUNT_DIGITS)} THEN try_cast({column} AS DECIMAL(28, 18)) END"
        return f"coalesce(CAST(sum({decimal_expr}) AS BIGINT), 0)"

    metrics = named(
        Records=sum_or_zero("Rows"),
        MinYear="min(Year)",
        MaxYear="max(Year)",
        States="count(DISTINCT state)",
        Illnesses=sum_people_counts("illnesses"),
        Hospitalizations=sum_people_counts("hospitalizations"),
        Deaths=sum_people_counts("deaths"),
    )
    return (
        with_total_group(with_exprs(records_df, Year=ONSET_YEAR), "Year", "Period")
        .groupBy("Period")
        .agg(*metrics)
    )


def export_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str, run_date: date
) -> DataFrame:
    """Write the recent records (latest year first) and their profile as dated JSON, and return the records."""
    records_df = filter_recent_records(Feeds(spark, input_dir).read("cdc_outbreaks"))
    if records_df.isEmpty():
        log.warning("no outbreak from %d on; nothing is written", FIRST_EXPORTED_YEAR)
        return empty_table(spark, SNAPSHOT_SCHEMA)
    snapshot_df = with_exprs(records_df, snapshot_date=f"DATE '{run_date}'").select(
        *SNAPSHOT_SCHEMA
    )
    path = files.join_path(output_dir, f"outbreaks_{run_date}")
    outputs = {
        path: snapshot_df.orderBy(desc("onset_year"), "row_id"),
        f"{path}_profile": profile_records(records_df),
    }
    run_concurrently(
        spark,
        {
            target: partial(df.write.json, target, "overwrite")
            for target, df in outputs.items()
        },
    )
    return spark.read.schema(to_ddl(SNAPSHOT_SCHEMA)).json(path)


def deduplicate_outbreaks(snapshot_df: DataFrame) -> DataFrame:
    """Return the first record per outbreak ID, dropping records without an ID."""
    records_df = snapshot_df.filter(is_present("cdcid")).select(
        "row_id", *OUTBREAK_SCHEMA
    )
    return first_rows(records_df, ["cdcid"], ["row_id"]).drop("row_id")


def apply_snapshot(table: VersionedTable, snapshot_df: DataFrame) -> DataFrame:
    """Insert, update and delete stored outbreaks to match a snapshot, and return the change for each outbreak."""
    changes_df = checkpoint(
        diff_by_key(
            table.read(),
            checkpoint(deduplicate_outbreaks(snapshot_df)),
            "cdcid",
            when_absent="deleted",
        )
    )
    if not changes_df.filter("change <> 'unchanged'").isEmpty():
        table.replace(changes_df.filter("change <> 'deleted'").select("cdcid", "new.*"))
    return select_exprs(
        changes_df,
        OutbreakID="cdcid",
        Change="change",
        OldIllnesses=f"nvl2(old, {parse_people_count('old.illnesses')}, NULL)",
        NewIllnesses=f"nvl2(new, {parse_people_count('new.illnesses')}, NULL)",
    )


def merge_newest_snapshot(
    spark: SparkSession, input_dir: str, table_dir: str
) -> DataFrame:
    """Merge the latest snapshot into the table in ``table_dir`` and return the change for each outbreak."""
    reports_df = Feeds(spark, input_dir).read("cdc_outbreaks")
    return apply_snapshot(
        VersionedTable(spark, table_dir, OUTBREAK_SCHEMA),
        filter_latest_snapshot(reports_df),
    )


def cdc_snapshot_export(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 2, 2)
) -> DataFrame:
    """Export a snapshot of recent outbreak records to a scratch directory and read it back."""
    return export_snapshot(
        spark, data_dir, make_scratch_folder(spark, "snapshots"), run_date
    )


def cdc_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the recent records in the latest outbreak snapshot."""
    return profile_records(
        filter_recent_records(Feeds(spark, data_dir).read("cdc_outbreaks"))
    )


def cdc_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into a table initialized from the previous one and return the change for each outbreak."""
    reports_df = Feeds(spark, data_dir).read("cdc_outbreaks")
    latest_filter, previous_filter = latest_snapshot_filters(reports_df, 2)
    table = VersionedTable(
        spark, make_scratch_folder(spark, "outbreaks"), OUTBREAK_SCHEMA
    )
    table.replace(deduplicate_outbreaks(reports_df.filter(previous_filter)))
    return apply_snapshot(table, reports_df.filter(latest_filter))
