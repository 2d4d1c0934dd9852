"""Ingest landed enforcement pages into a single cleaned, deduplicated table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.functions.dates import parse_mixed_format_date
from platewatch.operators.picking import first_rows
from platewatch.sources.feeds import Feeds
from platewatch.sources.formats import Csv
from platewatch.sources.pages import (
    HAS_RECALL_NUMBER,
    IS_RECORD,
    IS_UNREADABLE,
    PAGE_ORDER,
    read_entries,
)
from platewatch.sources.schemas import ENFORCEMENT_SCHEMA
from platewatch.storage import files
from platewatch.storage.scratch import checkpoint, make_scratch_folder
from platewatch.storage.tables import write_table

DATE_FIELDS = ("recall_initiation_date", "report_date")


def records_with_recall_number(entries_df: DataFrame) -> DataFrame:
    """Return the page entries that have a recall number, including their fetch order columns."""
    return entries_df.filter(HAS_RECALL_NUMBER).select(*ENFORCEMENT_SCHEMA, *PAGE_ORDER)


def deduplicate_records(entries_df: DataFrame) -> DataFrame:
    """Return the first record per recall number. Pages overlap, so most duplicates are exact copies."""
    return first_rows(
        records_with_recall_number(entries_df), ["recall_number"], PAGE_ORDER
    ).drop(*PAGE_ORDER)


def parse_dates(records_df: DataFrame) -> DataFrame:
    """Parse the ``DATE_FIELDS`` strings as dates. Unparseable values become null."""
    return with_exprs(
        records_df, **{field: parse_mixed_format_date(field) for field in DATE_FIELDS}
    )


def set_aside(entries_df: DataFrame) -> DataFrame:
    """Return unreadable pages and records without a recall number, each with its file name and ``problem``."""
    rejected_df = entries_df.filter(
        f"{IS_UNREADABLE} OR {IS_RECORD} AND NOT {HAS_RECALL_NUMBER}"
    )
    return with_exprs(
        rejected_df, problem=f"if({IS_RECORD}, 'unnumbered', status)"
    ).drop("status")


def ingest_pages(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the cleaned table as Parquet and CSV, quarantine rejected entries and return the cleaned table."""
    entries_df = checkpoint(read_entries(Feeds(spark, input_dir)))

    def write_cleaned() -> DataFrame:
        cleaned_df = write_table(
            parse_dates(deduplicate_records(entries_df)),
            files.join_path(output_dir, "enforcement"),
        )
        Csv().write(cleaned_df, files.join_path(output_dir, "enforcement_csv"))
        return cleaned_df

    write_rejected = partial(
        write_table, set_aside(entries_df), files.join_path(output_dir, "set_aside")
    )
    return run_concurrently(spark, {"table": write_cleaned, "rejects": write_rejected})[
        "table"
    ]


def fda_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pages and return one cleaned record per recall number."""
    return ingest_pages(spark, data_dir, make_scratch_folder(spark, "pages"))


def fda_pages_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and record counts of each landed page, so that failed pages can be refetched."""
    entries_df = read_entries(Feeds(spark, data_dir))
    page_columns = {"PageId": "page_id", "FileName": "file_name", "Status": "status"}
    recall_numbers_df = checkpoint(
        select_exprs(entries_df, "position", "recall_number", **page_columns)
    )
    page_counts_df = recall_numbers_df.groupBy(*page_columns).agg(
        *named(
            RecordCount=f"count_if({IS_RECORD})",
            Unnumbered=f"count_if({IS_RECORD} AND NOT {HAS_RECALL_NUMBER})",
        )
    )
    first_seen_df = (
        recall_numbers_df.filter(HAS_RECALL_NUMBER)
        .groupBy("recall_number")
        .agg(*named(PageId="min(PageId)"))
    )
    new_record_counts_df = first_seen_df.groupBy("PageId").agg(
        *named(NewRecords="count(*)")
    )
    return page_counts_df.join(new_record_counts_df, "PageId", "left").fillna(
        0, ["NewRecords"]
    )
