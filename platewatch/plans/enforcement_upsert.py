"""Upsert revisions from landed pages to maintain the current version of each enforcement record.

The table is merge-on-read: each merge appends a delta without modifying existing files, and readers apply the deltas
to the base. Compaction runs only once the deltas reach a fraction of the table, so merge cost scales with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, select_exprs
from platewatch.operators.changes import (
    diff_by_key,
    filter_by_incoming_keys,
    upsert_rows,
)
from platewatch.operators.picking import last_row_per_key
from platewatch.plans.page_ingest import records_with_recall_number
from platewatch.sources.feeds import Feeds
from platewatch.sources.pages import HAS_RECALL_NUMBER, PAGE_ORDER, read_entries
from platewatch.sources.schemas import ENFORCEMENT_SCHEMA
from platewatch.storage.scratch import checkpoint, make_scratch_folder
from platewatch.storage.versions import VersionedTable

# ``merge`` is the sequence number of the merge that wrote the row; ``change`` is the change type.
STORED_RECORD_SCHEMA = {**ENFORCEMENT_SCHEMA, "change": "string", "merge": "int"}


def upsert_pages(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Upsert the latest page record per recall number into the table in ``table_dir`` and return the table.

    An update replaces the whole record. If the table does not exist, it is first initialized from the bulk feed.
    """
    feeds = Feeds(spark, input_dir)
    table = VersionedTable(spark, table_dir, STORED_RECORD_SCHEMA)
    if not table.parts():
        bulk_df = (
            feeds.read("fda_enforcement")
            .filter(HAS_RECALL_NUMBER)
            .select("row_id", *ENFORCEMENT_SCHEMA)
        )
        table.replace(
            with_exprs(
                last_row_per_key(bulk_df, ["recall_number"], ["row_id"]),
                change="'inserted'",
                merge="0",
            ),
            "0",
        )
    elif table.is_due_for_rewrite():
        table.replace(_read_latest_rows(table), table.label())
    page_records_df = records_with_recall_number(read_entries(feeds))
    updates_df = checkpoint(
        last_row_per_key(page_records_df, ["recall_number"], PAGE_ORDER).drop(
            *PAGE_ORDER
        )
    )
    existing_df = checkpoint(
        filter_by_incoming_keys(_read_latest_rows(table), updates_df, "recall_number")
    )
    changes_df = diff_by_key(
        existing_df, updates_df, "recall_number", when_absent="kept"
    )
    merge_id = str(int(table.label()) + 1)
    table.append(
        select_exprs(changes_df, "recall_number", "new.*", "change", merge=merge_id),
        merge_id,
    )
    return read_current_records(spark, table_dir)


def read_current_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return one row per recall number, with its ``change`` type from the latest merge."""
    table = VersionedTable(spark, table_dir, STORED_RECORD_SCHEMA)
    return with_exprs(
        _read_latest_rows(table),
        change=f"IF(merge = {table.label() or 0}, change, 'kept')",
    ).drop("merge")


def _read_latest_rows(table: VersionedTable) -> DataFrame:
    parts = table.parts()
    if len(parts) < 2:
        return table.read()
    deltas_df = last_row_per_key(table.read(parts[1:]), ["recall_number"], ["merge"])
    return upsert_rows(table.read(parts[:1]), deltas_df, "recall_number")


def fda_recall_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed pages into the bulk feed's records and return the result."""
    return upsert_pages(spark, data_dir, make_scratch_folder(spark, "enforcement"))
