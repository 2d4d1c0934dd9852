"""Streaming ingestion of API pages into the clean enforcement table, including late and out-of-order pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs
from platewatch.operators.picking import first_rows
from platewatch.plans.page_ingest import (
    DATE_FIELDS,
    records_with_recall_number,
    set_aside,
    parse_dates,
)
from platewatch.sources.feeds import Feeds
from platewatch.sources.pages import PAGE_ORDER, parse_page_entries
from platewatch.sources.schemas import ENFORCEMENT_SCHEMA
from platewatch.storage import files
from platewatch.storage.scratch import checkpoint, make_scratch_folder
from platewatch.storage.tables import write_table
from platewatch.streaming.arrivals import replay_as_stream
from platewatch.streaming.sinks import MergedTable, process_available_batches

# Store each record's fetch order so that a record from an earlier page can still replace it if it arrives late.
INGESTED_RECORDS = MergedTable(
    schema={
        **ENFORCEMENT_SCHEMA,
        **dict.fromkeys(DATE_FIELDS, "date"),
        "sightings": "bigint",
        "page_id": "bigint",
        "position": "int",
    },
    combine=partial(
        first_rows, keys=["recall_number"], order=PAGE_ORDER, summed=["sightings"]
    ),
)


def ingest_on_arrival(
    pages: DataFrame, output_dir: str, table: MergedTable = INGESTED_RECORDS
) -> DataFrame:
    """Ingest pages and return the first record per recall number, with its occurrence count in ``sightings``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = checkpoint(parse_page_entries(batch_df))
        rejects_dir = files.join_path(output_dir, "set_aside", f"batch={batch_id}")
        valid_df = with_exprs(
            parse_dates(records_with_recall_number(entries)), sightings="1L"
        )
        write_tasks = {
            "rejects": partial(write_table, set_aside(entries), rejects_dir),
            "records": partial(table.merge, output_dir, valid_df, batch_id),
        }
        run_concurrently(batch_df.sparkSession, write_tasks)

    process_available_batches(pages, output_dir, process_batch)
    return table.read(pages.sparkSession, output_dir).drop(*PAGE_ORDER)


def stream_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored API pages as a stream and return the clean enforcement table."""
    return ingest_on_arrival(
        replay_as_stream(Feeds(spark, data_dir), "fda_pages"),
        make_scratch_folder(spark, "pages"),
    )
