"""Ingest raw agency downloads into feed tables and build the star schema from them.

A download directory has one subdirectory per feed, named after the feed, with any number of JSON or CSV files. In
``cdc_outbreaks``, each snapshot is a file or a directory of part files named ``cdc_nors_DAY.json``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import (
    with_exprs,
    literal,
    named,
    select_exprs,
    union_all,
)
from platewatch.plans.builds import save_star
from platewatch.plans.landing import text_control_metrics
from platewatch.sources.downloads import read_download
from platewatch.sources.feeds import Feeds
from platewatch.sources.schemas import FEED_SCHEMAS
from platewatch.staging.outbreaks import is_snapshot
from platewatch.storage import files
from platewatch.storage.tables import empty_table, write_table
from platewatch.warehouse.model import DerivedWarehouse, StoredWarehouse
from platewatch.warehouse.schemas import get_primary_key
from platewatch.warehouse.views import with_attributes

log = logging.getLogger(__name__)

# Maps each recall feed to the column holding the agency's record ID.
RECORD_IDS = {
    "fda_enforcement": "recall_number",
    "fsis_recalls": "recall_number",
    "rasff_hist": "reference",
    "rasff_current": "reference",
    "uk_alerts": "notation",
}
_LINEAGE_COLUMNS = (
    *(
        "Country",
        "OriginCountry",
        "OriginalClassification",
        "ProductName",
        "ProductCategory",
        "CompanyName",
    ),
    *("ReasonForRecall", "RecallGroup", "DistributionScope", "ActionTaken"),
)


def ingest_downloads(
    spark: SparkSession, download_dir: str, output_dir: str
) -> DataFrame:
    """Convert recall downloads to Parquet feeds, overwriting existing output, and return per-record control metrics."""
    downloads = Feeds(spark, download_dir)
    feeds = Feeds(spark, output_dir)

    def ingest_feed(feed: str) -> DataFrame:
        feed_df = write_table(downloads.read(feed), feeds.parquet_path(feed))
        id_exprs = {
            "Feed": literal(feed),
            "Position": "row_id",
            "RecordID": RECORD_IDS[feed],
        }
        return select_exprs(feed_df, **id_exprs, **text_control_metrics(feed_df))

    return union_all(
        run_concurrently(
            spark, {feed: partial(ingest_feed, feed) for feed in RECORD_IDS}
        ).values()
    )


def write_star_from_downloads(
    spark: SparkSession,
    download_dir: str,
    output_dir: str,
    settings_dir: str | None = None,
) -> DataFrame:
    """Build the star schema from downloads and return each fact with the feed and position of its source record.

    ``settings_dir`` holds the keyword rules and code maps, and defaults to ``download_dir``. The input ``feeds``,
    the settings and ``fact_lineage`` are written alongside the star schema.
    """
    settings = Feeds(spark, settings_dir or download_dir)
    feeds = Feeds(spark, files.join_path(output_dir, "feeds"))
    tasks = {
        "recalls": partial(ingest_downloads, spark, download_dir, feeds.folder),
        "outbreaks": lambda: write_table(
            _read_latest_snapshot(spark, download_dir),
            feeds.parquet_path("cdc_outbreaks"),
        ),
        "rules": lambda: write_table(
            settings.read("keyword_rules"), feeds.parquet_path("keyword_rules")
        ),
        "maps": lambda: write_table(
            settings.read("code_maps"), feeds.parquet_path("code_maps")
        ),
    }
    run_concurrently(spark, tasks)
    warehouse = DerivedWarehouse(feeds)
    save_star(warehouse, output_dir)
    fact_sources_df = union_all(
        map(warehouse.lineage, ["fact_recalls", "fact_health_impact"])
    )
    lineage_df = _write_lineage(
        fact_sources_df, files.join_path(output_dir, "fact_lineage")
    )
    return _facts_with_lineage(
        StoredWarehouse(spark, output_dir), lineage_df, warehouse.member_counts
    )


def _write_lineage(fact_sources_df: DataFrame, path: str) -> DataFrame:
    observation = Observation()
    feed_counts = named(
        **{
            feed: f"count_if(Feed = {literal(feed)})"
            for feed in (*RECORD_IDS, "cdc_outbreaks")
        }
    )
    lineage_df = write_table(fact_sources_df.observe(observation, *feed_counts), path)
    for feed, n_facts in sorted(observation.get.items()):
        if n_facts:
            log.info("%s: %d facts written", feed, n_facts)
    return lineage_df


def _read_latest_snapshot(spark: SparkSession, download_dir: str) -> DataFrame:
    """Read the snapshot whose name sorts last, without opening any others."""
    snapshot_dir = files.join_path(download_dir, "cdc_outbreaks")
    latest_name = max(
        filter(is_snapshot, files.list_folder(spark, snapshot_dir)), default=None
    )
    if latest_name is None:
        log.warning(
            "%s holds no outbreak snapshot; the outbreaks count as empty", snapshot_dir
        )
        return empty_table(spark, FEED_SCHEMAS["cdc_outbreaks"])
    log.info("the outbreaks come from %s", latest_name)
    return read_download(
        spark, files.join_path(snapshot_dir, latest_name), "cdc_outbreaks"
    )


def _facts_with_lineage(
    star: StoredWarehouse, lineage_df: DataFrame, member_counts: Mapping[str, int]
) -> DataFrame:
    def join_lineage(fact: str, record_id: str, feed_filter: str) -> DataFrame:
        sources_df = select_exprs(
            lineage_df.filter(feed_filter), "Feed", "FactKey", Position="RowId"
        )
        return with_exprs(
            star.table(fact), FactKey=get_primary_key(fact), RecordID=record_id
        ).join(sources_df, "FactKey", "left")

    # Join lineage first, before the dimensions' string columns widen the rows.
    recalls_df = join_lineage("fact_recalls", "RecallID", "Feed <> 'cdc_outbreaks'")
    base_recalls_df = star.table("fact_recalls")
    enriched_df = with_attributes(
        recalls_df,
        star.table,
        _LINEAGE_COLUMNS,
        ["FactKey"],
        member_counts=member_counts,
        hot_keys_from=base_recalls_df,
    )
    outbreaks_df = join_lineage(
        "fact_health_impact", "OutbreakID", "Feed = 'cdc_outbreaks'"
    )
    common_columns = ["Feed", "Position", "FactKey", "RecordID", "DateKey", "Illnesses"]
    return union_all(
        [
            enriched_df.select(*common_columns, *_LINEAGE_COLUMNS),
            outbreaks_df.select(*common_columns),
        ]
    )
