"""Incrementally load new recalls into a stored star schema without rewriting facts or changing keys.

A load first writes all new rows to its own directory and creates a ready marker. Only then are the files moved into
the tables, dimensions before facts. A failure before the marker leaves the tables untouched; after it, the next run
completes the moves. Loads must not run concurrently.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs, select_exprs
from platewatch.operators.changes import filter_by_incoming_keys
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import stage_recalls
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder, materialize_compact
from platewatch.storage.tables import write_files
from platewatch.warehouse import dimensions
from platewatch.warehouse.facts import NATURAL_KEYS_BY_FOREIGN_KEY
from platewatch.warehouse.model import DerivedWarehouse, StoredWarehouse
from platewatch.warehouse.schemas import DIMENSION_BY_KEY, get_primary_key

LOADED_TABLES = (
    "dim_geography",
    "dim_classification",
    "dim_product",
    "dim_company",
    "fact_recalls",
)
# Lineage table recording each loaded fact's source feed, row ID and load number.
LOAD_LINEAGE = "load_lineage"

_READY, _DONE = "_READY", "_DONE"


class _StarIncrement(DerivedWarehouse):
    """The star schema subset for a batch of new recalls: the existing members they reference and all new rows."""

    def __init__(self, star: StoredWarehouse, recalls: DataFrame, feeds: Feeds) -> None:
        super().__init__(feeds, recalls=recalls)
        self.share_staging()
        self._star = star
        max_key_tasks = {
            name: star.table(name).selectExpr(f"max({get_primary_key(name)})").first
            for name in LOADED_TABLES
        }
        self._last_keys = {
            name: key or 0
            for name, (key,) in run_concurrently(self.spark, max_key_tasks).items()
        }

    def additions(self, name: str, load_number: int) -> DataFrame:
        """Return the rows to append to one of the ``LOADED_TABLES`` or to the lineage table."""
        key_offset = self._last_keys["fact_recalls"]
        if name == LOAD_LINEAGE:
            key_exprs = {
                "RecallKey": f"FactKey + {key_offset}",
                "LoadNumber": str(load_number),
            }
            return select_exprs(
                self.lineage("fact_recalls"), "Feed", "RowId", **key_exprs
            )
        if name == "fact_recalls":
            return with_exprs(self.table(name), RecallKey=f"RecallKey + {key_offset}")
        return self.table(name).filter(
            f"{get_primary_key(name)} > {self._last_keys[name]}"
        )

    def _build_dimension(self, name: str) -> DataFrame:
        natural_keys = list(NATURAL_KEYS_BY_FOREIGN_KEY[get_primary_key(name)])
        members_df = materialize_compact(
            dimensions.extract_members(name, self._recalls(), self.feeds), "members"
        )
        existing_df = materialize_compact(
            filter_by_incoming_keys(self._star.table(name), members_df, *natural_keys),
            "known",
        )
        new_df = members_df.join(existing_df, natural_keys, "left_anti")
        return dimensions.with_keys(
            new_df, name, self._last_keys[name] + 1
        ).unionByName(existing_df)


def add_recalls(
    recalls: DataFrame, feeds: Feeds, star_dir: str, load_number: int
) -> None:
    """Append staged recalls and new dimension members to a possibly empty star schema. Idempotent per load number."""
    spark = feeds.spark
    loads_dir = files.join_path(star_dir, "_loads")
    attempts = files.list_folder(spark, loads_dir)
    ready_loads = [
        name
        for name in attempts
        if files.exists(spark, files.join_path(loads_dir, name, _READY))
    ]
    for name in ready_loads:
        _move_into_star(spark, files.join_path(loads_dir, name), star_dir)
    if any(name.startswith(f"{load_number}-") for name in ready_loads):
        return
    load_dir = files.join_path(loads_dir, f"{load_number}-{uuid.uuid4().hex}")
    increment = _StarIncrement(StoredWarehouse(spark, star_dir), recalls, feeds)

    def write_new_rows(name: str) -> None:
        write_files(
            increment.additions(name, load_number), files.join_path(load_dir, name)
        )

    run_concurrently(
        spark,
        {
            name: partial(write_new_rows, name)
            for name in (*LOADED_TABLES, LOAD_LINEAGE)
        },
    )
    files.touch(spark, files.join_path(load_dir, _READY))
    _move_into_star(spark, load_dir, star_dir)


def _move_into_star(spark: SparkSession, load_dir: str, star_dir: str) -> None:
    if files.exists(spark, files.join_path(load_dir, _DONE)):
        return
    for name in (*LOADED_TABLES, LOAD_LINEAGE):
        for part_file in files.list_folder(spark, files.join_path(load_dir, name)):
            if part_file.endswith(".parquet"):
                files.move(
                    spark,
                    files.join_path(load_dir, name, part_file),
                    files.join_path(star_dir, name, part_file),
                )
        files.touch(spark, files.join_path(star_dir, name, "_SUCCESS"))
    files.touch(spark, files.join_path(load_dir, _DONE))


def read_loaded_facts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Return every incrementally loaded fact with its source lineage, load number and dimension references."""
    star = StoredWarehouse(spark, star_dir)
    keys_by_role = {
        "Geography": "GeographyKey",
        "Origin": "OriginGeographyKey",
        "Classification": "ClassificationKey",
    }

    def build_lookup(role: str, foreign_key: str) -> Lookup:
        dimension = DIMENSION_BY_KEY[foreign_key]
        return Lookup(
            select_exprs(
                star.table(dimension),
                **{foreign_key: get_primary_key(dimension), role: "NaturalKey"},
            ),
            [foreign_key],
        )

    facts_df = join_lookups(
        star.table("fact_recalls"),
        *map(build_lookup, keys_by_role, keys_by_role.values()),
        spread_by=["RecallKey"],
    )
    with_lineage_df = facts_df.join(
        spark.read.parquet(files.join_path(star_dir, LOAD_LINEAGE)), "RecallKey"
    )
    record_columns = ["Feed", "RowId", "LoadNumber", "RecallKey", "RecallID", "DateKey"]
    return with_lineage_df.select(
        *record_columns, *keys_by_role, "ProductKey", "CompanyKey", "RecallGroup"
    )


def load_recalls(
    spark: SparkSession, input_dir: str, star_dir: str, load_number: int
) -> DataFrame:
    """Append all recalls from ``input_dir`` to the star schema in ``star_dir``; return this load's facts."""
    feeds = Feeds(spark, input_dir)
    add_recalls(stage_recalls(feeds), feeds, star_dir, load_number)
    return read_loaded_facts(spark, star_dir).filter(f"LoadNumber = {load_number}")


def star_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Load the recalls that arrived before ``cutoff`` (UTC), then the rest, and return the resulting facts.

    Only the enforcement feed records arrival times. Other feeds use the recall date; undated recalls load first.
    """
    feeds = Feeds(spark, data_dir)
    star_dir = make_scratch_folder(spark, "star")
    on_or_after_cutoff = f"(IF(Source = 'FDA', LandedAt, CAST(RecallDate AS TIMESTAMP_NTZ)) >= TIMESTAMP_NTZ '{cutoff}') <=> true"
    for load_number, batch_filter in enumerate(
        [f"NOT ({on_or_after_cutoff})", on_or_after_cutoff], start=1
    ):
        add_recalls(
            stage_recalls(feeds).filter(batch_filter), feeds, star_dir, load_number
        )
    return read_loaded_facts(spark, star_dir)
