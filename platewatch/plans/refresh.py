"""Resumable end-to-end pipeline from raw feeds to validated gold tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.plans.builds import (
    write_adverse_events,
    write_species,
    write_star,
    write_yearly_summary,
)
from platewatch.plans.gold import publish
from platewatch.quality.validation import key_counts, validate_star
from platewatch.storage import files
from platewatch.storage.scratch import releasing_stored_rows, make_scratch_folder
from platewatch.storage.tables import is_complete, write_table
from platewatch.warehouse.model import StoredWarehouse
from platewatch.warehouse.schemas import GOLD_TABLES, STAR_TABLES

log = logging.getLogger(__name__)

# Stages within a step are independent of each other. Each maps to the staging tables it writes.
STEPS = (
    {"star": STAR_TABLES},
    {
        "adverse_events": ("fact_adverse_events",),
        "species": ("fact_fsis_species",),
        "yearly_summary": ("fact_yearly_summary",),
    },
    {"publish": ()},
    {"validate": ()},
)
STAGES = tuple(stage for step in STEPS for stage in step)


def _resolve_progress_folder(spark: SparkSession, staging_dir: str) -> str:
    """Return the folder for stage completion markers, reusing the latest run's if it is unfinished.

    A run is resumed only if the staging tables of its completed stages are still intact.
    """
    runs_dir = files.join_path(staging_dir, "_runs")
    runs = [name for name in files.list_folder(spark, runs_dir) if name.isdigit()]
    if runs:
        completed_stages = files.list_folder(spark, files.join_path(runs_dir, runs[-1]))
        staged_tables = [
            table
            for step in STEPS
            for stage in step
            if stage in completed_stages
            for table in step[stage]
        ]
        if STAGES[-1] not in completed_stages and all(
            is_complete(spark, files.join_path(staging_dir, name))
            for name in staged_tables
        ):
            return files.join_path(runs_dir, runs[-1])
    return files.join_path(runs_dir, f"{int(runs[-1]) + 1 if runs else 1:08d}")


def _write_validation_report(spark: SparkSession, gold_dir: str) -> None:
    with releasing_stored_rows(spark):
        write_table(
            validate_star(spark, gold_dir, all_tables=True),
            files.join_path(gold_dir, "validation_report"),
        )


def refresh(
    spark: SparkSession,
    input_dir: str,
    staging_dir: str,
    gold_dir: str,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Build, publish and validate all ten tables; return their row and key counts.

    If a run is interrupted or stopped by ``stop_after``, the next call skips the completed stages and runs the
    rest. After a completed run, the next call starts from scratch. A run that stops early returns None.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {STAGES}")
    stage_tasks = {
        "star": partial(write_star, spark, input_dir, staging_dir),
        "adverse_events": partial(write_adverse_events, spark, input_dir, staging_dir),
        "species": partial(write_species, spark, input_dir, staging_dir),
        "yearly_summary": partial(write_yearly_summary, spark, input_dir, staging_dir),
        "publish": partial(publish, spark, staging_dir, gold_dir),
        "validate": partial(_write_validation_report, spark, gold_dir),
    }
    progress_dir = _resolve_progress_folder(spark, staging_dir)
    completed_stages = files.list_folder(spark, progress_dir)

    def run_stage(stage: str) -> None:
        stage_tasks[stage]()
        files.touch(spark, files.join_path(progress_dir, stage))
        log.info("finished the stage %s", stage)

    for step in STEPS:
        run_concurrently(
            spark,
            {
                stage: partial(run_stage, stage)
                for stage in step
                if stage not in completed_stages
            },
        )
        if stop_after in step and step is not STEPS[-1]:
            return None
    return key_counts(StoredWarehouse(spark, gold_dir), GOLD_TABLES)


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the star stage, resume it and return the gold tables' row and key counts."""
    staging_dir = make_scratch_folder(spark, "staging")
    gold_dir = make_scratch_folder(spark, "gold")
    refresh(spark, data_dir, staging_dir, gold_dir, stop_after="star")
    return refresh(spark, data_dir, staging_dir, gold_dir)
