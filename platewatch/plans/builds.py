"""Jobs that build and write the gold tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, expr

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs, named
from platewatch.functions.text import null_if_placeholder
from platewatch.quality.validation import table_sizes
from platewatch.sources.feeds import Feeds
from platewatch.staging.adverse import (
    HAS_PRODUCT,
    IS_NOT_COSMETIC,
    stage_adverse_reports,
)
from platewatch.staging.meat_sheets import extract_published_totals
from platewatch.staging.recalls import SOURCES
from platewatch.staging.widths import DECLARED_WIDTHS, UNLIMITED_WIDTHS
from platewatch.storage import files
from platewatch.storage.scratch import releasing_stored_rows, make_scratch_folder
from platewatch.storage.tables import is_complete, write_in_parts, write_table
from platewatch.taxonomy.reasons import UNCLASSIFIED
from platewatch.warehouse.facts import (
    PUBLISHED_MEAT_YEARS,
    SUMMARY_INPUTS,
    build_adverse_events,
    build_yearly_summary,
)
from platewatch.warehouse.model import DerivedWarehouse, StoredWarehouse
from platewatch.warehouse.schemas import STAR_TABLES

log = logging.getLogger(__name__)


def write_star(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    whole_texts: bool = False,
) -> DataFrame:
    """Build the five dimensions and the recall and outbreak facts, and return each table's row count and key range.

    If ``whole_texts`` is set, strings are not truncated to their declared widths for storage or classification.
    """
    feeds = Feeds(
        spark, input_dir, UNLIMITED_WIDTHS if whole_texts else DECLARED_WIDTHS
    )
    with releasing_stored_rows(spark):
        return save_star(DerivedWarehouse(feeds, strict=strict), output_dir)


def save_star(warehouse: DerivedWarehouse, output_dir: str) -> DataFrame:
    """Write the star schema, overwriting existing output, and return each table's row count and key range."""
    spark = warehouse.spark
    warehouse.share_staging()

    def get_cleaned_parts(name: str) -> list[DataFrame]:
        parts = warehouse.parts(name)
        cleanup_exprs = {
            column: null_if_placeholder(column)
            for column, data_type in parts[0].dtypes
            if data_type == "string"
        }
        return [with_exprs(part, **cleanup_exprs) for part in parts]

    def write_star_table(name: str) -> DataFrame:
        return write_in_parts(
            get_cleaned_parts(name), files.join_path(output_dir, name)
        )

    # The recall shuffle uses the most disk space, so write the other tables after that space is released.
    parts_by_observation = {
        Observation(): part for part in get_cleaned_parts("fact_recalls")
    }
    fact_parts = [
        part.observe(obs, *map(_source_coverage_counts, SOURCES))
        for obs, part in parts_by_observation.items()
    ]
    write_in_parts(fact_parts, files.join_path(output_dir, "fact_recalls"))
    _log_coverage(list(parts_by_observation))
    run_concurrently(
        spark,
        {
            name: partial(write_star_table, name)
            for name in STAR_TABLES
            if name != "fact_recalls"
        },
    )
    return table_sizes(
        StoredWarehouse(spark, output_dir),
        STAR_TABLES,
        MinKey="min(Key)",
        MaxKey="max(Key)",
    )


def _source_coverage_counts(source: str) -> Column:
    """Return an array of a source's total, dated and unclassified recall counts."""
    conditions = (
        "true",
        "RecallDate IS NOT NULL",
        f"RecallCategory = '{UNCLASSIFIED}'",
    )
    return array(
        *(
            expr(f"count_if(Source = '{source}' AND {condition})")
            for condition in conditions
        )
    ).alias(source)


def _log_coverage(observations: Sequence[Observation]) -> None:
    part_metrics = [observation.get for observation in observations]
    for source in SOURCES:
        n_recalls, n_dated, n_unclassified = map(
            sum, zip(*(metrics[source] for metrics in part_metrics))
        )
        if n_recalls:
            percentages = 100 * n_dated / n_recalls, 100 * n_unclassified / n_recalls
            log.info(
                "%s: %d recalls, %.1f%% with a valid date, %.1f%% unclassified",
                source,
                n_recalls,
                *percentages,
            )


def write_adverse_events(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Flatten the food-related consumer reports into ``fact_adverse_events`` and return it."""
    feeds = Feeds(spark, input_dir)
    input_metrics = named(
        Read="count(*)",
        Cosmetics=f"count_if(NOT ({IS_NOT_COSMETIC}))",
        Kept=f"count_if({HAS_PRODUCT} AND {IS_NOT_COSMETIC})",
    )
    observation = Observation()
    reports_df = stage_adverse_reports(
        feeds.read("adverse_reports").observe(observation, *input_metrics),
        feeds.code_maps,
    )
    with releasing_stored_rows(spark):
        events_df = write_table(
            build_adverse_events(reports_df),
            files.join_path(output_dir, "fact_adverse_events"),
        )
    log.info(
        "%d consumer reports read, %d on cosmetics skipped, %d kept",
        *observation.get.values(),
    )
    return events_df


def write_species(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write and return ``fact_fsis_species``, built from the species-by-year spreadsheet."""
    return _write_derived(Feeds(spark, input_dir), output_dir, "fact_fsis_species")


def write_yearly_summary(
    spark: SparkSession, input_dir: str, star_dir: str
) -> DataFrame:
    """Add ``fact_yearly_summary`` to an existing star schema and return the table."""
    facts_df = read_recall_facts(spark, star_dir, SUMMARY_INPUTS)
    totals_df = extract_published_totals(
        Feeds(spark, input_dir).read("fsis_sheets"), PUBLISHED_MEAT_YEARS
    )
    available_years = {year for (year,) in totals_df.select("Year").collect()}
    for year in sorted(set(PUBLISHED_MEAT_YEARS) - available_years):
        log.warning(
            "no usable summary sheet for %d; the year has no meat recalls in the summary",
            year,
        )
    return write_table(
        build_yearly_summary(facts_df, totals_df),
        files.join_path(star_dir, "fact_yearly_summary"),
    )


def read_recall_facts(
    spark: SparkSession, star_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from ``fact_recalls``. Raise if the table is incomplete, to avoid misleading results."""
    if not is_complete(spark, files.join_path(star_dir, "fact_recalls")):
        raise FileNotFoundError(
            f"{star_dir} holds no finished fact_recalls; build the star first"
        )
    return StoredWarehouse(spark, star_dir).table("fact_recalls", *columns)


def _write_derived(
    feeds: Feeds, output_dir: str, name: str, *columns: str
) -> DataFrame:
    return write_table(
        DerivedWarehouse(feeds).table(name, *columns), files.join_path(output_dir, name)
    )


def write_scratch_star(spark: SparkSession, input_dir: str) -> str:
    """Write the star schema to a scratch directory and return its path."""
    scratch_dir = make_scratch_folder(spark, "star")
    write_star(spark, input_dir, scratch_dir)
    return scratch_dir


def write_scratch_recall_facts(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> str:
    """Write only the given columns of ``fact_recalls`` to a scratch directory and return its path."""
    scratch_dir = make_scratch_folder(spark, "facts")
    _write_derived(Feeds(spark, input_dir), scratch_dir, "fact_recalls", *columns)
    return scratch_dir


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema in a scratch directory and return each table's row count and key range."""
    return write_star(spark, data_dir, make_scratch_folder(spark, "star"))


def adverse_events_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fact_adverse_events`` in a scratch directory and return the table."""
    return write_adverse_events(spark, data_dir, make_scratch_folder(spark, "adverse"))


def yearly_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``fact_yearly_summary`` in a scratch directory and return the table."""
    return write_yearly_summary(
        spark, data_dir, write_scratch_recall_facts(spark, data_dir, SUMMARY_INPUTS)
    )
