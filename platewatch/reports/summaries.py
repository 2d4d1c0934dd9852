"""Reports on the two pre-aggregated fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import named
from platewatch.functions.numbers import sum_or_zero
from platewatch.staging.recalls import SOURCES
from platewatch.warehouse.model import open_warehouse


def yearly_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct recall counts per year and source, including the published FSIS totals."""
    summary = open_warehouse(spark, data_dir).table("fact_yearly_summary")
    source_totals = {
        source: sum_or_zero("RecallCount", f"Source = '{source}'") for source in SOURCES
    }
    n_categories = "bigint(size(collect_set(RecallCategory)))"
    return summary.groupBy("Year").agg(
        *named(**source_totals, SummaryRows="count(*)", Categories=n_categories)
    )


def yearly_summary_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly summary's row and recall counts per category, including the published totals."""
    summary = open_warehouse(spark, data_dir).table("fact_yearly_summary")
    return summary.groupBy("RecallCategory").agg(
        *named(SummaryRows="count(*)", RecallCount=sum_or_zero("RecallCount"))
    )


def species_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published FSIS recall counts and pounds recalled, by species and by year."""
    species = open_warehouse(spark, data_dir).table("fact_fsis_species")
    unpivoted = species.selectExpr(
        "*",
        "stack(2, 'species', Species, 'year', CAST(Year AS STRING)) AS (Breakdown, Value)",
    )
    measures = named(
        RecallCount=sum_or_zero("RecallCount"),
        PoundsRecalled=sum_or_zero("PoundsRecalled"),
    )
    return unpivoted.groupBy("Breakdown", "Value").agg(*measures)
