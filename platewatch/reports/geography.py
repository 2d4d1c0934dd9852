"""Recall reports by location and product origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.functions.numbers import sum_or_zero
from platewatch.operators.picking import weighted_mode, rank_top_n
from platewatch.reports.measures import (
    CLASS_I,
    HIGH_SEVERITY,
    RECALLS,
    count_recalls_where,
)
from platewatch.warehouse.calendar import YEARS
from platewatch.warehouse.model import open_warehouse


def state_top20(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """The US states with most recalls, and their Class I counts."""
    counts = open_warehouse(spark, data_dir).recall_counts(
        "State", "Country", "USAClassLevel"
    )
    per_state = counts.filter("State IS NOT NULL").groupBy("State", "Country")
    state_counts = per_state.agg(*named(RecallCount=RECALLS, ClassI_Count=CLASS_I))
    return rank_top_n(state_counts, limit, by="RecallCount", ties="State")


def state_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall counts per US state, pivoted by calendar year."""
    counts = open_warehouse(spark, data_dir).recall_counts("State", "Year")
    measures = {f"Y{year}": count_recalls_where(f"Year = {year}") for year in YEARS}
    return (
        counts.filter("State IS NOT NULL AND Year IS NOT NULL")
        .groupBy("State")
        .agg(*named(**measures, Total=RECALLS))
    )


def origin_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall counts and the most common reason group per origin country and recalling country."""
    group_cols = ("OriginCountry", "Country")
    counts = open_warehouse(spark, data_dir).recall_counts(
        *group_cols, "SeverityLevel", "RecallGroup"
    )
    flows = (
        counts.filter("OriginCountry IS NOT NULL")
        .groupBy(*group_cols, "RecallGroup")
        .agg(*named(Recalls=RECALLS, High=HIGH_SEVERITY))
        .groupBy(*group_cols)
        .agg(
            *named(
                RecallCount=RECALLS,
                High=sum_or_zero("High"),
                Leader=weighted_mode("RecallGroup", "Recalls"),
            )
        )
    )
    return select_exprs(
        flows,
        *group_cols,
        "RecallCount",
        HighSeverityRecalls="High",
        OriginShare="RecallCount / sum(RecallCount) OVER (PARTITION BY OriginCountry)",
        IsImport="OriginCountry <> Country",
        TopGroup="Leader",
    )


def region_severity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regions by year using the common severity scale and reason taxonomy."""
    group_cols = ("Region", "Year", "RecallGroup")
    counts = open_warehouse(spark, data_dir).recall_counts(
        *group_cols, "SeverityLevel", "SeverityScore"
    )
    is_rated = "SeverityLevel <> 'Unknown'"
    mean_score = f"try_divide({sum_or_zero('Recalls * SeverityScore', is_rated)}, {count_recalls_where(is_rated)})"
    group_stats = (
        counts.filter("Year IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            *named(
                RecallCount=RECALLS,
                HighSeverityRecalls=HIGH_SEVERITY,
                AvgSeverityScore=mean_score,
            )
        )
    )
    return with_exprs(
        group_stats,
        GroupShare="RecallCount / sum(RecallCount) OVER (PARTITION BY Region, Year)",
    )
