"""Dashboard queries for consumer adverse event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import (
    with_pushdown_barrier,
    named,
    select_exprs,
    union_all,
)
from platewatch.functions.numbers import safe_divide, sum_or_zero
from platewatch.operators.picking import top_n
from platewatch.operators.totals import with_total_group
from platewatch.reports.measures import RECALLS
from platewatch.storage.scratch import checkpoint
from platewatch.warehouse.model import open_warehouse

OUTCOME_COUNTS = {
    "Hospitalizations": "HasHospitalization",
    "EmergencyRoom": "HasEmergencyRoom",
    "Deaths": "HasDeath",
    "LifeThreatening": "HasLifeThreatening",
    "Disabilities": "HasDisability",
    "AllergicReactions": "HasAllergicReaction",
    "HealthcareVisits": "HasHealthcareVisit",
}
SERIOUS_OUTCOMES = (
    "HasHospitalization",
    "HasDeath",
    "HasLifeThreatening",
    "HasDisability",
)


def adverse_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consumer reports by outcome, per product type and overall."""
    reports_df = open_warehouse(spark, data_dir).table(
        "fact_adverse_events", "ProductType", *OUTCOME_COUNTS.values()
    )
    outcome_exprs = {name: f"count_if({flag})" for name, flag in OUTCOME_COUNTS.items()}
    grouped = with_total_group(reports_df, "ProductType", "ProductType", "All").groupBy(
        "ProductType", "IsTotal"
    )
    return grouped.agg(*named(Reports=sum_or_zero("Rows"), **outcome_exprs))


def adverse_breakdown(
    spark: SparkSession, data_dir: str, max_industries: int = 10, first_year: int = 2015
) -> DataFrame:
    """Count consumer reports for the top industries and by product type, year and gender."""
    columns = ("IndustryCategory", "ProductType", "Year", "ConsumerGender")
    unpivot_expr = f"""stack(4,
        'industry', IndustryCategory,
        'product_type', ProductType,
        'year', CASE WHEN Year >= {first_year} THEN CAST(Year AS STRING) END,
        'gender', ConsumerGender) AS (Breakdown, Value)"""
    unpivoted_df = (
        open_warehouse(spark, data_dir)
        .table("fact_adverse_events", *columns)
        .selectExpr(unpivot_expr)
    )
    counts_df = checkpoint(
        unpivoted_df.filter("Value IS NOT NULL")
        .groupBy("Breakdown", "Value")
        .agg(*named(Reports="count(*)"))
    )
    top_industries_df = top_n(
        counts_df.filter("Breakdown = 'industry'"),
        max_industries,
        by="Reports",
        ties="Value",
    )
    return top_industries_df.union(counts_df.filter("Breakdown <> 'industry'"))


def product_type_recalls_vs_adverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare US enforcement recalls with consumer reports by year and product type."""
    warehouse = open_warehouse(spark, data_dir)
    recalls_df = warehouse.recall_counts("Source", "Year", "ProductType")
    reports_df = warehouse.table(
        "fact_adverse_events", "DateKey", "Year", "ProductType", *SERIOUS_OUTCOMES
    )
    dated_reports_df = with_pushdown_barrier(reports_df, "DateKey").filter(
        "DateKey IS NOT NULL"
    )
    combined_df = union_all(
        [
            recalls_df.filter(
                "Source = 'FDA' AND Year IS NOT NULL AND ProductType IS NOT NULL"
            ),
            select_exprs(
                dated_reports_df,
                "Year",
                "ProductType",
                Serious=" OR ".join(SERIOUS_OUTCOMES),
            ),
        ]
    )
    measures = named(
        RecallCount=RECALLS,
        Reports="count(Serious)",
        SeriousReports="count_if(Serious)",
        ReportsPerRecall=safe_divide("count(Serious)", RECALLS),
    )
    return combined_df.groupBy("Year", "ProductType").agg(*measures)
