"""Recall measures for the dashboard.

Each measure is a SQL aggregate over ``Warehouse.recall_counts``, so it works with any grouping or filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import named, create_parameter_df, union_all
from platewatch.functions.numbers import safe_divide, sum_or_zero
from platewatch.operators.picking import weighted_mode
from platewatch.operators.totals import with_total_group
from platewatch.staging.recalls import IS_US_SOURCE
from platewatch.warehouse.model import open_warehouse


def count_recalls_where(condition: str) -> str:
    """Return a SQL aggregate that counts the recalls matching ``condition``."""
    return sum_or_zero("Recalls", condition)


RECALLS = sum_or_zero("Recalls")
CLASS_I = count_recalls_where("USAClassLevel = 'Class I'")
HIGH_SEVERITY = count_recalls_where("SeverityLevel = 'High'")

RECALL_MEASURES = {
    "TotalRecalls": RECALLS,
    "USARecalls": count_recalls_where(IS_US_SOURCE),
    "FDARecalls": count_recalls_where("Source = 'FDA'"),
    "FSISRecalls": count_recalls_where("Source = 'FSIS'"),
    "EURecalls": count_recalls_where("Source = 'RASFF'"),
    "ClassIRecalls": CLASS_I,
    "ClassIIRecalls": count_recalls_where("USAClassLevel = 'Class II'"),
    "ClassIIIRecalls": count_recalls_where("USAClassLevel = 'Class III'"),
    "HighSeverityRecalls": HIGH_SEVERITY,
    "ClassIShare": safe_divide(CLASS_I, RECALLS),
}

SLICERS = ("Year", "Source", "USAClassLevel")


def recall_measures_by_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count and severity measures for every combination of the year, source and class slicers."""
    counts = open_warehouse(spark, data_dir).recall_counts(*SLICERS, "SeverityLevel")
    # A cube over empty input has no grand total row, so add a zero-count row.
    padded_counts = union_all([counts, create_parameter_df(spark, ["Recalls"], [[0]])])
    active_slicers = ", ".join(
        f"if(grouping({slicer}) = 0, '{slicer}', NULL)" for slicer in SLICERS
    )
    label_expr = f"coalesce(nullif(concat_ws('+', {active_slicers}), ''), 'none')"
    cube = padded_counts.cube(*SLICERS).agg(
        *named(Slicers=label_expr, **RECALL_MEASURES)
    )
    return cube.filter("TotalRecalls > 0 OR Slicers = 'none'").select(
        "Slicers", *SLICERS, *RECALL_MEASURES
    )


def recall_reach_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states, product categories and companies with recalls, per year and overall."""
    attributes = ("State", "ProductCategory", "CompanyName")
    stack_args = ", ".join(
        f"CASE WHEN {name} IS NOT NULL THEN '{name}' END, {name}" for name in attributes
    )
    counts = open_warehouse(spark, data_dir).recall_counts("Year", *attributes)
    unpivoted = counts.selectExpr(
        "Year",
        "Recalls",
        f"stack({len(attributes)}, {stack_args}) AS (Attribute, Value)",
    )
    per_value = with_total_group(unpivoted, "Year", "Period").groupBy(
        "Period", "Attribute", "Value"
    )
    measures = named(
        StatesWithRecalls="count_if(Attribute = 'State')",
        TopStateRecalls="max(Recalls) FILTER (WHERE Attribute = 'State')",
        CategoriesAffected="count_if(Attribute = 'ProductCategory')",
        TopCategory=f"{weighted_mode('Value', 'Recalls')} FILTER (WHERE Attribute = 'ProductCategory')",
        CompaniesWithRecalls="count_if(Attribute = 'CompanyName')",
        RepeatOffenders="count_if(Attribute = 'CompanyName' AND Recalls > 1)",
    )
    return per_value.agg(*named(Recalls=RECALLS)).groupBy("Period").agg(*measures)


def recalls_avg_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average monthly recalls per source and product type, excluding years with no recalls."""
    counts = open_warehouse(spark, data_dir).recall_counts(
        "Source", "ProductType", "Year"
    )
    per_type = counts.filter("Year IS NOT NULL").groupBy("Source", "ProductType")
    n_years = "size(collect_set(Year))"
    return per_type.agg(
        *named(
            Recalls=RECALLS,
            ActiveYears=f"bigint({n_years})",
            AvgMonthlyRecalls=safe_divide(RECALLS, f"12 * {n_years}"),
        )
    )
