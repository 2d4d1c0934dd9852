"""Staging for consumer adverse event reports (CAERS)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.columns import with_exprs, select_exprs
from platewatch.functions.dates import parse_compact_date
from platewatch.functions.numbers import is_positive_decimal, parse_int
from platewatch.operators.code_maps import CodeMaps

HAS_PRODUCT = "size(products) > 0"
IS_NOT_COSMETIC = (
    "NOT contains(coalesce(get(products, 0).industry_name, ''), 'Cosmetic')"
)

# Maps each flag column to the exact source outcome value that sets it.
OUTCOME_FLAGS = {
    "HasHospitalization": "Hospitalization",
    "HasEmergencyRoom": "Visited Emergency Room",
    "HasDeath": "Death",
    "HasLifeThreatening": "Life Threatening",
    "HasDisability": "Disability",
    "HasAllergicReaction": "Allergic Reaction",
    "HasHealthcareVisit": "Visited a Health Care Provider",
}


def age_in_years(age: str, unit: str) -> str:
    """Convert a positive age below 10^9 to whole years. Units other than months and days are treated as years."""
    is_valid = rf"{age} RLIKE r'^0*\d{{1,9}}(\.\d+)?\z' AND {is_positive_decimal(age)}"
    units_per_year = f"CASE WHEN {unit} ILIKE '%month%' THEN 12 WHEN {unit} ILIKE '%day%' THEN 365 ELSE 1 END"
    whole_units = f"try_cast(substring_index({age}, '.', 1) AS INT)"
    return (
        f"CASE WHEN {is_valid} THEN CAST({whole_units} DIV {units_per_year} AS INT) END"
    )


def stage_adverse_reports(reports_df: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Flatten food-related reports to one row each, attributing each report to its first listed product."""
    flattened_df = select_exprs(
        reports_df.filter(f"{HAS_PRODUCT} AND {IS_NOT_COSMETIC}"),
        ReportNumber="report_number",
        ReportDate=parse_compact_date("date_created"),
        Year=f"CASE WHEN length(date_created) >= 8 THEN {parse_int('substring(date_created, 1, 4)', 4, 4)} END",
        Month=parse_int("substring(date_created, 5, 2)", 2, 2),
        IndustryCode="get(products, 0).industry_code",
        IndustryCategory="get(products, 0).industry_name",
        ProductName="get(products, 0).name_brand",
        ConsumerAge=age_in_years("consumer.age", "consumer.age_unit"),
        ConsumerGender="consumer.gender",
        **{
            flag: f"array_contains(outcomes, '{outcome}') <=> true"
            for flag, outcome in OUTCOME_FLAGS.items()
        },
        ReactionCount="coalesce(array_size(reactions), 0)",
        OutcomeCount="coalesce(array_size(outcomes), 0)",
    )
    mapped_df = code_maps.translate(
        flattened_df, "industry", "IndustryCategory", "ProductType"
    )
    return with_exprs(mapped_df, ProductType="coalesce(ProductType, 'Other')")
