"""Staging for EU RASFF notifications, whose historical and current exports overlap around 2021."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, is_in, select_exprs
from platewatch.functions.dates import parse_timestamp_date, parse_iso_date
from platewatch.functions.text import null_if_missing, strip_whitespace
from platewatch.sources.feeds import Feeds
from platewatch.staging.countries import with_single_country
from platewatch.staging.widths import DECLARED_WIDTHS, TextWidths

# First year loaded from each export. The current export supersedes the historical one from its first year.
HIST_FIRST_YEAR = 2012
CURRENT_FIRST_YEAR = 2021

HIST_DAY = parse_iso_date("date_text")
CURRENT_DAY = parse_timestamp_date("date_text")
HIST_IN_PERIOD = is_in(f"year({HIST_DAY})", range(HIST_FIRST_YEAR, CURRENT_FIRST_YEAR))
CURRENT_IN_PERIOD = f"year({CURRENT_DAY}) >= {CURRENT_FIRST_YEAR}"

# Matches the first hazard in a string like "Salmonella - {pathogenic micro-organisms}, ...".
_FIRST_HAZARD = r"(?U)^([^\n]+?)\s*-\s*\{([^\n]+?)\}"


def is_food(product_type: str) -> str:
    """Return a predicate that matches food notifications, excluding animal feed and food contact materials."""
    return f"lower({product_type}) = 'food'"


def standardize_hist(hist_df: DataFrame) -> DataFrame:
    """Filter the historical export to its date range and map it to the common EU schema."""
    substance = null_if_missing("substance_finding")
    hazard_category = null_if_missing("hazard_category")
    return select_exprs(
        hist_df.filter(HIST_IN_PERIOD),
        RowId="row_id",
        Reference=null_if_missing("reference"),
        NotifiedDate=HIST_DAY,
        NotifyingCountry=null_if_missing("notifying"),
        Origin=null_if_missing("origin"),
        ProductType=null_if_missing("product_type"),
        Classification=null_if_missing("type2"),
        RiskDecision="CAST(NULL AS STRING)",
        Subject=null_if_missing("subject"),
        Product=null_if_missing("product"),
        Category=null_if_missing("product_category"),
        ActionTaken=null_if_missing("action_taken"),
        Distribution=null_if_missing("distribution_status"),
        Substance=substance,
        HazardCategory=hazard_category,
        Hazards=f"concat({substance}, ' - {{', coalesce({hazard_category}, ''), '}}')",
    )


def standardize_current(current_df: DataFrame) -> DataFrame:
    """Filter the current export to its date range and map it to the common EU schema."""
    parsed_df = with_exprs(
        current_df.filter(CURRENT_IN_PERIOD),
        before_braces=f"regexp_extract(hazards, r'{_FIRST_HAZARD}', 1)",
        in_braces=f"regexp_extract(hazards, r'{_FIRST_HAZARD}', 2)",
    )
    return select_exprs(
        parsed_df,
        RowId="row_id",
        Reference=null_if_missing("reference"),
        NotifiedDate=CURRENT_DAY,
        NotifyingCountry=null_if_missing("notifying_country"),
        Origin=null_if_missing("origin"),
        ProductType=null_if_missing("product_type"),
        Classification=null_if_missing("classification"),
        RiskDecision=null_if_missing("risk_decision"),
        Subject=null_if_missing("subject"),
        Product="CAST(NULL AS STRING)",
        Category=null_if_missing("category"),
        ActionTaken="CAST(NULL AS STRING)",
        Distribution=null_if_missing("distribution"),
        Substance=f"if(before_braces <> '', {strip_whitespace('before_braces')}, {null_if_missing('hazards')})",
        HazardCategory=f"CASE WHEN in_braces <> '' THEN {strip_whitespace('in_braces')} END",
        Hazards=null_if_missing("hazards"),
    )


def stage_rasff(
    hist_df: DataFrame, current_df: DataFrame, widths: TextWidths = DECLARED_WIDTHS
) -> DataFrame:
    """Union the food notifications from both exports, leaving country names unnormalized."""
    standardized_hist_df = with_exprs(standardize_hist(hist_df), Feed="'rasff_hist'")
    standardized_current_df = with_exprs(
        standardize_current(current_df), Feed="'rasff_current'"
    )
    reason_expr = """CASE
        WHEN Substance <> '' THEN concat(Substance, ' (', coalesce(HazardCategory, ''), ')')
        WHEN HazardCategory <> '' THEN HazardCategory END"""
    return select_exprs(
        standardized_hist_df.unionByName(standardized_current_df).filter(
            is_food("ProductType")
        ),
        "Feed",
        "RowId",
        RecallID="Reference",
        RecallDate="NotifiedDate",
        CountryText="NotifyingCountry",
        OriginText="Origin",
        Classification="Classification",
        RiskDecision="RiskDecision",
        ProductText=widths.short("Subject"),
        Product="Product",
        Category="Category",
        ReasonForRecall=widths.long(reason_expr),
        DistributionScope=widths.short("Distribution"),
        ActionTaken=widths.short("ActionTaken"),
    )


def rasff_hist_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical export (2012 to 2020) in the common EU schema."""
    return standardize_hist(Feeds(spark, data_dir).read("rasff_hist"))


def rasff_current_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current export (2021 onward) in the common EU schema, with its hazard text parsed."""
    return standardize_current(Feeds(spark, data_dir).read("rasff_current"))


def recalls_rasff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return EU food notifications staged for the warehouse, with normalized country names."""
    feeds = Feeds(spark, data_dir)
    recalls_df = stage_rasff(feeds.read("rasff_hist"), feeds.read("rasff_current"))
    for input_col, output_col in {
        "CountryText": "Country",
        "OriginText": "OriginCountry",
    }.items():
        recalls_df = with_single_country(
            recalls_df.withColumnRenamed(input_col, output_col),
            feeds.code_maps,
            output_col,
            output_col,
        )
    return recalls_df
