"""Staging for the US recall feeds: FDA enforcement reports and FSIS meat and poultry notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import select_exprs, union_all
from platewatch.functions.dates import date_key, parse_mixed_format_date
from platewatch.functions.text import null_if_missing
from platewatch.sources.feeds import Feeds
from platewatch.staging.countries import with_single_country
from platewatch.staging.widths import DECLARED_WIDTHS, TextWidths

FDA_IS_FOOD = "product_type = 'Food'"
FSIS_IS_ENGLISH = "langcode = 'English'"
FSIS_IS_RECALL = "NOT recall_type <=> 'Public Health Alert'"

FDA_RECALL_DATE = f"coalesce({parse_mixed_format_date('recall_initiation_date')}, {parse_mixed_format_date('report_date')})"


def stage_fda(
    enforcement_df: DataFrame, widths: TextWidths = DECLARED_WIDTHS
) -> DataFrame:
    """Stage food recalls from the FDA enforcement feed, using the firm's country as the product origin."""
    return select_exprs(
        enforcement_df.filter(FDA_IS_FOOD),
        RowId="row_id",
        RecallID=null_if_missing("recall_number"),
        EventID=null_if_missing("event_id"),
        RecallDate=FDA_RECALL_DATE,
        State=null_if_missing("state"),
        OriginText="country",
        Classification=null_if_missing("classification"),
        ProductText=widths.short(null_if_missing("product_description")),
        Firm=widths.short(null_if_missing("recalling_firm")),
        ReasonForRecall=widths.long(null_if_missing("reason_for_recall")),
        DistributionScope=widths.short(null_if_missing("distribution_pattern")),
        Description="product_description",
        FirmCity=null_if_missing("city"),
        FirmCountry=null_if_missing("country"),
        LandedAt="landed_at",
    )


def stage_fsis(
    notices_df: DataFrame, widths: TextWidths = DECLARED_WIDTHS
) -> DataFrame:
    """The meat recalls, without translations and public health alerts."""
    return select_exprs(
        notices_df.filter(f"{FSIS_IS_ENGLISH} AND {FSIS_IS_RECALL}"),
        RowId="row_id",
        RecallID=null_if_missing("recall_number"),
        RecallDate=parse_mixed_format_date("open_date"),
        Classification=null_if_missing("recall_class"),
        ProductText=widths.short(null_if_missing("product")),
        Species=null_if_missing("species"),
        ReasonForRecall=widths.long(null_if_missing("problem_type")),
    )


def recalls_fda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FDA food recalls staged for the warehouse, with normalized origin countries."""
    feeds = Feeds(spark, data_dir)
    recalls_df = stage_fda(feeds.read("fda_enforcement")).drop(
        "Description", "FirmCity", "FirmCountry", "LandedAt"
    )
    normalized_df = with_single_country(
        recalls_df, feeds.code_maps, "OriginText", "OriginText"
    )
    return normalized_df.withColumnRenamed("OriginText", "OriginCountry")


def recalls_fsis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FSIS recalls staged for the warehouse."""
    return stage_fsis(Feeds(spark, data_dir).read("fsis_recalls"))


def recall_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recall date of every row in both US feeds and flag rows that fall back to the report date."""
    feeds = Feeds(spark, data_dir)
    fda_df = select_exprs(
        feeds.read("fda_enforcement"),
        Feed="'fda_enforcement'",
        RowId="row_id",
        Started=parse_mixed_format_date("recall_initiation_date"),
        Reported="report_date",
    )
    fsis_df = select_exprs(
        feeds.read("fsis_recalls"),
        Feed="'fsis_recalls'",
        RowId="row_id",
        Started=parse_mixed_format_date("open_date"),
    )
    dates_df = select_exprs(
        union_all([fda_df, fsis_df]),
        "*",
        RecallDate=f"coalesce(Started, {parse_mixed_format_date('Reported')})",
    )
    return select_exprs(
        dates_df,
        "Feed",
        "RowId",
        "RecallDate",
        UsedFallback="Started IS NULL AND RecallDate IS NOT NULL",
        DateKey=date_key("RecallDate"),
        Year="year(RecallDate)",
    )
