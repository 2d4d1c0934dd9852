"""Recall reports by firm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import named, select_exprs
from platewatch.functions.dates import date_key
from platewatch.operators.picking import rank_top_n
from platewatch.reports.measures import CLASS_I, RECALLS
from platewatch.sources.feeds import Feeds
from platewatch.staging.us import stage_fda
from platewatch.warehouse.calendar import filter_to_calendar
from platewatch.warehouse.model import open_warehouse

_CLASS_I_COUNT = "count_if(Classification = 'Class I')"


def firm_recalls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return FDA recalls that name a firm. Reads the raw feed, as the star schema defaults the rest to company key 1."""
    return stage_fda(Feeds(spark, input_dir).read("fda_enforcement")).filter(
        "Firm IS NOT NULL"
    )


def company_top15(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top companies by recall count in the star schema, with their Class I counts."""
    counts = open_warehouse(spark, data_dir).recall_counts(
        "CompanyName", "CompanyState", "USAClassLevel"
    )
    per_company = counts.filter("CompanyName IS NOT NULL").groupBy(
        "CompanyName", *named(State="CompanyState")
    )
    company_counts = per_company.agg(*named(RecallCount=RECALLS, ClassI_Count=CLASS_I))
    return rank_top_n(company_counts, limit, by="RecallCount", ties="CompanyName")


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return firms with more than one recall, with their event count and date range. Reads the raw feed."""
    measures = named(
        RecallCount="count(*)",
        DistinctRecalls="count(DISTINCT RecallID)",
        Events="count(DISTINCT EventID)",
        ClassI_Count=_CLASS_I_COUNT,
        FirstDate="min(RecallDate)",
        LastDate="max(RecallDate)",
    )
    return (
        firm_recalls(spark, data_dir)
        .groupBy("Firm")
        .agg(*measures)
        .filter("RecallCount > 1")
    )


def company_rolling_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 12-month recall counts per firm and recall date. Reads the raw feed."""
    per_day = filter_to_calendar(firm_recalls(spark, data_dir), "RecallDate").groupBy(
        "Firm", "RecallDate"
    )
    daily_counts = per_day.agg(*named(Recalls="count(*)", ClassI=_CLASS_I_COUNT))
    # The yyyymmdd key of the same day a year earlier is always exactly 10000 less, even across leap years.
    rolling_window = (
        f"PARTITION BY Firm ORDER BY {date_key('RecallDate')} RANGE 9999 PRECEDING"
    )
    return select_exprs(
        daily_counts,
        "Firm",
        "RecallDate",
        "Recalls",
        Rolling12M=f"sum(Recalls) OVER ({rolling_window})",
        Rolling12MClassI=f"sum(ClassI) OVER ({rolling_window})",
    )
