"""Recall trends over time. Window functions run on per-period counts, so the calendar bounds their partition size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from platewatch.functions.columns import (
    with_exprs,
    named,
    create_parameter_df,
    select_exprs,
    map_codes,
)
from platewatch.functions.dates import date_key
from platewatch.functions.numbers import safe_divide
from platewatch.operators.totals import fill_missing_periods
from platewatch.reports.measures import RECALLS, count_recalls_where
from platewatch.staging.recalls import IS_US_SOURCE, SOURCES
from platewatch.storage.scratch import checkpoint
from platewatch.warehouse.calendar import YEARS, date_attributes, filter_to_calendar
from platewatch.warehouse.model import open_warehouse

ALL_SOURCES = "All"
GROWTH = safe_divide("Recalls - PreviousYear", "PreviousYear")

# Dashboard trend labels, keyed by the sign of the growth rate.
INDICATORS = {1: "▲ Increasing", -1: "▼ Decreasing", 0: "◆ Stable"}


def _per_source_and_overall(
    counts: DataFrame, period_col: str, periods_expr: str
) -> DataFrame:
    series_keys = create_parameter_df(
        counts.sparkSession,
        ["Source"],
        [[source] for source in (*SOURCES, ALL_SOURCES)],
    )
    with_overall = with_exprs(counts, Source=f"explode(array(Source, '{ALL_SOURCES}'))")
    return fill_missing_periods(
        with_overall, "Recalls", series_keys, period_col, periods_expr
    )


def yearly_source_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recall counts per year, pivoted by source."""
    counts = (
        open_warehouse(spark, data_dir)
        .recall_counts("Year", "Source")
        .filter("Year IS NOT NULL")
    )
    return counts.groupBy("Year").agg(
        *named(
            **{
                source: count_recalls_where(f"Source = '{source}'")
                for source in SOURCES
            }
        )
    )


def monthly_trend_24(spark: SparkSession, data_dir: str, limit: int = 24) -> DataFrame:
    """Return recall counts for the latest months with at least one recall."""
    group_cols = ("Year", "Month", "MonthName")
    counts = (
        open_warehouse(spark, data_dir)
        .recall_counts(*group_cols)
        .filter("Year IS NOT NULL")
    )
    return (
        counts.groupBy(*group_cols)
        .agg(*named(RecallCount=RECALLS))
        .orderBy(desc("Year"), desc("Month"))
        .limit(limit)
    )


def recalls_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth and a trend indicator for every year, per source and overall."""
    counts = (
        open_warehouse(spark, data_dir)
        .recall_counts("Source", "Year")
        .filter("Year IS NOT NULL")
    )
    yearly_counts = _per_source_and_overall(
        counts, "Year", f"sequence({YEARS[0]}, {YEARS[-1]})"
    )
    with_prior_year = with_exprs(
        yearly_counts,
        PreviousYear="lag(Recalls, 1, 0) OVER (PARTITION BY Source ORDER BY Year)",
    )
    return with_exprs(
        with_prior_year,
        Growth=GROWTH,
        Indicator=map_codes(f"signum({GROWTH})", INDICATORS),
    )


def recalls_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly recall counts per reason group, with year-over-year growth and a rolling 12-month total."""
    counts = (
        open_warehouse(spark, data_dir)
        .recall_counts("RecallGroup", "Year", "Month")
        .filter("Year IS NOT NULL")
    )
    monthly = checkpoint(
        counts.groupBy("RecallGroup", *named(Start="make_date(Year, Month, 1)")).agg(
            *named(Recalls=RECALLS)
        )
    )
    month_starts = (
        f"sequence(DATE '{YEARS[0]}-01-01', DATE '{YEARS[-1]}-12-01', INTERVAL 1 MONTH)"
    )
    gap_filled = fill_missing_periods(
        monthly,
        "Recalls",
        monthly.select("RecallGroup").distinct(),
        "Start",
        month_starts,
    )
    window_spec = "PARTITION BY RecallGroup ORDER BY Start"
    with_prior_year = with_exprs(
        gap_filled,
        Year="year(Start)",
        Month="month(Start)",
        PreviousYear=f"lag(Recalls, 12, 0) OVER ({window_spec})",
        Rolling=f"sum(Recalls) OVER ({window_spec} ROWS 11 PRECEDING)",
    )
    return select_exprs(
        with_prior_year,
        "RecallGroup",
        "Year",
        "Month",
        "Recalls",
        "PreviousYear",
        Growth=GROWTH,
        Rolling12M="Rolling",
    )


def recalls_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date and year-to-date recall counts for every calendar day, per source and overall."""
    counts = (
        open_warehouse(spark, data_dir)
        .recall_counts("Source", "RecallDate", "Year")
        .filter("Year IS NOT NULL")
    )
    daily_counts = _per_source_and_overall(
        counts,
        "RecallDate",
        f"sequence(DATE '{YEARS[0]}-01-01', DATE '{YEARS[-1]}-12-31')",
    )
    return select_exprs(
        with_exprs(daily_counts, Year="year(RecallDate)", Month="month(RecallDate)"),
        "Source",
        DateKey=date_key("RecallDate"),
        Recalls="Recalls",
        RecallsYTD="sum(Recalls) OVER (PARTITION BY Source, Year ORDER BY RecallDate)",
        RecallsMTD="sum(Recalls) OVER (PARTITION BY Source, Year, Month ORDER BY RecallDate)",
    ).select("Source", "DateKey", "Recalls", "RecallsMTD", "RecallsYTD")


def fiscal_quarter_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return US recall and event counts per source and fiscal quarter, with fiscal year-to-date recalls."""
    recalls = open_warehouse(spark, data_dir).table(
        "fact_recalls", "Source", "RecallDate", "EventID"
    )
    us_recalls = filter_to_calendar(recalls.filter(IS_US_SOURCE), "RecallDate")
    per_quarter = with_exprs(us_recalls, **date_attributes("RecallDate")).groupBy(
        "Source", "FiscalYear", "FiscalQuarter"
    )
    counts = per_quarter.agg(
        *named(RecallCount="count(*)", Events="count(DISTINCT EventID)")
    )
    return with_exprs(
        counts,
        FiscalYTD="sum(RecallCount) OVER (PARTITION BY Source, FiscalYear ORDER BY FiscalQuarter)",
    )
