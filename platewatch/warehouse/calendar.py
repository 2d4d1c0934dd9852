"""The date dimension and helpers for the warehouse's reporting calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_pushdown_barrier, select_exprs
from platewatch.functions.dates import date_key

YEARS = range(2012, 2027)


def in_calendar(date_expr: str) -> str:
    """Return a SQL predicate that checks whether a date is within the calendar range."""
    return f"year({date_expr}) BETWEEN {YEARS[0]} AND {YEARS[-1]}"


def filter_to_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Keep the rows whose ``date_col`` is within the calendar range."""
    return with_pushdown_barrier(df, date_col).filter(in_calendar(date_col))


def calendar_day(date_expr: str) -> str:
    """Return SQL that replaces dates outside the calendar range with null."""
    return f"CASE WHEN {in_calendar(date_expr)} THEN {date_expr} END"


def date_attributes(date_expr: str) -> dict[str, str]:
    """Return the ``dim_date`` column expressions. The US fiscal year begins in October; weeks are ISO weeks."""
    return {
        "DateKey": date_key(date_expr),
        "Date": f"CAST({date_expr} AS STRING)",
        "Year": f"year({date_expr})",
        "FiscalYear": f"year(add_months({date_expr}, 3))",
        "Quarter": f"quarter({date_expr})",
        "FiscalQuarter": f"quarter(add_months({date_expr}, 3))",
        "Month": f"month({date_expr})",
        "MonthName": f"date_format({date_expr}, 'MMMM')",
        "Day": f"day({date_expr})",
        "DayOfWeek": f"weekday({date_expr}) + 1",
        "DayName": f"date_format({date_expr}, 'EEEE')",
        "WeekOfYear": f"weekofyear({date_expr})",
    }


def build_calendar(spark: SparkSession, years: range = YEARS) -> DataFrame:
    """Build ``dim_date`` with one row per day."""
    days = spark.sql(
        f"SELECT explode(sequence(DATE '{years[0]}-01-01', DATE '{years[-1]}-12-31')) AS each_day"
    )
    return select_exprs(days, **date_attributes("each_day"))
