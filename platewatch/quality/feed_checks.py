"""Data quality checks for the raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from platewatch.functions.columns import with_exprs, named, select_exprs, union_all
from platewatch.functions.dates import parse_mixed_format_date
from platewatch.functions.numbers import is_whole_number
from platewatch.functions.text import is_present
from platewatch.sources.feeds import Feeds
from platewatch.staging import adverse, eu, outbreaks, us
from platewatch.staging.widths import LONG_TEXT_WIDTH, SHORT_TEXT_WIDTH


class ColumnConstraint(NamedTuple):
    """A warehouse type or length constraint on a raw string column."""

    kind: str
    fits: Callable[[str], str]


def _max_length_constraint(max_length: int) -> ColumnConstraint:
    return ColumnConstraint(
        "length", lambda column: f"length({column}) <= {max_length}"
    )


_DATE_CONSTRAINT = ColumnConstraint(
    "date", lambda column: f"{parse_mixed_format_date(column)} IS NOT NULL"
)
_INT_CONSTRAINT = ColumnConstraint("int", is_whole_number)

FEED_CONSTRAINTS = {
    "fda_enforcement": {
        "recall_initiation_date": _DATE_CONSTRAINT,
        "report_date": _DATE_CONSTRAINT,
        "recall_number": _max_length_constraint(50),
        "recalling_firm": _max_length_constraint(SHORT_TEXT_WIDTH),
        "product_description": _max_length_constraint(LONG_TEXT_WIDTH),
        "reason_for_recall": _max_length_constraint(LONG_TEXT_WIDTH),
        "distribution_pattern": _max_length_constraint(SHORT_TEXT_WIDTH),
    },
    "fsis_recalls": {"open_date": _DATE_CONSTRAINT},
    "rasff_current": {"distribution": _max_length_constraint(SHORT_TEXT_WIDTH)},
    "cdc_outbreaks": {
        **dict.fromkeys(
            ("onset_year", "onset_month", "illnesses", "hospitalizations", "deaths"),
            _INT_CONSTRAINT,
        ),
        "etiology": _max_length_constraint(SHORT_TEXT_WIDTH),
        "food_vehicle": _max_length_constraint(SHORT_TEXT_WIDTH),
    },
}


def count_violations(
    df: DataFrame, constraints: Mapping[str, ColumnConstraint]
) -> DataFrame:
    """Count non-null values and violations for each constrained column in a single pass."""
    structs_sql = ", ".join(
        f"""struct(
            '{column}' AS ColumnName, '{constraint.kind}' AS CheckType, count({column}) AS Checked,
            count_if({column} IS NOT NULL AND NOT ({constraint.fits(column)})) AS Violations)"""
        for column, constraint in constraints.items()
    )
    return df.agg(*named(Findings=f"array({structs_sql})")).selectExpr(
        "inline(Findings)"
    )


def dq_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that violate the warehouse's type or length constraints."""
    feeds = Feeds(spark, data_dir)
    return union_all(
        count_violations(feeds.read(feed), constraints).selectExpr(
            f"'{feed}' AS TableName", "*"
        )
        for feed, constraints in FEED_CONSTRAINTS.items()
    )


def _first_failed_filter(filters: Mapping[str, str | Column]) -> Column:
    outcome = lit("kept")
    for name, predicate in reversed(filters.items()):
        outcome = when(
            expr(predicate) if isinstance(predicate, str) else predicate, outcome
        ).otherwise(name)
    return outcome


def dq_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's raw rows by outcome: kept, or the first filter failed. Reuses the staging filters."""
    feeds = Feeds(spark, data_dir)
    (in_latest_snapshot,) = outbreaks.latest_snapshot_filters(
        feeds.read("cdc_outbreaks"), 1
    )

    def build_eu_filters(date_expr: str, in_period: str) -> dict[str, str]:
        return {
            "bad_date": f"{date_expr} IS NOT NULL",
            "outside_period": in_period,
            "not_food": eu.is_food("product_type"),
        }

    filters_by_feed = {
        "fda_enforcement": {"not_food": us.FDA_IS_FOOD},
        "fsis_recalls": {
            "not_english": us.FSIS_IS_ENGLISH,
            "health_alert": us.FSIS_IS_RECALL,
        },
        "rasff_hist": build_eu_filters(eu.HIST_DAY, eu.HIST_IN_PERIOD),
        "rasff_current": build_eu_filters(eu.CURRENT_DAY, eu.CURRENT_IN_PERIOD),
        "uk_alerts": {},
        "cdc_outbreaks": {
            "other_file": in_latest_snapshot,
            "not_food": outbreaks.IS_FOOD_BORNE,
        },
        "adverse_reports": {
            "no_product": adverse.HAS_PRODUCT,
            "cosmetic": adverse.IS_NOT_COSMETIC,
        },
    }
    outcomes_df = union_all(
        feeds.read(feed).select(
            *named(Feed=f"'{feed}'"), _first_failed_filter(filters).alias("Outcome")
        )
        for feed, filters in filters_by_feed.items()
    )
    return outcomes_df.groupBy("Feed", "Outcome").agg(*named(RowCount="count(*)"))


def rasff_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the cutover between the two EU exports duplicates or drops notifications present in both."""
    feeds = Feeds(spark, data_dir)
    combined_df = union_all(
        [
            select_exprs(
                feeds.read("rasff_hist"),
                Reference="reference",
                InHist=f"({eu.HIST_IN_PERIOD}) <=> true",
            ),
            select_exprs(
                feeds.read("rasff_current"),
                Reference="reference",
                InCurrent=f"({eu.CURRENT_IN_PERIOD}) <=> true",
            ),
        ]
    )
    agg_exprs = named(
        HistRows="count(InHist)",
        CurrentRows="count(InCurrent)",
        HistKept="count_if(InHist)",
        CurrentKept="count_if(InCurrent)",
    )
    notifications_df = (
        combined_df.filter(is_present("Reference")).groupBy("Reference").agg(*agg_exprs)
    )
    status_expr = """CASE
        WHEN HistKept > 0 AND CurrentKept > 0 THEN 'doubled'
        WHEN HistKept = 0 AND CurrentKept = 0 THEN 'lost'
        ELSE 'once' END"""
    return with_exprs(
        notifications_df.filter("HistRows > 0 AND CurrentRows > 0"), Status=status_expr
    )
