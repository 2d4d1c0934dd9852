"""Staging for the UK Food Standards Agency's nested alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import select_exprs
from platewatch.functions.dates import parse_iso_date
from platewatch.functions.json_text import string_or_first_element
from platewatch.functions.text import is_present, join_non_null, null_if_missing
from platewatch.sources.feeds import Feeds
from platewatch.staging.widths import DECLARED_WIDTHS, TextWidths

# Codes matched against alert type URIs, in order of precedence.
ALERT_TYPES = {
    "/AA": "Allergy Alert",
    "/PRIN": "Product Recall",
    "/FAFA": "Food Alert For Action",
}


def _filter_present(array_expr: str) -> str:
    return f"filter({array_expr}, entry -> {is_present('entry')})"


def _last_element(array_expr: str) -> str:
    return f"try_element_at({array_expr}, -1)"


def _unwrap_labels(labels_expr: str) -> str:
    return _filter_present(
        f"transform({labels_expr}, label -> {string_or_first_element('label')})"
    )


def flatten_alerts(alerts_df: DataFrame) -> DataFrame:
    """Flatten nested fields into one row per alert."""
    when_clauses = " ".join(
        f"WHEN contains(address, '{code}') THEN '{name}'"
        for code, name in ALERT_TYPES.items()
    )
    known_types = (
        f"array_compact(transform(alert_types, address -> CASE {when_clauses} END))"
    )
    allergens = (
        "flatten(array_compact(transform(problem, issue -> issue.allergen.label)))"
    )
    return select_exprs(
        alerts_df,
        RowId="row_id",
        Reference=null_if_missing("notation"),
        AlertDate=parse_iso_date("created"),
        Title=null_if_missing("title"),
        ProductName=f"coalesce({null_if_missing('get(product_details, 0).product_name')}, {null_if_missing('short_title')})",
        AlertType=f"coalesce({_last_element(known_types)}, 'Alert')",
        RiskStatement=_last_element(_filter_present("problem.risk_statement")),
        Allergens=join_non_null(_filter_present(allergens)),
        Countries=f"coalesce({join_non_null(_unwrap_labels('country.label'))}, 'United Kingdom')",
        Url=null_if_missing("alert_url"),
        Status=_last_element(_unwrap_labels("array(status.label)")),
    )


def stage_uk(alerts_df: DataFrame, widths: TextWidths = DECLARED_WIDTHS) -> DataFrame:
    """Map alerts to the recall schema. The reason falls back to the allergens if there is no risk statement."""
    reason_expr = "coalesce(RiskStatement, 'Allergens: ' || Allergens)"
    return select_exprs(
        flatten_alerts(alerts_df),
        "RowId",
        RecallID="Reference",
        RecallDate="AlertDate",
        Classification="AlertType",
        ProductText=widths.short("ProductName"),
        ReasonForRecall=widths.long(reason_expr),
        DistributionScope=widths.short("Countries"),
    )


def uk_alerts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read UK alerts and flatten them to one row each."""
    return flatten_alerts(Feeds(spark, data_dir).read("uk_alerts"))


def recalls_uk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UK alerts staged for the warehouse."""
    return stage_uk(Feeds(spark, data_dir).read("uk_alerts"))
