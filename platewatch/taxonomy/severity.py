"""Mapping of each source's classifications to a common severity scale from 0 (unknown) to 10."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, named, select_exprs, map_codes
from platewatch.functions.text import strip_whitespace
from platewatch.sources.feeds import Feeds
from platewatch.staging.eu import stage_rasff
from platewatch.staging.recalls import IS_US_SOURCE

# Scores for US recall classes, and the numeric class codes used by FSIS.
US_CLASS_SCORES = {"Class I": 10, "Class II": 5, "Class III": 2}
US_CLASS_DIGITS = {"1": "Class I", "2": "Class II", "3": "Class III"}

# Scores for UK alert types.
UK_ALERT_SCORES = {
    "Food Alert For Action": 10,
    "Product Recall": 9,
    "Allergy Alert": 8,
    "Alert": 5,
}

# Scores for EU risk decisions, with notification types as the fallback (listed in match priority order).
RISK_DECISION_SCORES = {
    "serious": 10,
    "potentially serious": 8,
    "potential risk": 5,
    "not serious": 2,
}
NOTIFICATION_SCORES = {
    "alert notification": 9,
    "border rejection notification": 6,
    "information notification for attention": 5,
    "information notification for follow-up": 4,
    "non-compliance notification": 5,
    "alert": 9,
    "border rejection": 6,
    "information for attention": 5,
    "information for follow-up": 4,
    "information": 3,
    "news": 2,
}

# Maps notification types in the legacy EU export to their current names.
RENAMED_NOTIFICATIONS = {
    "alert": "alert notification",
    "border rejection": "border rejection notification",
    "information for attention": "information notification for attention",
    "information for follow-up": "information notification for follow-up",
}

_SEVERITY_LEVEL = """CASE
    WHEN SeverityScore >= 8 THEN 'High'
    WHEN SeverityScore >= 4 THEN 'Medium'
    WHEN SeverityScore >= 2 THEN 'Low'
    ELSE 'Unknown' END"""


def or_unknown(expr: str) -> str:
    """Return SQL that defaults a null EU notification type or risk decision to its own class, 'unknown'."""
    return f"coalesce({expr}, 'unknown')"


def with_severity(df: DataFrame) -> DataFrame:
    """Add ``USAClassLevel``, ``SeverityScore`` and ``SeverityLevel``.

    These are derived from ``Source``, ``Classification`` and ``RiskDecision``.
    """
    normalized_df = with_exprs(
        df,
        USAClassLevel=f"""CASE Source
            WHEN 'FDA' THEN Classification
            WHEN 'FSIS' THEN {map_codes("Classification", US_CLASS_DIGITS, "Classification")} END""",
        _type=strip_whitespace("lower(Classification)"),
        _risk="lower(RiskDecision)",
    )
    substring_branches = " ".join(
        f"WHEN contains(_type, '{name}') OR contains('{name}', _type) THEN {score}"
        for name, score in NOTIFICATION_SCORES.items()
    )
    score_expr = f"""CASE
        WHEN {IS_US_SOURCE} THEN {map_codes("USAClassLevel", US_CLASS_SCORES, "0")}
        WHEN Source = 'UK_FSA' THEN {map_codes("Classification", UK_ALERT_SCORES, "0")}
        ELSE coalesce(
            {map_codes("_risk", RISK_DECISION_SCORES)}, {map_codes("_type", NOTIFICATION_SCORES)}, CASE {substring_branches} END, 0)
        END"""
    scored_df = with_exprs(normalized_df, SeverityScore=score_expr).drop(
        "_type", "_risk"
    )
    return with_exprs(scored_df, SeverityLevel=_SEVERITY_LEVEL)


def rasff_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity and count for each combination of EU notification type and risk decision."""
    feeds = Feeds(spark, data_dir)
    notifications = stage_rasff(feeds.read("rasff_hist"), feeds.read("rasff_current"))
    classifications = select_exprs(
        notifications,
        Classification=or_unknown("Classification"),
        RiskDecision=or_unknown("RiskDecision"),
    )
    counts = classifications.groupBy(*classifications.columns).agg(
        *named(Notifications="count(*)")
    )
    scored_df = with_severity(with_exprs(counts, Source="'RASFF'"))
    return scored_df.select(
        "Classification",
        "RiskDecision",
        "SeverityLevel",
        "SeverityScore",
        "Notifications",
    )
