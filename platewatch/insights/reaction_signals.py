"""Detect disproportionately frequent product-reaction pairs in consumer reports using the reporting odds ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.functions.text import strip_whitespace
from platewatch.operators.lookup import Lookup, join_lookups
from platewatch.sources.feeds import Feeds
from platewatch.staging.adverse import HAS_PRODUCT, IS_NOT_COSMETIC
from platewatch.storage.scratch import checkpoint, materialize

MIN_REPORTS = 3
# Standard normal quantile for a two-sided 95% confidence interval.
_Z_SCORE = 1.96


def _normalize_names(names: str) -> str:
    return f"array_remove(array_compact(transform({names}, text -> upper({strip_whitespace('text')}))), '')"


def compute_reaction_signals(reports: DataFrame) -> DataFrame:
    """Compute the 2x2 contingency table and reporting odds ratio for each reported product-reaction pair.

    Rows sharing a report number count as one report. Adding 0.5 to each cell keeps the ratio defined for zero counts.
    A signal requires at least ``MIN_REPORTS`` reports and a lower 95% confidence bound above 1.
    """
    food_reports = reports.filter(
        f"{HAS_PRODUCT} AND {IS_NOT_COSMETIC} AND report_number IS NOT NULL"
    )
    mentions = select_exprs(
        food_reports,
        "report_number",
        Product=f"get({_normalize_names('array(get(products, 0).name_brand)')}, 0)",
        Reaction=f"explode_outer({_normalize_names('reactions')})",
    )
    agg_exprs = named(Product="collect_set(Product)", Reaction="collect_set(Reaction)")
    merged_reports = materialize(
        mentions.groupBy("report_number").agg(*agg_exprs).drop("report_number"),
        "reports",
    )

    def count_by(*columns: str) -> DataFrame:
        df = merged_reports
        for column in columns:
            df = with_exprs(df, **{column: f"explode({column})"})
        return checkpoint(
            df.groupBy(*columns).agg(*named(**{f"With{''.join(columns)}": "count(*)"}))
        )

    marginal_counts = (
        Lookup(count_by(column), [column]) for column in ("Product", "Reaction")
    )
    contingency_df = select_exprs(
        join_lookups(
            count_by("Product", "Reaction"),
            *marginal_counts,
            spread_by=["Product", "Reaction"],
        ),
        "Product",
        "Reaction",
        Reports="WithProductReaction",
        ProductOnly="WithProduct - WithProductReaction",
        ReactionOnly="WithReaction - WithProductReaction",
        Neither=f"{merged_reports.count()}L - WithProduct - WithReaction + WithProductReaction",
    )
    a, b, c, d = (
        f"({cell} + 0.5D)"
        for cell in ("Reports", "ProductOnly", "ReactionOnly", "Neither")
    )
    odds_ratio_df = with_exprs(contingency_df, OddsRatio=f"({a} * {d}) / ({b} * {c})")
    lower_bound_df = with_exprs(
        odds_ratio_df,
        LowerBound=f"OddsRatio * exp(-{_Z_SCORE}D * sqrt(1 / {a} + 1 / {b} + 1 / {c} + 1 / {d}))",
    )
    return with_exprs(
        lower_bound_df, IsSignal=f"Reports >= {MIN_REPORTS} AND LowerBound > 1"
    )


def adverse_reaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the odds of each reaction in a food product's reports with its odds in all other reports."""
    return compute_reaction_signals(Feeds(spark, data_dir).read("adverse_reports"))
