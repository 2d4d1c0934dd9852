"""Approximate dashboard metrics from mergeable sketches, which shuffle only a few kilobytes per task and group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.functions.text import words
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import stage_recalls
from platewatch.warehouse.calendar import filter_to_calendar
from platewatch.warehouse.model import open_warehouse

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking this many words bounds each count's error at 0.05% of all occurrences.
TRACKED_WORDS = 6000
# The target frequency is 0.5%; the threshold is lowered by the sketch's error bound to avoid false negatives.
MIN_WORD_SHARE = 0.0045


def approx_distinct_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct recalls and products per source and year, including totals. Reads the raw feeds."""
    distinct_cols = {"DistinctRecalls": "RecallID", "DistinctProducts": "ProductText"}
    recalls = filter_to_calendar(stage_recalls(Feeds(spark, data_dir)), "RecallDate")
    sketches = {
        name: f"hll_sketch_agg(concat(Source, '|', {column}), {HLL_BITS})"
        for name, column in distinct_cols.items()
    }
    yearly_sketches = recalls.groupBy("Source", *named(Year="year(RecallDate)")).agg(
        *named(Rows="count(*)", **sketches)
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in distinct_cols
    }
    merged = yearly_sketches.cube("Source", "Year").agg(
        *named(RecallRows="sum(Rows)", **estimates)
    )
    labelled = with_exprs(
        merged,
        Source="coalesce(Source, 'All')",
        Period="coalesce(CAST(Year AS STRING), 'Total')",
    )
    return labelled.select("Source", "Period", "RecallRows", *distinct_cols)


def approx_outbreak_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles and the maximum of outbreak size per setting, since the mean hides skew."""
    outbreaks = open_warehouse(spark, data_dir).table(
        "fact_health_impact", "Setting", "Illnesses"
    )
    measures = named(
        OutbreakCount="count(*)",
        Quantiles=f"percentile_approx(Illnesses, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})",
        Largest="max(Illnesses)",
    )
    return select_exprs(
        outbreaks.filter("Setting IS NOT NULL").groupBy("Setting").agg(*measures),
        "Setting",
        "OutbreakCount",
        P50="Quantiles[0]",
        P90="Quantiles[1]",
        P99="Quantiles[2]",
        MaxIllnesses="Largest",
    )


def approx_frequent_reason_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's most frequent reason words without counting the full vocabulary. Reads the raw feeds."""
    feeds = Feeds(spark, data_dir)
    recalls = feeds.spread(
        stage_recalls(feeds).select("RowId", "Source", "ReasonForRecall"), "RowId"
    )
    occurrences = select_exprs(
        recalls, "Source", Word=f"explode({words('ReasonForRecall')})"
    )
    top_k_expr = f"approx_top_k(Word, {int(1 / MIN_WORD_SHARE) * 2}, {TRACKED_WORDS})"
    per_source = occurrences.groupBy("Source").agg(
        *named(Frequent=top_k_expr, TotalWords="count(*)")
    )
    word_counts = per_source.selectExpr(
        "Source", "inline(Frequent) AS (Word, Occurrences)", "TotalWords"
    )
    return word_counts.filter(f"Occurrences >= {MIN_WORD_SHARE} * TotalWords")
