"""Audit reports for maintaining the keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import (
    with_pushdown_barrier,
    with_exprs,
    named,
    select_exprs,
)
from platewatch.functions.numbers import sum_or_zero
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import stage_recalls
from platewatch.staging.widths import DECLARED_WIDTHS, UNLIMITED_WIDTHS
from platewatch.taxonomy.products import CATEGORY_RULES, TYPE_RULES
from platewatch.taxonomy.reasons import HAZARD_SETS, with_reason_levels


def rule_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each reason keyword matches and ranks first in its set, flagging unused and shadowed rules."""
    feeds = Feeds(spark, data_dir)
    rules = feeds.keyword_rules.without(CATEGORY_RULES, TYPE_RULES)
    reasons = (
        stage_recalls(feeds).groupBy("ReasonForRecall").agg(*named(Recalls="count(*)"))
    )
    matched_df = rules.with_hits(reasons, "ReasonForRecall", "hits")
    hits = matched_df.selectExpr(
        "Recalls", "hits.rule_set AS sets_hit", "posexplode_outer(hits) AS (place, hit)"
    )
    is_first_in_set = "array_position(sets_hit, hit.rule_set) = place + 1"
    counts = hits.groupBy("hit.rule_id").agg(
        *named(
            Hits=sum_or_zero("Recalls"), Wins=sum_or_zero("Recalls", is_first_in_set)
        )
    )
    return select_exprs(
        rules.table.join(counts, "rule_id", "left").fillna(0, ["Hits", "Wins"]),
        RuleId="rule_id",
        RuleSet="rule_set",
        Keyword="keyword",
        Hits="Hits",
        Wins="Wins",
        Status="CASE WHEN Hits = 0 THEN 'unused' WHEN Wins = 0 THEN 'shadowed' ELSE 'active' END",
    )


def _class_changes(
    df: DataFrame, variant: str, reason_col: str, *, hazard_hits: str, cue_hits: str
) -> DataFrame:
    """Return recalls whose classification under a matching variant differs from the baseline given by ``hits``."""
    df = with_pushdown_barrier(
        with_reason_levels(
            df, "ReasonForRecall", "usual", hazard_hits="hits", cue_hits="hits"
        ),
        "usual",
    )
    df = with_pushdown_barrier(
        with_reason_levels(
            df, reason_col, "varied", hazard_hits=hazard_hits, cue_hits=cue_hits
        ),
        "varied",
    )
    return select_exprs(
        df.filter(
            "usual.RecallGroup <> varied.RecallGroup OR usual.RecallSubgroup <> varied.RecallSubgroup"
        ),
        *("Feed", "RowId", "usual.RecallGroup", "usual.RecallSubgroup"),
        **{
            f"{variant}Group": "varied.RecallGroup",
            f"{variant}Subgroup": "varied.RecallSubgroup",
        },
    )


def reason_whole_word_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls that whole-word matching of hazard keywords would reclassify (e.g. 'lead' in 'misleading')."""
    feeds = Feeds(spark, data_dir)
    rules = feeds.keyword_rules.without(CATEGORY_RULES, TYPE_RULES)
    df = feeds.spread(
        stage_recalls(feeds).select("Feed", "RowId", "ReasonForRecall"), "RowId"
    )
    df = rules.with_hits(df, "ReasonForRecall", "hits")
    df = rules.of(*HAZARD_SETS).with_hits(
        df, "ReasonForRecall", "word_hits", whole_words=True
    )
    return _class_changes(
        df, "Word", "ReasonForRecall", hazard_hits="word_hits", cue_hits="hits"
    )


def reason_whole_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls that would be reclassified if the reason text were not truncated."""
    feeds = Feeds(spark, data_dir, UNLIMITED_WIDTHS)
    rules = feeds.keyword_rules.without(CATEGORY_RULES, TYPE_RULES)
    untruncated_df = with_pushdown_barrier(
        select_exprs(
            stage_recalls(feeds), "Feed", "RowId", WholeReason="ReasonForRecall"
        ),
        "WholeReason",
    )
    df = with_exprs(
        untruncated_df, ReasonForRecall=DECLARED_WIDTHS.long("WholeReason")
    ).filter("WholeReason <> ReasonForRecall")
    df = rules.with_hits(
        rules.with_hits(df, "ReasonForRecall", "hits"), "WholeReason", "whole_hits"
    )
    return _class_changes(
        df, "WholeText", "WholeReason", hazard_hits="whole_hits", cue_hits="whole_hits"
    )
