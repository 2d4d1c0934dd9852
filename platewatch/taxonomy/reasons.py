"""Classification of free-text recall reasons into category, group and subgroup."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, literal
from platewatch.operators.keywords import KeywordRules, winner
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import stage_recalls

LEVELS = ("RecallCategory", "RecallGroup", "RecallSubgroup")
CONTAMINANT = "Product Contaminant"
PROCESS_ISSUE = "Process Issue"
UNCLASSIFIED = "Other"

# A hazard rule's label identifies the hazard. Cue rules are only checked for the presence of a match.
HAZARD_SETS = ("pathogen", "allergen", "chemical", "foreign_object", "process")
CUE_SETS = ("undeclared", "labeling", "microbial")


class Stage(NamedTuple):
    """A classification step, defined as SQL over ``_reason`` and each rule set's top match, ``_<set>``."""

    applies: str
    group: str
    subgroup: str | None = None
    category: str = CONTAMINANT


def _reason_contains_any(*phrases: str) -> str:
    return (
        "("
        + " OR ".join(f"contains(_reason, {literal(phrase)})" for phrase in phrases)
        + ")"
    )


# An ingredient name alone is not an allergen finding; the text must also indicate a labeling issue.
_HAS_LABELING_ISSUE = "(_undeclared IS NOT NULL OR _labeling IS NOT NULL)"
_ALLERGEN_FINDING = f"_allergen IS NOT NULL AND ({_HAS_LABELING_ISSUE} OR {_reason_contains_any('label', 'allerg')})"
_COLOR_FINDING = f"{_reason_contains_any('fd&c', 'artificial color')} OR {_reason_contains_any('undeclared')} AND {_reason_contains_any('color', 'colour', 'dye')}"

# Stages are evaluated in order; the first match determines the classification.
STAGES = (
    Stage("_pathogen IS NOT NULL", "'Biological Contamination'", "_pathogen"),
    Stage(_ALLERGEN_FINDING, "'Allergens'", "_allergen"),
    Stage("_chemical IS NOT NULL", "'Chemical Contamination'", "_chemical"),
    Stage("_foreign_object IS NOT NULL", "'Foreign Objects'", "_foreign_object"),
    Stage(_COLOR_FINDING, "'Undeclared Food Colors'"),
    Stage("_process IS NOT NULL", "_process", category=PROCESS_ISSUE),
    Stage(_HAS_LABELING_ISSUE, "'Allergens'"),
    Stage("_microbial IS NOT NULL", "'Biological Contamination'"),
)


def _classification_expr() -> str:
    def build_levels_struct(*values: str) -> str:
        return (
            "struct("
            + ", ".join(f"{value} AS {level}" for level, value in zip(LEVELS, values))
            + ")"
        )

    def build_stage_result(stage: Stage) -> str:
        return build_levels_struct(
            literal(stage.category),
            stage.group,
            stage.subgroup or f"concat({stage.group}, ' - Other')",
        )

    fallback = literal(UNCLASSIFIED)
    branches = " ".join(
        f"WHEN {stage.applies} THEN {build_stage_result(stage)}" for stage in STAGES
    )
    return f"CASE {branches} ELSE {build_levels_struct(fallback, fallback, f'nvl2(_reason, {fallback}, NULL)')} END"


def with_reason_levels(
    df: DataFrame, reason_col: str, output_col: str, *, hazard_hits: str, cue_hits: str
) -> DataFrame:
    """Add the three taxonomy levels as the struct ``output_col``, given columns of rule matches for ``reason_col``."""
    temp_cols = {
        "_reason": f"lower({reason_col})",
        **{f"_{rule_set}": winner(hazard_hits, rule_set) for rule_set in HAZARD_SETS},
        **{f"_{rule_set}": winner(cue_hits, rule_set) for rule_set in CUE_SETS},
    }
    return with_exprs(
        with_exprs(df, **temp_cols), **{output_col: _classification_expr()}
    ).drop(*temp_cols)


def classify_reasons(df: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add ``RecallCategory``, ``RecallGroup`` and ``RecallSubgroup`` based on ``ReasonForRecall``."""
    matched_df = rules.of(*HAZARD_SETS, *CUE_SETS).with_hits(
        df, "ReasonForRecall", "_hits"
    )
    classified_df = with_reason_levels(
        matched_df, "ReasonForRecall", "_levels", hazard_hits="_hits", cue_hits="_hits"
    )
    return classified_df.select("*", "_levels.*").drop("_hits", "_levels")


def with_pathogen(
    df: DataFrame, rules: KeywordRules, text_expr: str, output_col: str
) -> DataFrame:
    """Add the canonical name of the pathogen mentioned in ``text_expr``, or null if there is no match."""
    return rules.of("pathogen").with_winner(df, text_expr, output_col)


def recall_reasons_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason category, group and subgroup of each recall."""
    feeds = Feeds(spark, data_dir)
    reasons = feeds.spread(
        stage_recalls(feeds).select("Feed", "RowId", "ReasonForRecall"), "RowId"
    )
    return classify_reasons(reasons, feeds.keyword_rules).drop("ReasonForRecall")
