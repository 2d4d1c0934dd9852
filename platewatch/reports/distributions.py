"""Recall distributions by class, product and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.functions.numbers import percentage, format_percentage
from platewatch.functions.text import words
from platewatch.operators.picking import rank_top_n
from platewatch.reports.measures import RECALLS, count_recalls_where
from platewatch.storage.scratch import checkpoint
from platewatch.taxonomy.reasons import CONTAMINANT, LEVELS, PROCESS_ISSUE, UNCLASSIFIED
from platewatch.warehouse.model import open_warehouse


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's recall distribution by class level and severity."""
    group_cols = ("Source", "USAClassLevel", "SeverityLevel")
    counts = (
        open_warehouse(spark, data_dir)
        .recall_counts(*group_cols)
        .groupBy(*group_cols)
        .agg(*named(RecallCount=RECALLS))
    )
    return with_exprs(
        counts,
        Percentage=percentage(
            "RecallCount", "sum(RecallCount) OVER (PARTITION BY Source)"
        ),
    )


def category_top15(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top product categories by recall count, with their percentage of all recalls."""
    counts = open_warehouse(spark, data_dir).recall_counts("ProductCategory")
    category_counts = checkpoint(
        counts.groupBy("ProductCategory").agg(*named(RecallCount=RECALLS))
    )
    top_n = rank_top_n(
        category_counts.filter("ProductCategory IS NOT NULL"),
        limit,
        by="RecallCount",
        ties="ProductCategory",
    )
    with_total = top_n.withColumn(
        "_all", category_counts.agg(F.sum("RecallCount")).scalar()
    )
    return with_exprs(with_total, Percentage=percentage("RecallCount", "_all")).drop(
        "_all"
    )


def count_by_level(counts: DataFrame) -> DataFrame:
    """Aggregate reason counts by taxonomy ``Level`` and ``Value``, with each level's total in ``AllRecalls``."""
    unpivot_expr = "stack(3, 'Category', RecallCategory, 'Group', RecallGroup, 'Subgroup', RecallSubgroup) AS (Level, Value)"
    level_counts = (
        counts.selectExpr("Recalls", unpivot_expr)
        .groupBy("Level", "Value")
        .agg(*named(RecallCount=RECALLS))
    )
    return with_exprs(
        level_counts, AllRecalls="sum(RecallCount) OVER (PARTITION BY Level)"
    ).filter("Value IS NOT NULL")


def build_summary_sheet(counts: DataFrame) -> DataFrame:
    """Aggregate reason counts into a count and formatted percentage for each category and group."""
    level_counts = count_by_level(counts).filter("Level <> 'Subgroup'")
    return select_exprs(
        level_counts,
        "Level",
        "Value",
        Count="RecallCount",
        Percentage=format_percentage("RecallCount", "AllRecalls"),
    )


def build_source_sheet(counts: DataFrame) -> DataFrame:
    """Pivot recall counts into a crosstab of source by reason category."""
    categories = {
        "ProductContaminant": CONTAMINANT,
        "ProcessIssue": PROCESS_ISSUE,
        "Other": UNCLASSIFIED,
    }
    measures = {
        name: count_recalls_where(f"RecallCategory = '{category}'")
        for name, category in categories.items()
    }
    return counts.groupBy("Source").agg(*named(**measures))


def taxonomy_share(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the percentage of recalls in every reason category and in the top groups and subgroups."""
    level_counts = count_by_level(
        open_warehouse(spark, data_dir).recall_counts(*LEVELS)
    )
    ranked = with_exprs(
        level_counts,
        Place="row_number() OVER (PARTITION BY Level ORDER BY RecallCount DESC, Value)",
    )
    top_n = ranked.filter(f"Level = 'Category' OR Place <= {limit}")
    return select_exprs(
        top_n,
        "Level",
        "Value",
        "RecallCount",
        Percentage="100 * RecallCount / AllRecalls",
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary sheet of the review export."""
    return build_summary_sheet(open_warehouse(spark, data_dir).recall_counts(*LEVELS))


def review_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review export's crosstab of source by reason category."""
    return build_source_sheet(
        open_warehouse(spark, data_dir).recall_counts("Source", "RecallCategory")
    )


def reason_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences in recall reasons and the number of recalls that contain it."""
    reasons = open_warehouse(spark, data_dir).recall_counts("ReasonForRecall")
    # Sorting makes duplicate words adjacent, so each word's first occurrence in a text is found without a shuffle.
    tokenized = select_exprs(
        reasons, "Recalls", Words=f"sort_array({words('ReasonForRecall')})"
    )
    occurrences = tokenized.selectExpr(
        "*", "posexplode_outer(Words) AS (Place, Word)"
    ).filter("Word IS NOT NULL")
    is_first = "NOT Word <=> get(Words, Place - 1)"
    return occurrences.groupBy("Word").agg(
        *named(Occurrences=RECALLS, Recalls=count_recalls_where(is_first))
    )
