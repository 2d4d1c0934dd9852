"""Source-specific product categories and the broad product types shared by all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs
from platewatch.functions.text import strip_whitespace
from platewatch.operators.code_maps import CodeMaps
from platewatch.operators.keywords import KeywordRules
from platewatch.sources.feeds import Feeds
from platewatch.staging.recalls import stage_recalls

CATEGORY_RULES = "product_category"
TYPE_RULES = "product_type"


def with_product_category(recalls: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add ``ProductCategory`` to staged recalls, using keyword rules for sources that provide no category."""
    description_expr = (
        "CASE Source WHEN 'FDA' THEN Description WHEN 'UK_FSA' THEN ProductText END"
    )
    category_expr = """CASE Source
        WHEN 'FSIS' THEN coalesce(Species, 'Meat/Poultry')
        WHEN 'RASFF' THEN Category
        ELSE coalesce(_found, 'Other') END"""
    matched_df = rules.of(CATEGORY_RULES).with_winner(
        recalls, description_expr, "_found"
    )
    return with_exprs(matched_df, ProductCategory=category_expr).drop("_found")


def with_product_type(
    df: DataFrame, rules: KeywordRules, code_maps: CodeMaps
) -> DataFrame:
    """Add ``ProductType`` by looking up ``ProductCategory`` in the code map, falling back to keyword rules."""
    trimmed_df = with_exprs(df, _category=strip_whitespace("ProductCategory"))
    mapped_df = code_maps.translate(
        trimmed_df, "product_type", "_category", "_mapped", any_case=True
    )
    matched_df = rules.of(TYPE_RULES).with_winner(mapped_df, "_category", "_found")
    product_type_expr = "nvl2(_category, coalesce(_mapped, _found, 'Other'), 'Unknown')"
    return with_exprs(matched_df, ProductType=product_type_expr).drop(
        "_category", "_mapped", "_found"
    )


def products_categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product category and type of each recall with a non-null ``ProductText``."""
    feeds = Feeds(spark, data_dir)
    recalls = feeds.spread(
        stage_recalls(feeds).filter("ProductText IS NOT NULL"), "RowId"
    )
    categorized_df = with_product_category(recalls, feeds.keyword_rules).select(
        "Feed", "RowId", "ProductCategory"
    )
    return with_product_type(categorized_df, feeds.keyword_rules, feeds.code_maps)
