"""Normalize country names and map them to regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs, named, select_exprs, union_all
from platewatch.functions.text import is_present, strip_whitespace, title_case
from platewatch.operators.code_maps import CodeMaps
from platewatch.sources.feeds import Feeds

COUNTRY_COLUMNS = {
    "fda_enforcement": ("country",),
    "rasff_hist": ("notifying", "origin"),
    "rasff_current": ("notifying_country", "origin"),
}


def with_country_name(
    df: DataFrame, code_maps: CodeMaps, input_col: str, output_col: str
) -> DataFrame:
    """Normalize names using the country map. Unmapped names are title-cased unless capitalized and in mixed case."""
    mapped_df = code_maps.translate(
        with_exprs(df, _spelling=strip_whitespace(input_col)),
        "country",
        "upper(_spelling)",
        "_known",
    )
    name_expr = rf"""CASE
        WHEN NOT {is_present("_spelling")} THEN NULL
        WHEN _known IS NOT NULL THEN _known
        WHEN _spelling RLIKE r'^\p{{Lu}}\P{{Ll}}*+\p{{Ll}}' THEN _spelling
        ELSE {title_case("_spelling")} END"""
    return with_exprs(mapped_df, **{output_col: name_expr}).drop("_spelling", "_known")


def with_single_country(
    df: DataFrame, code_maps: CodeMaps, input_col: str, output_col: str
) -> DataFrame:
    """Add the normalized country name, or null if it is a comma-separated list."""
    return with_exprs(
        with_country_name(df, code_maps, input_col, output_col),
        **{output_col: _null_if_list(output_col)},
    )


def with_region(
    df: DataFrame, code_maps: CodeMaps, country_expr: str, output_col: str
) -> DataFrame:
    """Add the region of each non-null country: 'EU', 'EFTA' or 'UK' from the region map, otherwise 'Other'."""
    mapped_df = code_maps.translate(df, "region", country_expr, output_col)
    return with_exprs(
        mapped_df,
        **{
            output_col: f"CASE WHEN {country_expr} IS NOT NULL THEN coalesce({output_col}, 'Other') END"
        },
    )


def _null_if_list(country_expr: str) -> str:
    return f"CASE WHEN NOT contains({country_expr}, ',') THEN {country_expr} END"


def country_mentions(feeds: Feeds) -> DataFrame:
    """Union the non-null values of all country columns into a single ``RawName`` column."""
    raw_names_df = union_all(
        select_exprs(feeds.read(feed), RawName=f"explode(array({', '.join(columns)}))")
        for feed, columns in COUNTRY_COLUMNS.items()
    )
    return raw_names_df.filter("RawName IS NOT NULL")


def country_names_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw country value with its normalized name, region and mention count."""
    feeds = Feeds(spark, data_dir)
    mention_counts_df = (
        country_mentions(feeds).groupBy("RawName").agg(*named(Mentions="count(*)"))
    )
    countries_df = with_country_name(
        mention_counts_df, feeds.code_maps, "RawName", "Country"
    )
    with_region_df = with_region(
        countries_df, feeds.code_maps, _null_if_list("Country"), "Region"
    )
    return with_region_df.select("RawName", "Country", "Region", "Mentions")
