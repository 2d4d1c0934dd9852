"""Coverage checks comparing the lookup settings and published sheets with the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import (
    with_exprs,
    literal,
    named,
    select_exprs,
    map_codes,
    union_all,
)
from platewatch.functions.numbers import sum_or_zero
from platewatch.functions.text import is_present, strip_whitespace
from platewatch.sources.feeds import Feeds
from platewatch.staging.adverse import stage_adverse_reports
from platewatch.staging.countries import country_mentions, with_country_name
from platewatch.staging.meat_sheets import SPECIES_YEARS, species_by_year
from platewatch.staging.recalls import stage_recalls
from platewatch.staging.us import stage_fsis
from platewatch.taxonomy.products import with_product_type

# Maps each row label in the published sheet to the feed species it covers.
SHEET_SPECIES = {
    "Beef": ("beef", "veal", "cattle"),
    "Mixed": ("mixed", "mixed meat"),
    "Pork/Swine": ("pork", "swine"),
    "Poultry/Chicken/Egg Products": (
        "poultry",
        "chicken",
        "duck",
        "egg",
        "egg products",
    ),
    "Lamb/Sheep/Ovine/Goat": ("lamb", "mutton", "sheep", "ovine", "goat"),
    "Siluriformes (Fish)": ("siluriformes", "fish", "catfish", "swai", "basa"),
    "Turkey": ("turkey",),
}
UNLISTED_SPECIES = "Not listed"
MISSING_SPECIES = "Not stated"


def dq_code_map_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed codes missing from the lookup maps and their fallback values, ordered by urgency and frequency.

    An unmapped code is urgent if it falls back to 'Other' or its spelling variants get different fallback values.
    """
    feeds = Feeds(spark, data_dir)
    code_maps = feeds.code_maps
    count_exprs = named(Mentions="count(*)")
    raw_names_df = (
        country_mentions(feeds)
        .filter("NOT contains(RawName, ',')")
        .groupBy("RawName")
        .agg(*count_exprs)
    )
    countries_df = with_country_name(
        raw_names_df, code_maps, "RawName", "Result"
    ).filter("Result IS NOT NULL")
    reports_df = stage_adverse_reports(feeds.read("adverse_reports"), code_maps)
    categories_df = (
        stage_recalls(feeds)
        .groupBy(*named(ProductCategory="coalesce(Species, Category)"))
        .agg(*count_exprs)
    )
    product_types_df = with_product_type(categories_df, feeds.keyword_rules, code_maps)
    results_by_map = {
        "country": with_exprs(
            countries_df, Code=f"upper({strip_whitespace('RawName')})"
        ),
        "industry": select_exprs(
            reports_df, Code="IndustryCategory", Result="ProductType", Mentions="1L"
        ),
        "product_type": with_exprs(
            product_types_df,
            Code=strip_whitespace("lower(ProductCategory)"),
            Result="ProductType",
        ),
    }

    def find_unmapped_codes(map_name: str) -> DataFrame:
        is_urgent = "min(Result) <> max(Result) OR min(Result) = 'Other'"
        agg_exprs = named(
            Mentions=sum_or_zero("Mentions"), Fallback="min(Result)", IsUrgent=is_urgent
        )
        codes_df = (
            results_by_map[map_name]
            .filter(is_present("Code"))
            .groupBy("Code")
            .agg(*agg_exprs)
        )
        mapped_df = code_maps.translate(
            codes_df, map_name, "Code", "Mapped", any_case=map_name == "product_type"
        )
        return mapped_df.filter("Mapped IS NULL").selectExpr(
            f"'{map_name}' AS MapName", *codes_df.columns
        )

    return union_all(map(find_unmapped_codes, results_by_map)).orderBy(
        ["IsUrgent", "Mentions", "Code"], ascending=[False, False, True]
    )


def dq_species_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the meat recall counts published by FSIS with those in its feed, by year and species.

    Rows with a null ``Year`` are species totals, and rows with the species 'All' are yearly totals.
    """
    feeds = Feeds(spark, data_dir)
    label_by_species = {
        species: label
        for label, feed_species in SHEET_SPECIES.items()
        for species in feed_species
    }
    label = map_codes(
        f"lower({strip_whitespace('Species')})",
        label_by_species,
        otherwise=literal(UNLISTED_SPECIES),
    )
    recalls_df = select_exprs(
        stage_fsis(feeds.read("fsis_recalls")),
        "RecallID",
        Year="year(RecallDate)",
        Species=f"nvl2(Species, {label}, '{MISSING_SPECIES}')",
    )
    in_period_df = recalls_df.filter(
        f"Year BETWEEN {SPECIES_YEARS[0]} AND {SPECIES_YEARS[-1]}"
    ).distinct()
    agg_exprs = named(
        PublishedRecalls=sum_or_zero("RecallCount"),
        PublishedPounds="sum(PoundsRecalled)",
        DeliveredRecalls="count(RecallID)",
    )
    comparison_df = (
        union_all([species_by_year(feeds.read("fsis_sheets")), in_period_df])
        .cube("Year", "Species")
        .agg(*agg_exprs)
    )
    return with_exprs(
        comparison_df,
        Species="coalesce(Species, 'All')",
        Difference="DeliveredRecalls - PublishedRecalls",
    )
