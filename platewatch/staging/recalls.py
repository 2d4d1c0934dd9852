"""Combine food recalls from all four agencies into one harmonized table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import (
    with_exprs,
    is_in,
    select_exprs,
    map_codes,
    union_all,
)
from platewatch.operators.code_maps import CodeMaps
from platewatch.sources.feeds import Feeds
from platewatch.staging.countries import with_single_country
from platewatch.staging.eu import stage_rasff
from platewatch.staging.uk import stage_uk
from platewatch.staging.us import stage_fda, stage_fsis
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder, materialize_compact
from platewatch.storage.tables import write_table

SOURCES = ("FDA", "FSIS", "RASFF", "UK_FSA")
IS_US_SOURCE = is_in("Source", ("FDA", "FSIS"))
AGENCY_COUNTRIES = {
    "FDA": "United States",
    "FSIS": "United States",
    "UK_FSA": "United Kingdom",
}

# First-row selection and row numbering always sort by this feed order, then by position within the feed.
RECALL_FEEDS = (
    "fda_enforcement",
    "fsis_recalls",
    "rasff_hist",
    "rasff_current",
    "uk_alerts",
)
FEED_ORDER = ("FeedRank", "RowId")

HARMONIZED_COLUMNS = (
    "Feed",
    "RowId",
    "Source",
    "RecallID",
    "EventID",
    "RecallDate",
    "Country",
    "State",
    "OriginCountry",
    "Classification",
    "RiskDecision",
    "ProductText",
    "Firm",
    "ReasonForRecall",
    "DistributionScope",
    "ActionTaken",
)


def stage_recalls(feeds: Feeds) -> DataFrame:
    """Union all recall feeds, adding ``FeedRank`` and keeping source-specific product and firm columns.

    The result is a union of projections, so Spark can prune unused feeds and columns. ``CountryText`` and
    ``OriginText`` hold raw country values; use ``with_countries`` to normalize them.
    """
    fda_df = stage_fda(feeds.read("fda_enforcement"), feeds.widths)
    fsis_df = stage_fsis(feeds.read("fsis_recalls"), feeds.widths)
    rasff_df = stage_rasff(
        feeds.read("rasff_hist"), feeds.read("rasff_current"), feeds.widths
    )
    uk_df = stage_uk(feeds.read("uk_alerts"), feeds.widths)
    recalls_df = union_all(
        [
            with_exprs(fda_df, Source="'FDA'", Feed="'fda_enforcement'"),
            with_exprs(
                fsis_df, Source="'FSIS'", Feed="'fsis_recalls'", EventID="RecallID"
            ),
            with_exprs(rasff_df, Source="'RASFF'", EventID="RecallID"),
            with_exprs(
                uk_df, Source="'UK_FSA'", Feed="'uk_alerts'", EventID="RecallID"
            ),
        ]
    )
    return select_exprs(
        recalls_df,
        "*",
        FeedRank=map_codes(
            "Feed", {feed: rank for rank, feed in enumerate(RECALL_FEEDS)}
        ),
    )


def store_recalls(recalls_df: DataFrame) -> DataFrame:
    """Materialize staged recalls without ``LandedAt``.

    To save space, a ``Description`` equal to ``ProductText`` is written as null and restored on read.
    """
    compact_df = with_exprs(
        recalls_df.drop("LandedAt"), Description="nullif(Description, ProductText)"
    )
    description_expr = (
        "CASE WHEN Source = 'FDA' THEN coalesce(Description, ProductText) END"
    )
    return with_exprs(
        materialize_compact(compact_df, "recalls"), Description=description_expr
    )


def with_countries(df: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Add ``Country`` and ``OriginCountry`` to recalls or their aggregates, each only if its raw column exists."""
    if "OriginText" in df.columns:
        df = with_single_country(df, code_maps, "OriginText", "OriginCountry")
    if "CountryText" in df.columns:
        with_country_df = with_single_country(df, code_maps, "CountryText", "Country")
        df = with_exprs(
            with_country_df, Country=map_codes("Source", AGENCY_COUNTRIES, "Country")
        )
    return df


def write_harmonized(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the silver table ``recalls_harmonized`` and return it."""
    feeds = Feeds(spark, input_dir)
    recalls_df = with_countries(stage_recalls(feeds), feeds.code_maps).select(
        *HARMONIZED_COLUMNS
    )
    return write_table(recalls_df, files.join_path(output_dir, "recalls_harmonized"))


def recalls_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harmonized recalls table to a scratch folder and return it."""
    return write_harmonized(spark, data_dir, make_scratch_folder(spark, "silver"))
