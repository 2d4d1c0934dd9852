"""Parse paginated FDA enforcement API responses, stored as one JSON body per landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.columns import with_exprs, select_exprs
from platewatch.functions.json_text import (
    extract_object_array,
    starts_with_bracket,
    normalize_json,
)
from platewatch.functions.text import is_present
from platewatch.sources.feeds import Feeds
from platewatch.sources.schemas import ENFORCEMENT_SCHEMA
from platewatch.storage.tables import to_ddl

# Records are sorted by fetch order, then by their position within the page.
PAGE_ORDER = ("page_id", "position")

IS_RECORD = "position IS NOT NULL"
HAS_RECALL_NUMBER = is_present("recall_number")
IS_UNREADABLE = "status IN ('corrupt', 'no_results')"


def parse_page_entries(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record. A page with no records yields one row with a null ``position``.

    Rows include ``page_id``, ``file_name``, the record's fields and the page's ``status``: 'wrapped' for an array
    under ``results``, 'bare' for a top-level array, 'no_results' for valid JSON with neither, otherwise 'corrupt'.
    """
    normalized_df = select_exprs(
        pages_df,
        "page_id",
        "file_name",
        document=normalize_json("body"),
        is_list=starts_with_bracket("body", "["),
        is_object=starts_with_bracket("body", "{"),
    )
    wrapped_json = """CASE WHEN is_list THEN concat('{"results":', document, '}') WHEN is_object THEN document END"""
    parsed_df = with_exprs(
        normalized_df,
        records=extract_object_array(
            wrapped_json, "results", f"struct<{to_ddl(ENFORCEMENT_SCHEMA)}>"
        ),
    )
    status_expr = """CASE
        WHEN document IS NULL THEN 'corrupt'
        WHEN records IS NULL THEN 'no_results'
        WHEN is_list THEN 'bare'
        ELSE 'wrapped' END"""
    status_df = select_exprs(
        parsed_df, "page_id", "file_name", "records", status=status_expr
    )
    entries_df = status_df.selectExpr(
        "page_id",
        "file_name",
        "status",
        "posexplode_outer(records) AS (position, record)",
    )
    return entries_df.select("page_id", "file_name", "status", "position", "record.*")


def read_entries(feeds: Feeds) -> DataFrame:
    """Read all landed pages and parse them into entries."""
    return parse_page_entries(feeds.spread(feeds.read("fda_pages"), "page_id"))
