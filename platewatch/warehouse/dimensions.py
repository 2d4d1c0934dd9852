"""Build the dimension tables derived from the staged recalls.

Each dimension member takes its attributes from the first recall that references it, and surrogate keys
follow the order of those rows. Key assignment is therefore deterministic for the same feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewatch.functions.columns import (
    with_exprs,
    named,
    create_parameter_df,
    select_exprs,
    map_codes,
    union_all,
)
from platewatch.functions.text import strip_whitespace
from platewatch.operators.code_maps import CodeMaps
from platewatch.operators.numbering import with_row_numbers
from platewatch.operators.picking import first_rows
from platewatch.sources.feeds import Feeds
from platewatch.staging.countries import with_region
from platewatch.staging.recalls import FEED_ORDER, IS_US_SOURCE, with_countries
from platewatch.taxonomy.products import with_product_category, with_product_type
from platewatch.taxonomy.severity import (
    RENAMED_NOTIFICATIONS,
    or_unknown,
    with_severity,
)
from platewatch.warehouse.schemas import (
    GOLD_SCHEMAS,
    conform_to_schema,
    get_primary_key,
)

# Natural key expressions for a staged recall's dimensions. For domestic US products, the origin is the recall location.
PLACE = f"if({IS_US_SOURCE}, concat('USA|', coalesce(State, '')), Country)"
IS_DOMESTIC = "Source = 'FDA' AND OriginCountry <=> 'United States'"
ORIGIN = f"if({IS_DOMESTIC}, {PLACE}, OriginCountry)"
CLASS = f"""if(Source = 'RASFF',
    concat_ws('|', Source, {or_unknown("Classification")}, {or_unknown("RiskDecision")}),
    concat(Source, '|', Classification))"""

UNKNOWN_KEY = -1

# Sort columns used to assign each dimension's surrogate keys.
_KEY_ORDER = {
    "dim_geography": ("Tier", "FirstRow", "NaturalKey"),
    "dim_classification": FEED_ORDER,
    "dim_product": FEED_ORDER,
    "dim_company": ("RowId",),
}
# Columns that often duplicate another column are populated only after the members are shuffled and materialized.
_DEFERRED_COLUMNS = {"dim_product": {"ProductName": "coalesce(OwnName, ProductText)"}}


def extract_members(table: str, recalls: DataFrame, feeds: Feeds) -> DataFrame:
    """Extract a dimension's members and their attributes from the staged recalls, without surrogate keys."""
    match table:
        case "dim_geography":
            return _geography_members(recalls, feeds.code_maps)
        case "dim_classification":
            return _classification_members(recalls)
        case "dim_product":
            return _product_members(recalls, feeds)
    return company_members(recalls)


def with_keys(members: DataFrame, table: str, first_key: int = 1) -> DataFrame:
    """Assign surrogate keys starting at ``first_key`` and conform the members to the dimension's schema."""
    keyed_df = with_row_numbers(
        members, get_primary_key(table), _KEY_ORDER[table], start=first_key, wide=True
    )
    return conform_to_schema(
        with_exprs(keyed_df, **_DEFERRED_COLUMNS.get(table, {})), table
    )


def _geography_members(recalls: DataFrame, maps: CodeMaps) -> DataFrame:
    """Extract geography members. Key order is US states by first occurrence, the USA itself, then countries by name."""
    distinct_df = recalls.groupBy("Source", "State", "CountryText", "OriginText").agg(
        *named(RowId="min(RowId)")
    )
    # Add a synthetic US recall with no state so the country-level USA member always exists.
    locations_df = with_countries(
        union_all(
            [
                distinct_df,
                create_parameter_df(recalls.sparkSession, ["Source"], [["FSIS"]]),
            ]
        ),
        maps,
    )
    unpivot_expr = f"stack(2, {PLACE}, {IS_US_SOURCE}, {ORIGIN}, {IS_DOMESTIC}) AS (NaturalKey, InUS)"
    members = (
        locations_df.selectExpr("Source", "RowId", unpivot_expr)
        .filter("NaturalKey IS NOT NULL")
        .groupBy("NaturalKey")
        .agg(
            *named(
                InUS="bool_or(InUS)",
                FirstRow="min(RowId)",
                FromUKFeed="bool_or(Source = 'UK_FSA') AND NOT bool_or(Source = 'RASFF')",
            )
        )
    )
    enriched_df = with_exprs(
        with_region(members, maps, "NaturalKey", "Region"),
        Country="if(InUS, 'United States', NaturalKey)",
        CountryCode="CASE WHEN InUS THEN 'USA' WHEN FromUKFeed THEN 'GBR' END",
        State="CASE WHEN InUS THEN nullif(substring(NaturalKey, length('USA|') + 1), '') END",
        Region="if(InUS, 'USA', Region)",
    )
    return with_exprs(
        enriched_df,
        IsEUMember="Region = 'EU'",
        IsEFTA="Region = 'EFTA'",
        Tier="CASE WHEN State IS NOT NULL THEN 1 WHEN InUS THEN 2 ELSE 3 END",
        FirstRow="nvl2(State, FirstRow, NULL)",
    )


def _classification_members(recalls: DataFrame) -> DataFrame:
    """Extract each source's distinct classifications and map them to the common severity scale."""
    distinct_df = recalls.groupBy(
        "FeedRank", "Source", "Classification", "RiskDecision"
    ).agg(*named(RowId="min(RowId)"))
    members = first_rows(
        with_exprs(distinct_df, NaturalKey=CLASS).filter("NaturalKey IS NOT NULL"),
        ["NaturalKey"],
        FEED_ORDER,
    )
    class_expr = or_unknown("Classification")
    return with_exprs(
        with_severity(members),
        OriginalClassification=class_expr,
        NotificationType=f"CASE WHEN NOT {IS_US_SOURCE} THEN {map_codes(class_expr, RENAMED_NOTIFICATIONS, class_expr)} END",
        RiskDecision="nullif(RiskDecision, 'unknown')",
    )


def _product_members(recalls: DataFrame, feeds: Feeds) -> DataFrame:
    """Extract distinct product texts per source with category, type and, if the name differs, ``OwnName``."""
    name_expr = f"""CASE
        WHEN Source = 'FDA' THEN {feeds.widths.long("Description")}
        WHEN Source <> 'RASFF' THEN ProductText
        WHEN {strip_whitespace("Product")} <> '' THEN {feeds.widths.long("Product")}
        ELSE coalesce(Category, 'Unknown Product') END"""
    name_override_expr = f"nullif({name_expr}, ProductText)"
    categorized_df = with_product_category(
        recalls.filter("ProductText IS NOT NULL"), feeds.keyword_rules
    )
    products_df = select_exprs(
        categorized_df,
        "Source",
        "ProductText",
        "ProductCategory",
        *FEED_ORDER,
        OwnName=name_override_expr,
    )
    members = first_rows(products_df, ["Source", "ProductText"], FEED_ORDER)
    return with_product_type(members, feeds.keyword_rules, feeds.code_maps)


def company_members(recalls: DataFrame) -> DataFrame:
    """Return each firm with the location and ``RowId`` of its first recall. Only the enforcement feed has firms."""
    companies_df = select_exprs(
        recalls.filter("Firm IS NOT NULL"),
        "RowId",
        "State",
        CompanyName="Firm",
        City="FirmCity",
        Country="coalesce(FirmCountry, 'United States')",
    )
    return first_rows(companies_df, ["CompanyName"], ["RowId"])


def with_unknown_member(dimension_df: DataFrame, table: str) -> DataFrame:
    """Append the unknown member, which facts reference in strict mode when a recall has no value for the dimension."""
    string_defaults = {
        name: "Unknown"
        for name, data_type in GOLD_SCHEMAS[table].items()
        if data_type == "string"
    }
    unknown_member = {get_primary_key(table): UNKNOWN_KEY, **string_defaults}
    unknown_df = create_parameter_df(
        dimension_df.sparkSession, list(unknown_member), [list(unknown_member.values())]
    )
    return dimension_df.unionByName(conform_to_schema(unknown_df, table))
