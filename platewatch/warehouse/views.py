"""The denormalised views that dashboards read."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import select_exprs
from platewatch.operators.lookup import MAX_HOT_KEYS, Lookup, join_lookups
from platewatch.taxonomy.reasons import LEVELS
from platewatch.warehouse.schemas import (
    DIMENSION_BY_KEY,
    DIMENSIONS,
    GROWING_DIMENSION_KEYS,
    get_primary_key,
)

RECALLS_VIEW = "vw_recalls_analysis"
HEALTH_VIEW = "vw_health_impact_analysis"
VIEW_INPUTS = {
    RECALLS_VIEW: {"fact_recalls", *DIMENSIONS},
    HEALTH_VIEW: {"fact_health_impact", "dim_date"},
}

# Target number of fact rows per salt bucket for a hot key in a view's joins.
SLICE_ROWS = 500_000


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


# Foreign key of the recall facts -> {attribute name: dimension column}.
# This is also the join order: joins that may shuffle run while the facts are narrow, shorter text columns first.
ATTRIBUTES_BY_KEY = {
    "CompanyKey": {
        "CompanyName": "CompanyName",
        "CompanyCity": "City",
        "CompanyState": "State",
    },
    "ProductKey": {
        "ProductSource": "Source",
        **_identity_mapping(
            "ProductText", "ProductName", "ProductCategory", "ProductType"
        ),
    },
    "GeographyKey": _identity_mapping(
        "Country", "CountryCode", "State", "Region", "IsEUMember", "IsEFTA"
    ),
    "OriginGeographyKey": {"OriginCountry": "Country", "OriginRegion": "Region"},
    "ClassificationKey": {
        **_identity_mapping(
            "OriginalClassification",
            "USAClassLevel",
            "IsPublicHealthAlert",
            "NotificationType",
        ),
        **_identity_mapping("RiskDecision", "SeverityLevel", "SeverityScore"),
    },
    "DateKey": _identity_mapping(
        "Year",
        "Quarter",
        "Month",
        "MonthName",
        "WeekOfYear",
        "Day",
        "FiscalYear",
        "FiscalQuarter",
    ),
}

RECALLS_VIEW_COLUMNS = (
    *("RecallKey", "RecallID", "RecallDate", "Source"),
    *ATTRIBUTES_BY_KEY["GeographyKey"],
    *ATTRIBUTES_BY_KEY["OriginGeographyKey"],
    *ATTRIBUTES_BY_KEY["ClassificationKey"],
    *LEVELS,
    *("ProductName", "ProductCategory", "ProductType"),
    *ATTRIBUTES_BY_KEY["CompanyKey"],
    *(
        "ReasonForRecall",
        "DistributionScope",
        "ActionTaken",
        "Illnesses",
        "Hospitalizations",
        "Deaths",
    ),
    *("Year", "Quarter", "Month", "MonthName", "WeekOfYear"),
)
_OUTBREAK_DATE_ATTRIBUTES = ("Quarter", "MonthName", "WeekOfYear")


def get_keys_for_attributes(attributes: Sequence[str]) -> list[str]:
    """Return the foreign keys of the recall facts needed to look up the given attributes."""
    return [
        key
        for key, available in ATTRIBUTES_BY_KEY.items()
        if not available.keys().isdisjoint(attributes)
    ]


def with_attributes(
    facts: DataFrame,
    table: Callable[[str], DataFrame],
    attributes: Sequence[str],
    spread_by: Sequence[str],
    *,
    member_counts: Mapping[str, int] | None = None,
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add dimension attributes to recall facts, joining only the dimensions that hold them.

    ``member_counts`` (by dimension) and ``hot_keys_from`` only avoid extra scans; see ``Lookup`` and ``join_lookups``.
    """

    def build_lookup(key: str) -> Lookup:
        dimension = DIMENSION_BY_KEY[key]
        selected_attrs = {
            name: column
            for name, column in ATTRIBUTES_BY_KEY[key].items()
            if name in attributes
        }
        members = select_exprs(
            table(dimension), **{key: get_primary_key(dimension)}, **selected_attrs
        )
        return Lookup(members, [key], (member_counts or {}).get(dimension))

    lookups = run_concurrently(
        facts.sparkSession,
        {
            key: partial(build_lookup, key)
            for key in get_keys_for_attributes(attributes)
        },
    )
    return join_lookups(
        facts, *lookups.values(), spread_by=spread_by, hot_keys_from=hot_keys_from
    )


def open_view(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a view over the tables that ``VIEW_INPUTS`` lists for it. Nothing is read until it is queried."""
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(view_definitions(lambda table: f"{{{table}}}")[name], **tables)


def view_definitions(resolve_table: Callable[[str], str]) -> dict[str, str]:
    """Return SQL for both views that stays correct and handles skew as the underlying data changes.

    ``vw_recalls_analysis`` has each recall with its geography, origin, severity, reason, product, company and date
    attributes. ``vw_health_impact_analysis`` has each outbreak with the date attributes of its month's first day.
    """
    fact_table, projections, joins = (
        resolve_table("fact_recalls"),
        {name: f"fact.{name}" for name in RECALLS_VIEW_COLUMNS},
        [],
    )
    for key, attributes in ATTRIBUTES_BY_KEY.items():
        selected_attrs = {
            name: column for name, column in attributes.items() if name in projections
        }
        joins.append(
            _dimension_join_sql(key, selected_attrs, fact_table, resolve_table)
        )
        projections |= {name: f"by_{key}.{name}" for name in selected_attrs}
    outbreak_table = resolve_table("fact_health_impact")
    date_columns = ", ".join(_OUTBREAK_DATE_ATTRIBUTES)
    date_join = _dimension_join_sql(
        "DateKey",
        _identity_mapping(*_OUTBREAK_DATE_ATTRIBUTES),
        outbreak_table,
        resolve_table,
    )
    # The date dimension has a fixed size, so broadcast it to avoid shuffling the wide fact rows.
    hint = "/*+ BROADCAST(by_DateKey) */"
    return {
        RECALLS_VIEW: f"SELECT {hint} {', '.join(projections.values())} FROM {fact_table} fact {' '.join(joins)}",
        HEALTH_VIEW: f"SELECT fact.* EXCEPT (DateKey), {date_columns} FROM {outbreak_table} fact {date_join}",
    }


def _dimension_join_sql(
    key: str,
    attributes: Mapping[str, str],
    fact_table: str,
    resolve_table: Callable[[str], str],
) -> str:
    """Build a dimension's LEFT JOIN. Grouping by the join key proves it unique, so Spark can eliminate an unused join."""
    dimension = DIMENSION_BY_KEY[key]
    alias = f"by_{key}"
    dimension_sql = f"SELECT *, {get_primary_key(dimension)} AS member FROM {resolve_table(dimension)}"
    join_keys = "member"
    condition = f"{alias}.member = fact.{key}"
    if key in GROWING_DIMENSION_KEYS:
        bucket_counts_sql = f"SELECT *, {_salt_bucket_count_sql('member', key, fact_table)} AS slices FROM ({dimension_sql})"
        dimension_sql = f"SELECT *, explode(sequence(0, slices - 1)) AS slice FROM ({bucket_counts_sql})"
        join_keys += ", slice"
        condition += f" AND {alias}.slice = pmod(fact.RecallKey, {_salt_bucket_count_sql(f'fact.{key}', key, fact_table)})"
    aggregations = ", ".join(
        f"any_value({column}) AS {name}" for name, column in attributes.items()
    )
    return f"LEFT JOIN (SELECT {join_keys}, {aggregations} FROM ({dimension_sql}) GROUP BY {join_keys}) {alias} ON {condition}"


def _salt_bucket_count_sql(key_expr: str, key: str, fact_table: str) -> str:
    """Return SQL for the number of salt buckets of a key value. Key 1 alone accounts for about half of the facts."""
    hot_keys_sql = f"""SELECT {key}, ceil(count(*) / {SLICE_ROWS}) AS slices FROM {fact_table} WHERE {key} IS NOT NULL
        GROUP BY {key} HAVING slices > 1 ORDER BY slices DESC, {key} LIMIT {MAX_HOT_KEYS}"""
    bucket_map_sql = f"(SELECT map_from_entries(collect_list(struct({key}, slices))) FROM ({hot_keys_sql}))"
    return f"coalesce(try_element_at({bucket_map_sql}, {key_expr}), 1)"
