"""Recall counts by dimension attributes, computed directly from the staged recalls.

Count-only reports need no surrogate keys. Recalls are pre-aggregated in one pass by the input columns of the
requested attributes, and all later steps run on those counts. The results match the star schema, where a
recall with no dimension member defaults to the dimension's first member. When dimension attributes are
requested at recall or event grain, pre-aggregation saves little, so each recall keeps its own row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, first, when

from platewatch.functions.columns import (
    with_pushdown_barrier,
    with_exprs,
    literal,
    named,
    select_exprs,
)
from platewatch.sources.feeds import Feeds
from platewatch.staging.countries import with_region
from platewatch.staging.recalls import FEED_ORDER, IS_US_SOURCE, with_countries
from platewatch.storage.scratch import checkpoint
from platewatch.taxonomy.products import with_product_category, with_product_type
from platewatch.taxonomy.reasons import LEVELS, classify_reasons
from platewatch.taxonomy.severity import with_severity
from platewatch.warehouse.calendar import date_attributes, calendar_day
from platewatch.warehouse.dimensions import CLASS
from platewatch.warehouse.views import ATTRIBUTES_BY_KEY


class AttributeGroup(NamedTuple):
    """Attributes of one dimension, their input columns, and the SQL predicate for recalls that have them."""

    attributes: tuple[str, ...]
    inputs: tuple[str, ...]
    is_named: str


_PRODUCT_NATURAL_KEY = ("ProductSource", "ProductText")

PLACE = AttributeGroup(
    ("Country", "State", "Region"),
    ("Source", "CountryText", "State"),
    "Country IS NOT NULL",
)
SEVERITY = AttributeGroup(
    ("USAClassLevel", "SeverityLevel", "SeverityScore"),
    ("Source", "Classification", "RiskDecision"),
    f"{CLASS} IS NOT NULL",
)
PRODUCT = AttributeGroup(
    _PRODUCT_NATURAL_KEY, _PRODUCT_NATURAL_KEY, "ProductText IS NOT NULL"
)
PRODUCT_CATEGORY = AttributeGroup(
    ("ProductCategory",),
    (*_PRODUCT_NATURAL_KEY, "ProductCategory"),
    "ProductText IS NOT NULL",
)
COMPANY = AttributeGroup(("CompanyName",), ("CompanyName",), "CompanyName IS NOT NULL")
COMPANY_SITE = AttributeGroup(
    ("CompanyState",), ("CompanyName", "CompanyState"), "CompanyName IS NOT NULL"
)
ATTRIBUTE_GROUPS = (PLACE, SEVERITY, PRODUCT, PRODUCT_CATEGORY, COMPANY, COMPANY_SITE)
# These groups use a window partitioned by dimension member, so they need pre-aggregation to keep partitions small.
_FIRST_REPORTED_GROUPS = (PRODUCT_CATEGORY, COMPANY_SITE)

_DATE_ATTRIBUTES = tuple(ATTRIBUTES_BY_KEY["DateKey"])
_STAGED_NAMES = {
    "ProductSource": "Source",
    "CompanyName": "Firm",
    "CompanyState": "State",
}
# Attributes that can be derived from a single recall row, mapped to their input columns.
_FACT_ATTRIBUTES = {
    **{
        name: name
        for name in (
            "Source",
            "RecallID",
            "EventID",
            "RecallDate",
            "ReasonForRecall",
            *_DATE_ATTRIBUTES,
        )
    },
    **dict.fromkeys(LEVELS, "ReasonForRecall"),
    "OriginCountry": "OriginText",
}
# High-cardinality columns: few recalls share both one of these and their dimension members.
_IDENTIFIERS = ("RecallID", "EventID")
# The default geography member is the first US state or, if there is none, the USA as a whole.
_NATIONWIDE = {"Country": "United States", "Region": "USA"}

COUNTABLE_ATTRIBUTES = frozenset(
    {
        *_FACT_ATTRIBUTES,
        *LEVELS,
        "ProductType",
        *(name for group in ATTRIBUTE_GROUPS for name in group.attributes),
    }
)


def count_directly(
    recalls: DataFrame, feeds: Feeds, attributes: Sequence[str]
) -> DataFrame:
    """Return ``Recalls`` counts by a subset of ``COUNTABLE_ATTRIBUTES``; one combination may span several rows."""
    required = (
        {*attributes, "ProductCategory", "ProductText"}
        if "ProductType" in attributes
        else set(attributes)
    )
    groups = [
        group for group in ATTRIBUTE_GROUPS if not required.isdisjoint(group.attributes)
    ]
    grain = {name for group in groups for name in group.inputs} | {
        _FACT_ATTRIBUTES[name] for name in required & _FACT_ATTRIBUTES.keys()
    }

    df = _with_derived_columns(recalls, feeds, grain)
    if not groups:
        counts = df.groupBy(*sorted(grain)).agg(*named(Recalls="count(*)"))
    elif grain.isdisjoint(_IDENTIFIERS) or any(
        group in _FIRST_REPORTED_GROUPS for group in groups
    ):
        counts = checkpoint(
            df.groupBy("FeedRank", *sorted(grain)).agg(
                *named(Recalls="count(*)", RowId="min(RowId)")
            )
        )
    else:
        # Aggregating here would shuffle the text columns of nearly every recall, and the caller sums the rows anyway.
        counts = checkpoint(select_exprs(df, *FEED_ORDER, *sorted(grain), Recalls="1L"))

    if not grain.isdisjoint(["CountryText", "OriginText"]):
        counts = with_countries(counts, feeds.code_maps)
    if groups:
        counts = _resolve_members(counts, feeds, groups)
    if "ProductType" in required:
        classified_df = with_product_type(counts, feeds.keyword_rules, feeds.code_maps)
        counts = with_exprs(
            classified_df,
            ProductType="CASE WHEN ProductText IS NOT NULL THEN ProductType END",
        )
    if not required.isdisjoint(LEVELS):
        counts = classify_reasons(counts, feeds.keyword_rules)
    nested_df = select_exprs(
        counts, "Recalls", _attributes=f"struct({', '.join(attributes)})"
    )
    return with_pushdown_barrier(nested_df, "_attributes").select(
        "_attributes.*", "Recalls"
    )


def _with_derived_columns(
    recalls: DataFrame, feeds: Feeds, columns: set[str]
) -> DataFrame:
    """Add the requested ``columns`` that are missing from staging or staged under another name."""
    derived_exprs = {
        **_STAGED_NAMES,
        **{name: date_attributes("_day")[name] for name in _DATE_ATTRIBUTES},
    }
    if not columns.isdisjoint(derived_exprs):
        dated_df = select_exprs(recalls, "*", _day=calendar_day("RecallDate"))
        recalls = select_exprs(
            dated_df,
            "*",
            **{name: derived_exprs[name] for name in derived_exprs if name in columns},
        )
    return (
        with_product_category(recalls, feeds.keyword_rules)
        if "ProductCategory" in columns
        else recalls
    )


def _resolve_members(
    counts: DataFrame, feeds: Feeds, groups: Sequence[AttributeGroup]
) -> DataFrame:
    if PLACE in groups:
        counts_with_region = with_region(counts, feeds.code_maps, "Country", "Region")
        counts = with_exprs(
            counts_with_region, Region=f"if({IS_US_SOURCE}, 'USA', Region)"
        )
    if SEVERITY in groups:
        counts = with_severity(counts)
    fallback_columns = _default_member_fallbacks(counts, groups)
    for group in _FIRST_REPORTED_GROUPS:
        if group in groups:
            counts = _with_first_reported_attributes(counts, group)
    return counts.withColumns(fallback_columns)


def _default_member_fallbacks(
    counts: DataFrame, groups: Sequence[AttributeGroup]
) -> dict[str, Column]:
    """Return a column per attribute that falls back to the default member (key 1) when a recall has no member."""

    def default_value_expr(name: str, group: AttributeGroup) -> str:
        predicate = "State IS NOT NULL" if group is PLACE else group.is_named
        first_value = (
            f"min_by({name}, if({predicate}, struct({', '.join(FEED_ORDER)}), NULL))"
        )
        return f"coalesce({first_value}, {literal(_NATIONWIDE.get(name))})"

    group_by_attr = {name: group for group in groups for name in group.attributes}
    defaults = counts.agg(
        *named(
            **{
                name: default_value_expr(name, group)
                for name, group in group_by_attr.items()
            }
        )
    ).first()
    return {
        name: when(expr(group_by_attr[name].is_named), expr(name)).otherwise(
            defaults[name]
        )
        for name in group_by_attr
    }


def _with_first_reported_attributes(
    counts: DataFrame, group: AttributeGroup
) -> DataFrame:
    """Overwrite each dimension member's attributes with the values from its first recall.

    Regardless of a member's recall count, its window partition holds one row per combination of the other attributes.
    Rows with no member each get their own partition.
    """
    partition_keys = [name for name in group.inputs if name not in group.attributes]
    partition_keys.append(expr(f"IF({group.is_named}, NULL, RowId)"))
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*FEED_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return counts.withColumns(
        {name: first(name).over(window) for name in group.attributes}
    )
