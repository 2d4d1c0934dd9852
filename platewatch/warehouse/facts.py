"""Builders for the fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from platewatch.functions.columns import with_exprs, named, select_exprs, union_all
from platewatch.functions.dates import date_key
from platewatch.operators.lookup import Lookup, join_lookups, replace_known_keys
from platewatch.operators.numbering import number_by_position, with_row_numbers
from platewatch.staging.recalls import FEED_ORDER
from platewatch.storage.scratch import releasing_shuffles, materialize_compact
from platewatch.taxonomy.reasons import LEVELS
from platewatch.warehouse.calendar import calendar_day
from platewatch.warehouse.dimensions import CLASS, ORIGIN, PLACE, UNKNOWN_KEY
from platewatch.warehouse.schemas import (
    DIMENSION_BY_KEY,
    conform_to_schema,
    get_primary_key,
)

# Foreign key of the recall facts -> {dimension natural key column: expression over the staged recalls}.
NATURAL_KEYS_BY_FOREIGN_KEY = {
    "GeographyKey": {"NaturalKey": PLACE},
    "OriginGeographyKey": {"NaturalKey": ORIGIN},
    "ClassificationKey": {"NaturalKey": CLASS},
    "ProductKey": {"Source": "Source", "ProductText": "ProductText"},
    "CompanyKey": {"CompanyName": "Firm"},
}
# Non-nullable foreign keys. The origin key is excluded because a recall's origin may be unknown.
REQUIRED_KEYS = ("GeographyKey", "ClassificationKey", "ProductKey", "CompanyKey")

# The FSIS meat feed is incomplete from the first of these years on, so the agency's published totals are used instead.
PUBLISHED_MEAT_YEARS = (2022, 2023, 2024)
SUMMARY_YEARS = range(2012, 2026)
SUMMARY_INPUTS = ("RecallID", "RecallDate", "Source", *LEVELS)


def build_dimension_lookup(
    dimension: DataFrame, key: str, member_count: int | None = None
) -> Lookup:
    """Build the natural-to-surrogate key lookup for the foreign key ``key``."""
    primary_key = get_primary_key(DIMENSION_BY_KEY[key])
    join_keys = {
        f"_{key}_{column}": column for column in NATURAL_KEYS_BY_FOREIGN_KEY[key]
    }
    # A firm or country literally named 'Unknown' must not also match the placeholder member.
    members = dimension.filter(f"{primary_key} <> {UNKNOWN_KEY}")
    return Lookup(
        select_exprs(members, **join_keys, **{key: primary_key}),
        list(join_keys),
        member_count,
    )


def with_dimension_keys(
    recalls: DataFrame, lookups: Mapping[str, Lookup], default_key: int
) -> DataFrame:
    """Add dimension foreign keys to staged recalls, using ``default_key`` for unmatched required keys."""
    if not lookups:
        return recalls
    join_keys = {
        name: sql
        for key in lookups
        for name, sql in zip(lookups[key].on, NATURAL_KEYS_BY_FOREIGN_KEY[key].values())
    }
    joined_df = join_lookups(
        select_exprs(recalls, "*", **join_keys), *lookups.values(), spread_by=FEED_ORDER
    ).drop(*join_keys)
    return with_default_keys(joined_df, lookups, default_key)


def with_default_keys(
    recalls: DataFrame, keys: Iterable[str], default_key: int
) -> DataFrame:
    """Fill nulls with ``default_key`` in the required foreign keys among ``keys``."""
    return with_exprs(
        recalls,
        **{
            key: f"coalesce({key}, {default_key})"
            for key in keys
            if key in REQUIRED_KEYS
        },
    )


def keys_by_position(recalls: DataFrame, key: str, lookup: Lookup) -> DataFrame:
    """Return the feed order and ``key`` of recalls with a natural key. The dimension must be built from these recalls.

    The result is materialized so that the join's shuffle files are released before the recalls are shuffled.
    """
    natural_keys = select_exprs(
        recalls,
        *FEED_ORDER,
        **dict(zip(lookup.on, NATURAL_KEYS_BY_FOREIGN_KEY[key].values())),
    )
    # Unlike ``dropna``, this predicate is pushed down to the scan, which then skips feeds without this natural key.
    has_natural_key = " AND ".join(f"{column} IS NOT NULL" for column in lookup.on)
    surrogate_keys = replace_known_keys(
        natural_keys.filter(has_natural_key), lookup, spread_by=FEED_ORDER
    )
    return materialize_compact(surrogate_keys.sortWithinPartitions(*FEED_ORDER), "keys")


def with_health_impact_key(outbreaks: DataFrame) -> DataFrame:
    """Add ``HealthImpactKey`` to staged outbreaks."""
    return number_by_position(outbreaks, "HealthImpactKey", ["RowId"])


def build_health_impact(keyed_outbreaks: DataFrame) -> DataFrame:
    """Build ``fact_health_impact`` from keyed outbreaks, deriving a missing ``OutbreakID`` from the surrogate key."""
    outbreaks_with_ids = with_exprs(
        keyed_outbreaks,
        OutbreakID="coalesce(OutbreakID, concat('CDC-', HealthImpactKey))",
    )
    return conform_to_schema(outbreaks_with_ids, "fact_health_impact")


def with_report_date_key(reports: DataFrame) -> DataFrame:
    """Add ``DateKey`` to staged consumer reports; it is null for dates outside the date dimension."""
    return with_exprs(
        with_exprs(reports, _day=calendar_day("ReportDate")), DateKey=date_key("_day")
    ).drop("_day")


def build_adverse_events(reports: DataFrame) -> DataFrame:
    """Build ``fact_adverse_events`` from staged consumer reports, which have no sort key for row numbering."""
    return conform_to_schema(
        with_report_date_key(with_row_numbers(reports, "AdverseEventKey", wide=True)),
        "fact_adverse_events",
    )


def build_yearly_summary(recall_facts: DataFrame, meat_totals: DataFrame) -> DataFrame:
    """Build ``fact_yearly_summary``: distinct recall counts per year, source and reason.

    Surrogate keys are assigned before filtering to ``SUMMARY_YEARS``, so they stay stable if the range is extended.
    """
    grain = ["Year", "Source", *LEVELS]
    is_included = f"""Year IS NOT NULL AND RecallSubgroup IS NOT NULL
        AND NOT (Source = 'FSIS' AND Year >= {PUBLISHED_MEAT_YEARS[0]})"""
    # Wrapping the predicate in an aggregate prevents pushdown into the plan of facts that are not yet materialized.
    aggregations = named(
        RecallCount="count(DISTINCT RecallID)", IsKept=f"bool_or({is_included})"
    )
    counts = (
        with_exprs(recall_facts, Year="year(RecallDate)")
        .groupBy(*grain)
        .agg(*aggregations)
        .filter("IsKept")
    )
    published_totals = with_exprs(
        meat_totals, Source="'FSIS'", **dict.fromkeys(LEVELS, "'Summary Only'")
    )
    with releasing_shuffles(recall_facts.sparkSession):
        keyed_df = with_row_numbers(
            union_all([counts, published_totals]), "YearlySummaryKey", grain
        )
    return conform_to_schema(
        keyed_df.filter(f"Year BETWEEN {SUMMARY_YEARS[0]} AND {SUMMARY_YEARS[-1]}"),
        "fact_yearly_summary",
    )
