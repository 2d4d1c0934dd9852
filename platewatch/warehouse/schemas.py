"""Schemas of the gold tables and their foreign key relationships. A table's first column is its primary key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from platewatch.functions.columns import select_exprs
from platewatch.sources.schemas import texts
from platewatch.staging.adverse import OUTCOME_FLAGS
from platewatch.storage.tables import Schema


def _int_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "int")


GOLD_SCHEMAS: dict[str, Schema] = {
    "dim_date": {
        "DateKey": "int",
        "Date": "string",
        **_int_columns("Year", "FiscalYear", "Quarter", "FiscalQuarter", "Month"),
        "MonthName": "string",
        **_int_columns("Day", "DayOfWeek"),
        "DayName": "string",
        "WeekOfYear": "int",
    },
    "dim_geography": {
        "GeographyKey": "int",
        **texts("NaturalKey", "Country", "CountryCode", "State", "Region"),
        "IsEUMember": "boolean",
        "IsEFTA": "boolean",
    },
    "dim_classification": {
        "ClassificationKey": "int",
        **texts("NaturalKey", "Source", "OriginalClassification", "USAClassLevel"),
        **texts("NotificationType", "RiskDecision", "SeverityLevel"),
        "SeverityScore": "int",
        "IsPublicHealthAlert": "boolean",
    },
    "dim_product": {
        "ProductKey": "int",
        **texts(
            "Source", "ProductText", "ProductName", "ProductCategory", "ProductType"
        ),
    },
    "dim_company": {
        "CompanyKey": "int",
        **texts("CompanyName", "City", "State", "Country"),
        "EstablishmentNumber": "int",
    },
    "fact_recalls": {
        "RecallKey": "bigint",
        **texts("RecallID", "EventID"),
        "RecallDate": "date",
        "Source": "string",
        **_int_columns(
            "GeographyKey",
            "OriginGeographyKey",
            "ClassificationKey",
            "ProductKey",
            "CompanyKey",
            "DateKey",
        ),
        **texts("ReasonForRecall", "RecallCategory", "RecallGroup", "RecallSubgroup"),
        **texts("DistributionScope", "ActionTaken"),
        **_int_columns("Illnesses", "Hospitalizations", "Deaths"),
    },
    "fact_health_impact": {
        "HealthImpactKey": "bigint",
        "OutbreakID": "string",
        **_int_columns("Year", "Month", "DateKey"),
        "State": "string",
        **_int_columns("Illnesses", "Hospitalizations", "Deaths"),
        **texts(
            "Pathogen",
            "Serotype",
            "FoodVehicle",
            "IFSACCategory",
            "Setting",
            "PrimaryMode",
        ),
    },
    "fact_yearly_summary": {
        **_int_columns("YearlySummaryKey", "Year"),
        **texts("Source", "RecallCategory", "RecallGroup", "RecallSubgroup"),
        "RecallCount": "bigint",
        "PoundsRecalled": "bigint",
    },
    "fact_fsis_species": {
        **_int_columns("FsisSpeciesKey", "Year"),
        "Species": "string",
        "RecallCount": "bigint",
        "PoundsRecalled": "bigint",
    },
    "fact_adverse_events": {
        "AdverseEventKey": "bigint",
        "ReportNumber": "string",
        **_int_columns("DateKey", "Year", "Month"),
        **texts("IndustryCode", "IndustryCategory", "ProductType", "ProductName"),
        "ConsumerAge": "int",
        "ConsumerGender": "string",
        **dict.fromkeys(OUTCOME_FLAGS, "boolean"),
        **_int_columns("ReactionCount", "OutcomeCount"),
    },
}

GOLD_TABLES = tuple(GOLD_SCHEMAS)
DIMENSIONS = tuple(name for name in GOLD_TABLES if name.startswith("dim_"))
STAR_TABLES = (*DIMENSIONS, "fact_recalls", "fact_health_impact")


class Relationship(NamedTuple):
    """A foreign key from a fact table to a dimension."""

    fact: str
    column: str
    dimension: str


RELATIONSHIPS = (
    Relationship("fact_recalls", "GeographyKey", "dim_geography"),
    Relationship("fact_recalls", "OriginGeographyKey", "dim_geography"),
    Relationship("fact_recalls", "ClassificationKey", "dim_classification"),
    Relationship("fact_recalls", "ProductKey", "dim_product"),
    Relationship("fact_recalls", "CompanyKey", "dim_company"),
    Relationship("fact_recalls", "DateKey", "dim_date"),
    Relationship("fact_health_impact", "DateKey", "dim_date"),
    Relationship("fact_adverse_events", "DateKey", "dim_date"),
)

DIMENSION_BY_KEY = {
    relationship.column: relationship.dimension for relationship in RELATIONSHIPS
}
# The dimensions these keys reference grow with the feeds, so their joins may require a shuffle.
GROWING_DIMENSION_KEYS = ("ProductKey", "CompanyKey")


def get_primary_key(table: str) -> str:
    """Return the name of a gold table's primary key column."""
    return next(iter(GOLD_SCHEMAS[table]))


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match a gold table's schema, filling missing columns with null.

    A value that does not fit its type fails the job, with or without ANSI mode, rather than silently overflowing.
    """
    actual_types = dict(df.dtypes)

    def cast_expr(name: str, data_type: str) -> str:
        if name not in actual_types:
            return f"CAST(NULL AS {data_type})"
        if actual_types[name] == data_type:
            return name
        error_expr = f"raise_error(concat('{table}.{name} is declared {data_type} and cannot hold ', {name}))"
        return f"CASE WHEN {name} IS NOT NULL THEN coalesce(try_cast({name} AS {data_type}), {error_expr}) END"

    return select_exprs(
        df,
        **{
            name: cast_expr(name, data_type)
            for name, data_type in GOLD_SCHEMAS[table].items()
        },
    )
