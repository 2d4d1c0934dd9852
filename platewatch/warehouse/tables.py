"""Standalone queries for the gold tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs
from platewatch.sources.feeds import Feeds
from platewatch.warehouse.dimensions import UNKNOWN_KEY
from platewatch.warehouse.facts import REQUIRED_KEYS
from platewatch.warehouse.model import DerivedWarehouse, open_warehouse
from platewatch.warehouse.views import HEALTH_VIEW, RECALLS_VIEW


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return US states and countries with their regions, a role-playing dimension for recall location and origin."""
    return open_warehouse(spark, data_dir).table("dim_geography")


def dim_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's classifications mapped to a common severity scale."""
    return open_warehouse(spark, data_dir).table("dim_classification")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distinct products with name, category and type."""
    return open_warehouse(spark, data_dir).table("dim_product")


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recalling firms, each with its first reported location."""
    return open_warehouse(spark, data_dir).table("dim_company")


def fact_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recall with a sequential surrogate key, its dimension keys and its reason classification."""
    return open_warehouse(spark, data_dir).table("fact_recalls")


def fact_recalls_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recall fact keys in strict mode, where missing values reference an 'Unknown' member."""
    warehouse = DerivedWarehouse(Feeds(spark, data_dir), strict=True)
    keys_df = warehouse.table("fact_recalls", "RecallKey", "Source", *REQUIRED_KEYS)
    return with_exprs(
        keys_df,
        UnknownKeys=" + ".join(
            f"CAST({key} = {UNKNOWN_KEY} AS INT)" for key in REQUIRED_KEYS
        ),
    )


def fact_health_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food-borne outbreaks from the latest snapshot."""
    return open_warehouse(spark, data_dir).table("fact_health_impact")


def view_recalls_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalised recalls, which SQL can afterwards read as ``vw_recalls_analysis``."""
    open_warehouse(spark, data_dir).recalls_view().createOrReplaceTempView(RECALLS_VIEW)
    return spark.table(RECALLS_VIEW)


def view_health_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the denormalised outbreaks as the temp view ``vw_health_impact_analysis`` and return it."""
    open_warehouse(spark, data_dir).health_view().createOrReplaceTempView(HEALTH_VIEW)
    return spark.table(HEALTH_VIEW)
