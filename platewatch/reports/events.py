"""Reports on individual recalls and recall events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from platewatch.functions.columns import named
from platewatch.reports.measures import RECALLS
from platewatch.warehouse.model import open_warehouse


def recent_recalls_10(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest recalls with all their attributes."""
    return (
        open_warehouse(spark, data_dir)
        .newest_recalls(limit)
        .orderBy(desc_nulls_last("RecallDate"), "RecallKey")
    )


def recall_events_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recalls by event, so that sources with one row per product or hazard are comparable."""
    counts = open_warehouse(spark, data_dir).recall_counts(
        "Source",
        "EventID",
        "RecallDate",
        "ProductSource",
        "ProductText",
        "SeverityScore",
        "RecallGroup",
    )
    measures = named(
        RecallCount=RECALLS,
        Products="count(DISTINCT struct(ProductSource, ProductText))",
        FirstDate="min(RecallDate)",
        MaxSeverityScore="max(SeverityScore)",
        RecallGroups="array_join(sort_array(collect_set(RecallGroup)), ', ')",
    )
    return (
        counts.filter("EventID IS NOT NULL").groupBy("Source", "EventID").agg(*measures)
    )
