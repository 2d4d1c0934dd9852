"""Streaming job entry points. ``input_dir`` contains the configuration and the already notified recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.sources.feeds import Feeds
from platewatch.streaming.alerts import alert_on_arrival
from platewatch.streaming.arrivals import read_landing_stream
from platewatch.streaming.counts import (
    check_weeks_on_arrival,
    count_reasons_on_arrival,
    count_reports_on_arrival,
)
from platewatch.streaming.pages import ingest_on_arrival

MAX_FILES_PER_BATCH = 1000


def follow_alerts(
    spark: SparkSession,
    landing_dir: str,
    input_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Raise alerts for Class I recalls in new enforcement files."""
    stream = read_landing_stream(spark, landing_dir, "fda_enforcement", batch_files)
    return alert_on_arrival(stream, Feeds(spark, input_dir), output_dir)


def follow_pages(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Merge new API pages into the clean enforcement table."""
    return ingest_on_arrival(
        read_landing_stream(spark, landing_dir, "fda_pages", batch_files), output_dir
    )


def follow_reasons(
    spark: SparkSession,
    landing_dir: str,
    input_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Update the monthly recall counts by reason from new enforcement files."""
    stream = read_landing_stream(spark, landing_dir, "fda_enforcement", batch_files)
    return count_reasons_on_arrival(stream, Feeds(spark, input_dir), output_dir)


def follow_reports(
    spark: SparkSession,
    landing_dir: str,
    input_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Update the monthly consumer report counts from new adverse report files."""
    stream = read_landing_stream(spark, landing_dir, "adverse_reports", batch_files)
    return count_reports_on_arrival(stream, Feeds(spark, input_dir), output_dir)


def follow_quality(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Update the weekly completeness metrics from new enforcement files."""
    return check_weeks_on_arrival(
        read_landing_stream(spark, landing_dir, "fda_enforcement", batch_files),
        output_dir,
    )
