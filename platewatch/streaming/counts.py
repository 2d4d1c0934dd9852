"""Streaming aggregations for dashboards and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import (
    with_pushdown_barrier,
    with_exprs,
    named,
    select_exprs,
)
from platewatch.quality.warehouse_checks import missing_status
from platewatch.sources.feeds import Feeds
from platewatch.sources.pages import HAS_RECALL_NUMBER
from platewatch.sources.schemas import texts
from platewatch.staging.adverse import stage_adverse_reports
from platewatch.staging.us import FDA_RECALL_DATE, stage_fda
from platewatch.storage.scratch import make_scratch_folder
from platewatch.streaming.arrivals import deduplicate_stream, replay_as_stream
from platewatch.streaming.sinks import (
    count_table,
    process_available_batches,
    output_table,
)
from platewatch.taxonomy.reasons import classify_reasons
from platewatch.warehouse.facts import with_report_date_key

_MONTH_KEYS = {"Year": "int", "Month": "int"}
REASON_COUNTS = count_table(
    {**_MONTH_KEYS, **texts("RecallCategory", "RecallGroup")},
    ["RecallCount", "ClassI_Count"],
)

_REPORT_MEASURES = {
    "Reports": "true",
    "Hospitalizations": "HasHospitalization",
    "Deaths": "HasDeath",
}
REPORT_COUNTS = count_table(
    {**_MONTH_KEYS, **texts("ProductType")}, list(_REPORT_MEASURES)
)

WEEKLY_QUALITY_SCHEMA = {
    "WeekStart": "date",
    **dict.fromkeys(("Records", "MissingNumbers", "MissingDates"), "bigint"),
    "Status": "string",
}


def count_reasons_on_arrival(
    enforcement: DataFrame, feeds: Feeds, output_dir: str
) -> DataFrame:
    """Classify incoming food recalls, then update and return the monthly counts by reason."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = with_exprs(
            classify_reasons(batch_df, feeds.keyword_rules),
            Year="year(RecallDate)",
            Month="month(RecallDate)",
            RecallCount="1L",
            ClassI_Count="if(Classification = 'Class I', 1L, 0L)",
        )
        REASON_COUNTS.merge(output_dir, increments, batch_id)

    valid_df = with_pushdown_barrier(stage_fda(enforcement), "RecallDate").filter(
        "RecallDate IS NOT NULL"
    )
    process_available_batches(
        valid_df.select("RecallDate", "Classification", "ReasonForRecall"),
        output_dir,
        process_batch,
    )
    return REASON_COUNTS.read(feeds.spark, output_dir)


def count_reports_on_arrival(
    reports: DataFrame, feeds: Feeds, output_dir: str
) -> DataFrame:
    """Deduplicate incoming consumer reports, then update and return the monthly counts."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = with_exprs(
            batch_df,
            **{name: f"if(Measure = '{name}', 1L, 0L)" for name in _REPORT_MEASURES},
        )
        REPORT_COUNTS.merge(output_dir, increments, batch_id)

    staged_df = with_pushdown_barrier(
        with_report_date_key(stage_adverse_reports(reports, feeds.code_maps)), "DateKey"
    )
    # Deduplicate per measure, because a later copy of a report may add an outcome that the first one lacked.
    measure_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in _REPORT_MEASURES.items()
    )
    report_measures = select_exprs(
        staged_df.filter("ReportNumber IS NOT NULL AND DateKey IS NOT NULL"),
        "ReportNumber",
        "ProductType",
        *_MONTH_KEYS,
        Measure=f"explode(array({measure_exprs}))",
    )
    process_available_batches(
        deduplicate_stream(report_measures.filter("Measure IS NOT NULL")),
        output_dir,
        process_batch,
    )
    return REPORT_COUNTS.read(feeds.spark, output_dir)


def check_weeks_on_arrival(enforcement: DataFrame, output_dir: str) -> DataFrame:
    """Update and return the counts of records missing a recall number or date, by ingestion week."""
    metrics = named(
        Records="count(*)",
        MissingNumbers=f"count_if(NOT {HAS_RECALL_NUMBER})",
        MissingDates=f"count_if({FDA_RECALL_DATE} IS NULL)",
    )
    weekly_counts = enforcement.groupBy(
        *named(WeekStart="date_sub(date(landed_at), weekday(landed_at))")
    ).agg(*metrics)
    quality_df = with_exprs(
        weekly_counts,
        Status=missing_status("greatest(MissingNumbers, MissingDates)", "Records"),
    )
    table = output_table(enforcement.sparkSession, output_dir, WEEKLY_QUALITY_SCHEMA)
    process_available_batches(
        quality_df,
        output_dir,
        lambda batch_df, _batch_id: table.replace(batch_df),
        "complete",
    )
    return table.read()


def stream_monthly_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the enforcement feed as a stream and return monthly recall counts by reason."""
    feeds = Feeds(spark, data_dir)
    return count_reasons_on_arrival(
        replay_as_stream(feeds, "fda_enforcement"),
        feeds,
        make_scratch_folder(spark, "reasons"),
    )


def stream_adverse_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the adverse reports feed as a stream and return monthly counts of distinct consumer reports."""
    feeds = Feeds(spark, data_dir)
    return count_reports_on_arrival(
        replay_as_stream(feeds, "adverse_reports"),
        feeds,
        make_scratch_folder(spark, "reports"),
    )


def stream_weekly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the enforcement feed as a stream and return weekly completeness metrics."""
    enforcement = replay_as_stream(Feeds(spark, data_dir), "fda_enforcement")
    return check_weeks_on_arrival(enforcement, make_scratch_folder(spark, "weeks"))
