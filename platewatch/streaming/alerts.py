"""Streaming alerts for Class I recalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewatch.operators.picking import first_rows
from platewatch.plans.alerts import IS_CLASS_I, AlertTable, NotifiedSet
from platewatch.sources.feeds import Feeds
from platewatch.sources.pages import HAS_RECALL_NUMBER
from platewatch.sources.schemas import ENFORCEMENT_SCHEMA
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder
from platewatch.streaming.arrivals import replay_as_stream
from platewatch.streaming.sinks import process_available_batches


def alert_on_arrival(
    enforcement: DataFrame, feeds: Feeds, output_dir: str
) -> DataFrame:
    """Raise one alert per Class I recall number not already notified or alerted, and return all alerts."""
    notified = NotifiedSet(
        files.join_path(output_dir, "state"), feeds.read("notified_recalls")
    )
    table = AlertTable(feeds.spark, files.join_path(output_dir, "alerts"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.raise_new(first_rows(batch_df, ["recall_number"], ["row_id"]), notified)

    process_available_batches(
        enforcement.filter(f"{IS_CLASS_I} AND {HAS_RECALL_NUMBER}").select(
            "row_id", *ENFORCEMENT_SCHEMA
        ),
        output_dir,
        process_batch,
    )
    notified.catch_up(table)
    return table.read()


def stream_class1_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the enforcement feed as a stream and return the Class I alerts."""
    feeds = Feeds(spark, data_dir)
    return alert_on_arrival(
        replay_as_stream(feeds, "fda_enforcement"),
        feeds,
        make_scratch_folder(spark, "alerts"),
    )
