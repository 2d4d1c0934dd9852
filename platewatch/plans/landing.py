"""Land the feeds in their source file formats."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import named, union_all
from platewatch.functions.numbers import sum_or_zero
from platewatch.sources.feeds import Feeds
from platewatch.sources.formats import SOURCE_FORMATS
from platewatch.sources.schemas import FEED_SCHEMAS
from platewatch.storage import files
from platewatch.storage.scratch import make_scratch_folder


def text_control_metrics(df: DataFrame) -> dict[str, str]:
    """Return per-row expressions for the null count and total length of string columns, used to detect data loss."""
    string_columns = [
        column for column, data_type in df.dtypes if data_type == "string"
    ]
    return {
        "NullTexts": " + ".join(f"nvl2({column}, 0L, 1L)" for column in string_columns),
        "TextLength": " + ".join(
            f"coalesce(length({column}), 0L)" for column in string_columns
        ),
    }


def _control_totals(df: DataFrame, feed: str) -> DataFrame:
    totals = {
        name: sum_or_zero(metric_expr)
        for name, metric_expr in text_control_metrics(df).items()
    }
    return df.agg(*named(Feed=f"'{feed}'", RowsRead="count(*)", **totals))


def land_feeds(spark: SparkSession, input_dir: str, raw_dir: str) -> DataFrame:
    """Write one directory of JSON or CSV files per feed, then read them back and return control totals."""
    feeds = Feeds(spark, input_dir)

    def land_feed(feed: str) -> DataFrame:
        file_format = SOURCE_FORMATS[feed]
        feed_dir = files.join_path(raw_dir, feed)
        file_format.write(feeds.read(feed), feed_dir)
        return _control_totals(
            file_format.read(spark, feed_dir, FEED_SCHEMAS[feed]), feed
        )

    return union_all(
        run_concurrently(
            spark, {feed: partial(land_feed, feed) for feed in SOURCE_FORMATS}
        ).values()
    )


def raw_feeds_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's row count, null count and text length after a round trip through its source format."""
    return land_feeds(spark, data_dir, make_scratch_folder(spark, "raw"))
