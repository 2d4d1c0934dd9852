"""Access to the feeds in a job's input directory."""

from __future__ import annotations

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import LazyResult
from platewatch.operators.code_maps import CodeMaps
from platewatch.operators.keywords import KeywordRules
from platewatch.sources.downloads import read_download
from platewatch.sources.formats import SOURCE_FORMATS
from platewatch.sources.schemas import FEED_SCHEMAS
from platewatch.staging.widths import DECLARED_WIDTHS, TextWidths
from platewatch.storage import files
from platewatch.storage.tables import empty_table, read_table

log = logging.getLogger(__name__)

# The warehouse is usable without these feeds, so a missing one only logs a warning.
OPTIONAL_FEEDS = frozenset(
    {
        "rasff_hist",
        "rasff_current",
        "uk_alerts",
        "cdc_outbreaks",
        "fsis_sheets",
        "notified_recalls",
    }
)

_SMALL_FEED_BYTES = 8 << 20
_MIN_BYTES_PER_CORE = 32 << 20


class Feeds:
    """Reader for a directory that stores each feed as ``NAME.parquet`` or in the agency's format under ``NAME``.

    ``widths`` sets the maximum lengths of staged text columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str, widths: TextWidths = DECLARED_WIDTHS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.widths = widths
        self._paths_read: set[str] = set()
        self._downloads = {
            name: LazyResult(
                partial(read_download, spark, files.join_path(folder, name), name)
            )
            for name in SOURCE_FORMATS
        }

    def parquet_path(self, name: str) -> str:
        """Return the expected Parquet path of a feed."""
        return files.join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a feed with its declared schema."""
        schema = FEED_SCHEMAS[name]
        if files.exists(self.spark, self.parquet_path(name)):
            self._paths_read.add(self.parquet_path(name))
            return read_table(self.spark, self.parquet_path(name), schema)
        if name in SOURCE_FORMATS and files.exists(
            self.spark, files.join_path(self.folder, name)
        ):
            return self._downloads[name]()
        if name not in OPTIONAL_FEEDS:
            raise FileNotFoundError(f"{self.folder} lacks the feed {name}")
        log.warning("%s lacks the feed %s; it counts as empty", self.folder, name)
        return empty_table(self.spark, schema)

    def spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition mid-sized feed data across all cores before expensive per-row work.

        A Parquet row group is read by one task, so a mid-sized input would leave most cores idle. A small
        input is not worth a shuffle and a large one already has enough partitions.
        """
        cores = self.spark.sparkContext.defaultParallelism
        input_bytes = sum(
            files.size(self.spark, path) for path in tuple(self._paths_read)
        )
        return (
            df.repartition(cores, key)
            if _SMALL_FEED_BYTES < input_bytes < cores * _MIN_BYTES_PER_CORE
            else df
        )

    @cached_property
    def code_maps(self) -> CodeMaps:
        """Code lookup tables from the ``code_maps`` feed."""
        return CodeMaps(self.read("code_maps"))

    @cached_property
    def keyword_rules(self) -> KeywordRules:
        """Keyword matching rules from the ``keyword_rules`` feed."""
        return KeywordRules(self.read("keyword_rules"))
