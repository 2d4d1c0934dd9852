"""A common warehouse interface over stored gold tables and tables derived on demand from the feeds."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit

from platewatch.concurrency import LazyResult, run_concurrently
from platewatch.functions.columns import with_exprs, named, select_exprs
from platewatch.functions.dates import date_key
from platewatch.operators.lookup import Lookup
from platewatch.operators.numbering import PositionIndex
from platewatch.sources.feeds import Feeds
from platewatch.staging.adverse import stage_adverse_reports
from platewatch.staging.meat_sheets import extract_published_totals, species_by_year
from platewatch.staging.outbreaks import stage_outbreaks
from platewatch.staging.recalls import (
    FEED_ORDER,
    stage_recalls,
    store_recalls,
    with_countries,
)
from platewatch.storage import files
from platewatch.storage.scratch import materialize_compact
from platewatch.storage.tables import empty_table, read_table
from platewatch.taxonomy.reasons import LEVELS, classify_reasons
from platewatch.warehouse import dimensions, facts, views
from platewatch.warehouse.calendar import build_calendar
from platewatch.warehouse.direct_counts import COUNTABLE_ATTRIBUTES, count_directly
from platewatch.warehouse.founders import MEMBER_NAMES_EXPR, founding_recalls
from platewatch.warehouse.schemas import (
    DIMENSION_BY_KEY,
    DIMENSIONS,
    GOLD_SCHEMAS,
    GOLD_TABLES,
    GROWING_DIMENSION_KEYS,
    conform_to_schema,
    get_primary_key,
)

log = logging.getLogger(__name__)

# Each batch of the recall facts runs as a separate job, so cap the batch count and enforce a minimum size.
MAX_PARTITIONS = 4
LEAST_PART_ROWS = 100_000


class Warehouse(ABC):
    """Read interface for reports and data quality checks."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str, *columns: str) -> DataFrame:
        """Return a gold table, optionally projected to ``columns``, which can be much cheaper."""

    def recall_counts(self, *attributes: str) -> DataFrame:
        """Return ``Recalls`` counts by the given fact columns and dimension attributes.

        One combination may span several rows, so callers must sum ``Recalls``. The facts are
        aggregated before they are joined, which keeps the joins small.
        """
        fact_columns = [
            name for name in attributes if name in GOLD_SCHEMAS["fact_recalls"]
        ]
        grain = list(
            dict.fromkeys(fact_columns + views.get_keys_for_attributes(attributes))
        )
        counts = (
            self.table("fact_recalls", *grain)
            .groupBy(*grain)
            .agg(*named(Recalls="count(*)"))
        )
        return views.with_attributes(counts, self.table, attributes, grain).select(
            *attributes, "Recalls"
        )

    def recalls_view(self) -> DataFrame:
        """Return the denormalised recalls view."""
        return self._view(views.RECALLS_VIEW)

    def newest_recalls(self, limit: int) -> DataFrame:
        """Return the latest ``limit`` rows of the recalls view, reading only the dimension members they reference."""
        return self._view_of_few(
            _get_latest_recalls(self.table("fact_recalls"), limit, ["RecallKey"])
        )

    def health_view(self) -> DataFrame:
        """Return the denormalised outbreaks view."""
        return self._view(views.HEALTH_VIEW)

    def _view(self, name: str, **overrides: DataFrame) -> DataFrame:
        base_tables = {
            table: self.table(table)
            for table in views.VIEW_INPUTS[name]
            if table not in overrides
        }
        return views.open_view(name, base_tables | overrides)

    def _view_of_few(self, recall_facts: DataFrame) -> DataFrame:
        arrow_facts = recall_facts.toArrow()
        keys_by_dimension = {name: [] for name in DIMENSIONS}
        for key, dimension in DIMENSION_BY_KEY.items():
            keys_by_dimension[dimension] += arrow_facts[key].drop_null().to_pylist()
        tables = {
            name: self.table(name).filter(col(get_primary_key(name)).isin(keys))
            for name, keys in keys_by_dimension.items()
        }
        return self._view(
            views.RECALLS_VIEW,
            fact_recalls=self.spark.createDataFrame(arrow_facts),
            **tables,
        )


class StoredWarehouse(Warehouse):
    """A warehouse backed by a folder of gold tables. A missing table logs a warning and is treated as empty."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, name: str, *columns: str) -> DataFrame:
        schema = {
            column: GOLD_SCHEMAS[name][column]
            for column in columns or GOLD_SCHEMAS[name]
        }
        path = files.join_path(self.folder, name)
        if files.exists(self.spark, path):
            return read_table(self.spark, path, schema)
        log.warning("%s lacks the table %s; it counts as empty", self.folder, name)
        return empty_table(self.spark, schema)


class DerivedWarehouse(Warehouse):
    """A warehouse that lazily derives gold tables from the feeds, each at most once and only as far as needed.

    A recall with no state, classification, product or company defaults to that dimension's key 1. With
    ``strict`` it references an 'Unknown' placeholder member instead. ``recalls`` overrides the staged recalls.
    ``member_counts`` holds the number of members extracted from the recalls for each dimension built so far.
    """

    def __init__(
        self, feeds: Feeds, *, strict: bool = False, recalls: DataFrame | None = None
    ) -> None:
        self.spark = feeds.spark
        self.feeds = feeds
        self.strict = strict
        self.member_counts: dict[str, int] = {}
        self._default_key = dimensions.UNKNOWN_KEY if strict else 1
        self._recalls = lazy_recalls = LazyResult(
            lambda: stage_recalls(feeds) if recalls is None else recalls
        )
        self._stored_recalls = LazyResult(lambda: store_recalls(lazy_recalls()))
        self._index = LazyResult(lambda: PositionIndex(self._recalls(), FEED_ORDER))
        self._numbered_outbreaks = LazyResult(
            lambda: facts.with_health_impact_key(self._outbreaks)
        )
        self._tables = {
            name: LazyResult(partial(self._build, name)) for name in GOLD_TABLES
        }

    def share_staging(self) -> None:
        """Switch later builds to one materialized copy of the staged recalls, so that each feed is scanned once."""
        self._recalls = self._stored_recalls

    def table(self, name: str, *columns: str) -> DataFrame:
        if not columns:
            return self._tables[name]()
        if name == "fact_recalls":
            return self._recall_facts(columns)
        if name == "fact_health_impact" and {
            "HealthImpactKey",
            "OutbreakID",
        }.isdisjoint(columns):
            return self._outbreaks.select(*columns)
        if name == "fact_adverse_events" and "AdverseEventKey" not in columns:
            return facts.with_report_date_key(self._adverse_reports).select(*columns)
        return self._tables[name]().select(*columns)

    def parts(self, name: str) -> list[DataFrame]:
        """Return a gold table as batches to write sequentially. Large recall facts get several, shuffled separately."""
        if name != "fact_recalls":
            return [self.table(name)]
        self.share_staging()
        row_count = self._index().row_count()
        batch_count = min(row_count // LEAST_PART_ROWS, MAX_PARTITIONS)
        if batch_count <= 1:
            return [self.table(name)]
        return self._recall_fact_parts(
            list(GOLD_SCHEMAS[name]), math.ceil(row_count / batch_count)
        )

    def recall_counts(self, *attributes: str) -> DataFrame:
        if self.strict or not COUNTABLE_ATTRIBUTES.issuperset(attributes):
            return super().recall_counts(*attributes)
        return count_directly(self._recalls(), self.feeds, attributes)

    def recalls_view(self) -> DataFrame:
        return self._view(
            views.RECALLS_VIEW,
            fact_recalls=materialize_compact(self.table("fact_recalls"), "facts"),
        )

    def newest_recalls(self, limit: int) -> DataFrame:
        recalls = self._recalls()
        latest_rows = _get_latest_recalls(
            recalls.selectExpr("RecallDate", *FEED_ORDER, MEMBER_NAMES_EXPR),
            limit,
            FEED_ORDER,
        ).collect()
        load_subset = partial(
            founding_recalls, recalls, latest_rows, self.feeds.code_maps
        )
        results = run_concurrently(
            self.spark, {"index": self._index, "founders": load_subset}
        )
        blocks_df = results["index"].blocks_around(
            recalls, [row.RowId for row in latest_rows]
        )
        subset_warehouse = DerivedWarehouse(
            self.feeds, strict=self.strict, recalls=results["founders"]
        )
        columns = list(GOLD_SCHEMAS["fact_recalls"])
        lookups = run_concurrently(self.spark, subset_warehouse._lookup_steps(columns))
        keyed_df = _get_latest_recalls(
            results["index"].number(blocks_df, "RecallKey"), limit, FEED_ORDER
        )
        return subset_warehouse._view_of_few(
            subset_warehouse._finish_facts(keyed_df, lookups, columns)
        )

    def lineage(self, fact_table: str) -> DataFrame:
        """Return the source ``Feed`` and ``RowId`` for each ``FactKey`` of the recall or outbreak facts."""
        if fact_table == "fact_recalls":
            keyed_df = self._index().number(
                self._recalls().select("Feed", *FEED_ORDER), "FactKey"
            )
        else:
            keyed_df = select_exprs(
                self._numbered_outbreaks(),
                "RowId",
                Feed="'cdc_outbreaks'",
                FactKey=get_primary_key(fact_table),
            )
        return keyed_df.select("Feed", "RowId", "FactKey")

    @cached_property
    def _outbreaks(self) -> DataFrame:
        return stage_outbreaks(self.feeds.read("cdc_outbreaks"), self.feeds.widths)

    @cached_property
    def _adverse_reports(self) -> DataFrame:
        return stage_adverse_reports(
            self.feeds.read("adverse_reports"), self.feeds.code_maps
        )

    def _build(self, name: str) -> DataFrame:
        match name:
            case "dim_date":
                return build_calendar(self.spark)
            case "fact_recalls":
                return self._recall_facts(list(GOLD_SCHEMAS[name]))
            case "fact_health_impact":
                return facts.build_health_impact(self._numbered_outbreaks())
            case "fact_adverse_events":
                return facts.build_adverse_events(self._adverse_reports)
            case "fact_fsis_species":
                return conform_to_schema(
                    species_by_year(self.feeds.read("fsis_sheets")), name
                )
            case "fact_yearly_summary":
                totals = extract_published_totals(
                    self.feeds.read("fsis_sheets"), facts.PUBLISHED_MEAT_YEARS
                )
                return facts.build_yearly_summary(
                    self._recall_facts(facts.SUMMARY_INPUTS), totals
                )
        dimension = self._build_dimension(name)
        return (
            dimensions.with_unknown_member(dimension, name)
            if self.strict
            else dimension
        )

    def _build_dimension(self, name: str) -> DataFrame:
        members = dimensions.extract_members(name, self._recalls(), self.feeds)
        observation = Observation()
        dimension = dimensions.with_keys(
            members.observe(observation, *named(Members="count(*)")), name
        )
        self.member_counts[name] = observation.get["Members"]
        return dimension

    def _recall_facts(self, columns: Sequence[str]) -> DataFrame:
        """Return the given recall fact columns, building only the required dimensions, concurrently with the index."""
        return self._recall_fact_parts(columns)[0]

    def _recall_fact_parts(
        self, columns: Sequence[str], batch_size: int | None = None
    ) -> list[DataFrame]:
        steps = self._lookup_steps(columns) | (
            {"index": self._index} if "RecallKey" in columns else {}
        )
        if len(steps) > 1:
            self.share_staging()
        lookups = run_concurrently(self.spark, steps)
        df, index = self._recalls(), lookups.pop("index", None)
        if not index:
            df = (
                df
                if set(LEVELS).isdisjoint(columns)
                else self.feeds.spread(df, "RowId")
            )
            return [self._finish_facts(df, lookups, columns)]
        if all(lookup.is_small for lookup in lookups.values()):
            # Resolve the product and company keys first to avoid shuffling their names.
            growing_lookups = {
                key: lookups.pop(key)
                for key in GROWING_DIMENSION_KEYS
                if key in lookups
            }
            df, key_tables = self._with_keys(df, growing_lookups), {}
        else:
            # The large joins carry only positions and hashes. Long text columns are shuffled once, for row numbering.
            small_lookups = {
                key: lookup for key, lookup in lookups.items() if lookup.is_small
            }
            recalls_with_countries = with_countries(df, self.feeds.code_maps)
            large_lookup_keys = [key for key in lookups if key not in small_lookups]
            joins = {
                key: partial(
                    facts.keys_by_position, recalls_with_countries, key, lookups[key]
                )
                for key in large_lookup_keys
            }
            key_tables = run_concurrently(self.spark, joins)
            df, lookups = self._with_keys(df, small_lookups), {}

        def build_batch(predicate: Column) -> DataFrame:
            keyed_df = index.number(
                df.filter(predicate),
                "RecallKey",
                beside=[table.filter(predicate) for table in key_tables.values()],
            )
            return self._finish_facts(
                facts.with_default_keys(keyed_df, key_tables, self._default_key),
                lookups,
                columns,
            )

        return [
            build_batch(predicate)
            for predicate in (index.runs(batch_size) if batch_size else [lit(True)])
        ]

    def _lookup_steps(self, columns: Sequence[str]) -> dict[str, Callable[[], Lookup]]:
        def build_lookup(key: str) -> Lookup:
            dimension = self.table(DIMENSION_BY_KEY[key])
            return facts.build_dimension_lookup(
                dimension, key, self.member_counts.get(DIMENSION_BY_KEY[key])
            )

        return {
            key: partial(build_lookup, key)
            for key in facts.NATURAL_KEYS_BY_FOREIGN_KEY
            if key in columns
        }

    def _with_keys(self, df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
        if any(DIMENSION_BY_KEY[key] == "dim_geography" for key in lookups):
            df = with_countries(df, self.feeds.code_maps)
        return facts.with_dimension_keys(df, lookups, self._default_key)

    def _finish_facts(
        self, df: DataFrame, lookups: Mapping[str, Lookup], columns: Sequence[str]
    ) -> DataFrame:
        df = self._with_keys(df, lookups)
        if not set(LEVELS).isdisjoint(columns):
            df = classify_reasons(df, self.feeds.keyword_rules)
        return conform_to_schema(
            with_exprs(df, DateKey=date_key("RecallDate")), "fact_recalls"
        ).select(*columns)


def _get_latest_recalls(
    recalls: DataFrame, limit: int, ties: Sequence[str]
) -> DataFrame:
    return recalls.orderBy(desc_nulls_last("RecallDate"), *ties).limit(limit)


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the warehouse in a folder, using its gold tables if any exist and otherwise deriving them from its feeds."""
    if set(files.list_folder(spark, folder)).isdisjoint(GOLD_TABLES):
        return DerivedWarehouse(Feeds(spark, folder))
    return StoredWarehouse(spark, folder)
