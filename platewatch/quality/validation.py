"""Validation report generated after every star schema build."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import (
    with_exprs,
    named,
    is_in,
    create_parameter_df,
    select_exprs,
    union_all,
)
from platewatch.functions.numbers import sum_or_zero
from platewatch.operators.picking import top_n
from platewatch.quality.warehouse_checks import count_missing, count_orphans
from platewatch.storage.scratch import materialize_compact
from platewatch.warehouse.model import StoredWarehouse, Warehouse
from platewatch.warehouse.schemas import (
    GOLD_TABLES,
    RELATIONSHIPS,
    STAR_TABLES,
    get_primary_key,
)

TOP_ITEMS = 15
# Maps each distribution to its grouping attributes, item expression and recall count expression.
_DISTRIBUTIONS = {
    "source": (["Source"], "Source", "Recalls"),
    "valid_dates": (
        ["Source", "RecallDate"],
        "Source",
        "nvl2(RecallDate, Recalls, 0L)",
    ),
    "class": (
        ["Source", "USAClassLevel"],
        "concat(Source, '|', USAClassLevel)",
        "Recalls",
    ),
    "year": (["Source", "Year"], "concat(Year, '|', Source)", "Recalls"),
    "state": (["State"], "State", "Recalls"),
    "category": (["ProductCategory"], "ProductCategory", "Recalls"),
}
_RANKED = ("state", "category")
_CHECKED_KEYS = ("GeographyKey", "ClassificationKey")


def _select_primary_keys(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    key_dfs = [
        select_exprs(
            warehouse.table(name),
            TableName=f"'{name}'",
            Key=f"bigint({get_primary_key(name)})",
            Rows="1",
        )
        for name in tables
    ]
    table_names_df = create_parameter_df(
        warehouse.spark, ["TableName"], [[name] for name in tables]
    )
    return union_all([*key_dfs, table_names_df])


def table_sizes(
    warehouse: Warehouse, tables: Sequence[str], **key_aggs: str
) -> DataFrame:
    """Return ``TableName`` and ``RowCount`` for each table, plus any named aggregates over its ``Key``."""
    return (
        _select_primary_keys(warehouse, tables)
        .groupBy("TableName")
        .agg(*named(RowCount=sum_or_zero("Rows"), **key_aggs))
    )


def key_counts(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return ``TableName``, ``RowCount`` and the exact ``DistinctKeys`` count for each table.

    Keys are packed into bitmaps, each covering 64 consecutive values, to reduce shuffle size.
    """
    agg_exprs = named(
        Rows=sum_or_zero("Rows"), Bits="bit_or(shiftleft(1L, int(Key & 63)))"
    )
    bitmaps_df = (
        with_exprs(_select_primary_keys(warehouse, tables), Word="shiftright(Key, 6)")
        .groupBy("TableName", "Word")
        .agg(*agg_exprs)
    )
    return bitmaps_df.groupBy("TableName").agg(
        *named(
            RowCount=sum_or_zero("Rows"), DistinctKeys=sum_or_zero("bit_count(Bits)")
        )
    )


def _report_section(
    df: DataFrame, name: str, item_expr: str, value_expr: str
) -> DataFrame:
    return select_exprs(df, Section=f"'{name}'", Item=item_expr, Value=value_expr)


def _distributions(warehouse: Warehouse) -> DataFrame:
    """Aggregate each distribution separately, since grouping by all keys at once would shuffle nearly every fact."""

    def count_distribution(name: str) -> DataFrame:
        attributes, item_expr, value_expr = _DISTRIBUTIONS[name]
        return _report_section(
            warehouse.recall_counts(*attributes), name, item_expr, value_expr
        )

    count_dfs = run_concurrently(
        warehouse.spark,
        {name: partial(count_distribution, name) for name in _DISTRIBUTIONS},
    )
    grouped = (
        union_all(count_dfs.values())
        .filter("Item IS NOT NULL")
        .groupBy("Section", "Item")
    )
    totals_df = materialize_compact(
        grouped.agg(*named(Value=sum_or_zero("Value"))), "distributions"
    )
    top_item_dfs = [
        top_n(
            totals_df.filter(f"Section = '{name}'"), TOP_ITEMS, by="Value", ties="Item"
        )
        for name in _RANKED
    ]
    return union_all(
        [totals_df.filter(f"NOT {is_in('Section', _RANKED)}"), *top_item_dfs]
    )


def _health_totals(warehouse: Warehouse) -> DataFrame:
    outcome_sums = {
        name: sum_or_zero(name) for name in ("Illnesses", "Hospitalizations", "Deaths")
    }
    totals_df = warehouse.table("fact_health_impact").agg(
        *named(Outbreaks="count(*)", **outcome_sums)
    )
    return _report_section(
        totals_df.unpivot([], None, "Item", "Value"), "health", "Item", "Value"
    )


def validate_star(
    spark: SparkSession, star_dir: str, all_tables: bool = False
) -> DataFrame:
    """Report a stored star schema's counts, dates, distributions, missing values, orphans and sizes in long format.

    With ``all_tables``, the sizes also cover the three fact tables built after the star schema.
    """
    warehouse = StoredWarehouse(spark, star_dir)
    orphans_df = count_orphans(
        warehouse, [rel for rel in RELATIONSHIPS if rel.column in _CHECKED_KEYS]
    )
    sizes_df = table_sizes(warehouse, GOLD_TABLES if all_tables else STAR_TABLES)
    return union_all(
        [
            _distributions(warehouse),
            _report_section(
                count_missing(warehouse), "missing", "ColumnName", "Missing"
            ),
            _report_section(orphans_df, "orphans", "KeyColumn", "OrphanRows"),
            _health_totals(warehouse),
            _report_section(sizes_df, "size", "TableName", "RowCount"),
        ]
    )
