"""Detect and repair schema drift in the gold tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import with_exprs, literal, named, union_all
from platewatch.functions.text import null_if_missing
from platewatch.sources.schemas import texts
from platewatch.storage import files
from platewatch.storage.tables import empty_table, publish_tables
from platewatch.warehouse.catalog import register_with_views
from platewatch.warehouse.schemas import GOLD_SCHEMAS, GOLD_TABLES, conform_to_schema

_REPORT_SCHEMA = {
    **texts("TableName", "ColumnName", "StoredType", "DeclaredType"),
    "RowCount": "bigint",
    "FilledValues": "bigint",
}


class SchemaDrift(NamedTuple):
    """A column whose stored and declared types differ. A type is None if that schema lacks the column."""

    column: str
    stored: str | None
    declared: str | None


def find_schema_drift(stored_df: DataFrame, table: str) -> list[SchemaDrift]:
    """Return the differences between a table's stored and declared schemas."""
    stored_types = dict(stored_df.dtypes)
    declared_types = GOLD_SCHEMAS[table]
    candidates = (
        SchemaDrift(column, stored_types.get(column), declared_types.get(column))
        for column in {**declared_types, **stored_types}
    )
    return [drift for drift in candidates if drift.stored != drift.declared]


def _conform_to_schema(stored_df: DataFrame, table: str) -> DataFrame:
    """Cast a table to its declared schema. A lossy cast fails the job."""
    canonical_names = {column.lower(): column for column in GOLD_SCHEMAS[table]}
    renamed_df = stored_df.toDF(
        *(canonical_names.get(column.lower(), column) for column in stored_df.columns)
    )
    pre_cast_exprs = {}
    for column, stored_type, declared_type in find_schema_drift(renamed_df, table):
        if stored_type == "string" and declared_type:
            pre_cast_exprs[column] = null_if_missing(column)
        elif declared_type in ("int", "bigint") and str(stored_type).startswith(
            ("double", "float", "decimal")
        ):
            error_expr = f"raise_error(concat('{table}.{column} is declared {declared_type} but holds ', {column}))"
            pre_cast_exprs[column] = f"""CASE
                WHEN isnan({column}) THEN NULL
                WHEN {column} <> floor({column}) THEN {error_expr}
                ELSE {column} END"""
    return conform_to_schema(with_exprs(renamed_df, **pre_cast_exprs), table)


def _build_drift_report(
    repaired_df: DataFrame, table: str, drifts: list[SchemaDrift]
) -> DataFrame:
    structs_sql = ", ".join(
        f"""struct(
            {literal(table)} AS TableName, {literal(column)} AS ColumnName,
            string({literal(stored_type)}) AS StoredType, string({literal(declared_type)}) AS DeclaredType,
            count(*) AS RowCount, {f"count({column})" if declared_type else "0L"} AS FilledValues)"""
        for column, stored_type, declared_type in drifts
    )
    return repaired_df.agg(*named(Lines=f"array({structs_sql})")).selectExpr(
        "inline(Lines)"
    )


def update_schemas(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Rewrite and re-register only the tables with schema drift; return one row per drifted column."""
    table_names = [
        name for name in files.list_folder(spark, gold_dir) if name in GOLD_TABLES
    ]
    stored_dfs = run_concurrently(
        spark,
        {
            name: partial(spark.read.parquet, files.join_path(gold_dir, name))
            for name in table_names
        },
    )
    drifts_by_table = {
        name: drifts
        for name in table_names
        if (drifts := find_schema_drift(stored_dfs[name], name))
    }
    repaired_dfs = publish_tables(
        spark,
        {name: _conform_to_schema(stored_dfs[name], name) for name in drifts_by_table},
        gold_dir,
    )
    register_with_views(spark, gold_dir, drifts_by_table)
    return union_all(
        [
            empty_table(spark, _REPORT_SCHEMA),
            *(
                _build_drift_report(repaired_dfs[name], name, drifts_by_table[name])
                for name in drifts_by_table
            ),
        ]
    )
