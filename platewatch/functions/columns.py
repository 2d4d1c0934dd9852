"""Helpers for aliased column expressions and SQL literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit

Scalar = str | int | None


def select_exprs(df: DataFrame, *kept: str, **exprs: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named SQL expressions."""
    return df.selectExpr(*kept, *(f"{sql} AS `{name}`" for name, sql in exprs.items()))


def with_exprs(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns using named SQL expressions."""
    return df.withColumns({name: expr(sql) for name, sql in exprs.items()})


def named(**exprs: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for use in ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in exprs.items()]


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not recompute an expensive column.

    Spark pushes a filter below a projection by inlining the column's expression. It cannot push a filter
    below the generator that produces the column, and exploding a single-element array leaves the data unchanged.
    """
    return with_exprs(df, **{column: f"explode(array({column}))"})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape $ because Spark applies ${...} variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return str(value)


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Build an IN predicate that tests ``value`` against ``choices``."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def array_of(values: Iterable[Scalar]) -> str:
    """Build an array expression from a short list of constants."""
    return f"array({', '.join(map(literal, values))})"


def map_codes(
    value: str, mapping: Mapping[Scalar, Scalar], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that translates ``value`` using a small static mapping."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {otherwise} END"


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, keeping the query plan small regardless of entry count."""
    return from_json(lit(json.dumps(value)), data_type)


def create_parameter_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Create a small DataFrame of parameter values from an inline VALUES table."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS parameters({', '.join(columns)})")
