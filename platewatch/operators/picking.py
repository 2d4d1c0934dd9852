"""Row selection operators: deduplication by key and top-N ranking."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, max_by, min_by, row_number, struct, xxhash64


def first_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the first row per key by ``order``, with the ``summed`` columns totalled over all rows of that key.

    Uses an aggregate rather than a window, so rows are partially aggregated before the shuffle.
    """
    return _select_row_per_key(rows, keys, order, summed, min_by)


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_row_per_key(rows, keys, order, (), max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*keys, *summed)]
    selected_row = agg_func(struct(*value_columns), struct(*order)).alias("_chosen")
    sums = [F.sum(name).alias(name) for name in summed]
    # Spark uses a sort-based aggregate here. Grouping by a hash first avoids most comparisons of long strings.
    return (
        rows.groupBy(xxhash64(*keys), *keys)
        .agg(selected_row, *sums)
        .select(*keys, "_chosen.*", *summed)
    )


def top_n(rows: DataFrame, limit: int, *, by: str, ties: str) -> DataFrame:
    """Return the top ``limit`` rows by descending ``by``, breaking ties by ascending ``ties``."""
    return rows.orderBy(desc(by), ties).limit(limit)


def rank_top_n(rows: DataFrame, limit: int, *, by: str, ties: str) -> DataFrame:
    """Return the top rows with a 1-based ``Position``. The limit is applied before the unpartitioned window."""
    position = row_number().over(Window.orderBy(desc(by), ties))
    return top_n(rows, limit, by=by, ties=ties).select(position.alias("Position"), "*")


def weighted_mode(value: str, count: str) -> str:
    """Return a SQL aggregate for the ``value`` with the highest ``count``, breaking ties by the lowest value."""
    return f"min_by({value}, struct(-{count}, {value}))"
