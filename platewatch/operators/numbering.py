"""Consecutive row numbers and running totals without a single-partition sort.

Each function materializes its partitioning to shared storage, collects one aggregate per partition and applies
the resulting offsets. A retried task therefore assigns the same numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
)

from platewatch.functions.columns import collection_literal, union_all
from platewatch.storage.scratch import checkpoint, materialize_compact, stored_briefly

# Rows are counted in blocks of 2 ** BLOCK_BITS consecutive positions.
BLOCK_BITS = 12


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[str] = (),
    start: int = 1,
    *,
    wide: bool = False,
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order``. Without ``order`` there is no shuffle.

    With ``wide``, rows are materialized as Parquet, which is smaller than a checkpoint and supports column pruning.
    The sort input is also staged as Parquet, so upstream shuffle files are freed before the sort needs disk space.
    """
    with (
        stored_briefly(df, "unsorted") if wide and order else nullcontext(df)
    ) as source_df:
        ordered_df = source_df.orderBy(*order) if order else source_df
        with_ids_df = ordered_df.withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
        staged_df = (
            materialize_compact(with_ids_df, "numbered")
            if wide
            else checkpoint(with_ids_df)
        )
    offsets, next_number = {}, start
    for partition_id, first_id, count in sorted(
        staged_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[partition_id] = next_number - first_id
        next_number += count
    return staged_df.withColumn(
        output_col, F.col("_id") + _lookup_by_partition(offsets)
    ).drop("_part", "_id")


def with_exclusive_running_total(
    df: DataFrame, output_col: str, value_col: str, order: Sequence[str | Column]
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. ``order`` must be unique per row."""
    staged_df = checkpoint(
        df.repartitionByRange(*order).withColumn("_part", spark_partition_id())
    )
    offsets, running_total = {}, 0
    for partition_id, subtotal in sorted(
        staged_df.groupBy("_part").agg(F.sum(value_col)).collect()
    ):
        offsets[partition_id] = running_total
        running_total += subtotal
    cumulative_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = _lookup_by_partition(
        offsets, "double" if isinstance(running_total, float) else "bigint"
    )
    prefix_sum += F.sum(value_col).over(cumulative_window) - F.col(value_col)
    return staged_df.withColumn(output_col, prefix_sum).drop("_part")


class PositionIndex:
    """Row numbering for a large table whose ``order`` is unique per row and ends with an integer position column.

    Only the row counts per block of consecutive positions are sorted and checkpointed. The table itself is
    shuffled once, into blocks that stay small however skewed the positions are. A null position fails the job.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]) -> None:
        *self._sections, self._position = order
        block_keys = [*self._sections, "_block"]
        count_expr = f"IF(_block IS NULL, raise_error('{self._position} is null in ' || count(*) || ' rows'), count(*))"
        block_counts_df = (
            self._with_block(df)
            .groupBy(*block_keys)
            .agg(expr(count_expr).alias("count"))
        )
        self._blocks = with_exclusive_running_total(
            block_counts_df, "_earlier", "count", block_keys
        )
        self._offsets = self._blocks.drop("count")

    def row_count(self) -> int:
        """Return the number of indexed rows without rescanning the table."""
        return self._blocks.agg(F.sum("count")).first()[0] or 0

    def number(
        self, df: DataFrame, output_col: str, beside: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Number the indexed rows from 1. ``df`` may have extra columns and may omit whole blocks.

        Each DataFrame in ``beside`` holds the ``order`` columns plus additional columns for a subset of the rows.
        These columns are added in the same shuffle and are null for unmatched rows.
        """
        block_keys = ["_block", *self._sections]
        blocks_df = self._with_block(df)
        if beside:
            # Joining on position would add a shuffle. Union instead, as matching rows are adjacent in a sorted block.
            union_df = union_all(
                [
                    blocks_df.withColumn("_is_row", lit(True)),
                    *map(self._with_block, beside),
                ]
            )
            position_window = Window.partitionBy(*block_keys, self._position)
            extra_cols = [
                col
                for extra_df in beside
                for col in extra_df.columns
                if col not in df.columns
            ]
            filled_df = union_df.repartition(*block_keys).withColumns(
                {col: F.max(col).over(position_window) for col in extra_cols}
            )
            blocks_df = filled_df.filter("_is_row").drop("_is_row")
        row_in_block = row_number().over(
            Window.partitionBy(*block_keys).orderBy(self._position)
        )
        return (
            blocks_df.join(self._offsets, block_keys)
            .withColumn(output_col, F.col("_earlier") + row_in_block)
            .drop("_block", "_earlier")
        )

    def runs(self, target_rows: int) -> list[Column]:
        """Return predicates that split the indexed rows into block-aligned ranges of about ``target_rows`` rows.

        Each range can be numbered independently, and predicate pushdown skips the Parquet row groups outside it.
        """
        range_start = F.min(struct(*self._sections, shiftleft("_block", BLOCK_BITS)))
        starts = (
            self._offsets.dropna()
            .groupBy(expr(f"_earlier DIV {target_rows}"))
            .agg(range_start)
            .collect()
        )
        lower_bounds = [self._at_or_after(start) for _, start in sorted(starts)[1:]]
        return [
            bound & ~next_bound
            for bound, next_bound in pairwise([lit(True), *lower_bounds, lit(False)])
        ]

    def blocks_around(self, df: DataFrame, positions: Sequence[int]) -> DataFrame:
        """Filter ``df`` to the blocks that ``number`` needs for a small set of ``positions``."""
        starts = {position >> BLOCK_BITS << BLOCK_BITS for position in positions}
        ranges = [
            f"{self._position} BETWEEN {start} AND {start + (1 << BLOCK_BITS) - 1}"
            for start in starts
        ]
        return df.filter(" OR ".join(ranges) or "false")

    def _at_or_after(self, start: Sequence) -> Column:
        condition = F.col(self._position) >= start[-1]
        for section, value in reversed(list(zip(self._sections, start))):
            condition = (F.col(section) > value) | (
                (F.col(section) == value) & condition
            )
        return condition

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", shiftright(self._position, BLOCK_BITS))


def number_by_position(
    df: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Number the rows of a large table from 1 using a ``PositionIndex``."""
    return PositionIndex(df, order).number(df, output_col)


def _lookup_by_partition(
    values: Mapping[int, float], data_type: str = "bigint"
) -> Column:
    dense_values = [
        values.get(partition_id, 0)
        for partition_id in range(max(values, default=0) + 1)
    ]
    return get(collection_literal(dense_values, f"array<{data_type}>"), "_part")
