"""Total rows and zero-filled periods for reports that must include empty groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.columns import with_exprs, literal, select_exprs, union_all


def with_total_group(
    df: DataFrame, label: str, output_column: str, total_label: str = "Total"
) -> DataFrame:
    """Expand rows so that grouping by ``output_column`` and ``IsTotal`` aggregates both per ``label`` and overall.

    Rows with a null label contribute only to the total. Unlike a rollup, the total exists even for empty input,
    because a placeholder row of nulls is added. To count rows, sum the ``Rows`` column.
    """
    stack_expr = f"stack(2, CAST({label} AS STRING), false, {literal(total_label)}, true) AS (_label, IsTotal)"
    stacked_df = df.selectExpr("*", "1L AS Rows", stack_expr).filter(
        "_label IS NOT NULL"
    )
    placeholder_df = select_exprs(
        df.sparkSession.range(0, 1, 1, 1), _label=literal(total_label), IsTotal="true"
    )
    return with_exprs(
        union_all([stacked_df, placeholder_df]), **{output_column: "_label"}
    ).drop("_label")


def fill_missing_periods(
    counts_df: DataFrame, measure: str, series_df: DataFrame, period: str, periods: str
) -> DataFrame:
    """Sum ``measure`` for each row of ``series_df`` and element of the ``periods`` array, filling gaps with 0."""
    zeros_df = with_exprs(series_df, **{period: f"explode({periods})", measure: "0L"})
    filled_df = counts_df.select(*zeros_df.columns).union(zeros_df)
    return filled_df.groupBy(*series_df.columns, period).agg(
        F.sum(measure).alias(measure)
    )
