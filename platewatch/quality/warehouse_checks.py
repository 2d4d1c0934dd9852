"""Data quality checks for the warehouse tables. ``data_dir`` may contain raw feeds or gold tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewatch.concurrency import run_concurrently
from platewatch.functions.columns import (
    array_of,
    with_exprs,
    named,
    create_parameter_df,
    select_exprs,
    union_all,
)
from platewatch.functions.numbers import safe_divide, sum_or_zero
from platewatch.warehouse.calendar import in_calendar
from platewatch.warehouse.model import Warehouse, open_warehouse
from platewatch.warehouse.schemas import (
    GOLD_SCHEMAS,
    RELATIONSHIPS,
    Relationship,
    get_primary_key,
)

KEY_COLUMNS = ("RecallID", "RecallDate", "Source", "GeographyKey", "ClassificationKey")
MISSING_PERCENT_LIMIT = 5

# Typical row count for each source.
EXPECTED_ROWS = {
    "FDA": 28_000,
    "FSIS": 1_000,
    "RASFF": 56_000,
    "UK_FSA": 1_000,
    "CDC": 27_000,
    "CAERS": 108_000,
}


def missing_status(missing_count: str, row_count: str) -> str:
    """Build a SQL expression that returns 'WARNING' when the missing percentage reaches the limit, otherwise 'OK'."""
    return f"if({row_count} > 0 AND 100 * {missing_count} >= {MISSING_PERCENT_LIMIT} * {row_count}, 'WARNING', 'OK')"


def count_missing(warehouse: Warehouse) -> DataFrame:
    """Return ``ColumnName``, ``TotalRows`` and the ``Missing`` count for each key column of ``fact_recalls``."""

    def build_missing_count_expr(column: str) -> str:
        is_string = GOLD_SCHEMAS["fact_recalls"][column] == "string"
        return f"count_if({column} IS NULL" + (
            f" OR {column} = 'None')" if is_string else ")"
        )

    facts_df = warehouse.table("fact_recalls", *KEY_COLUMNS)
    counts_df = facts_df.agg(
        *named(
            TotalRows="count(*)",
            **{column: build_missing_count_expr(column) for column in KEY_COLUMNS},
        )
    )
    return counts_df.unpivot("TotalRows", None, "ColumnName", "Missing").select(
        "ColumnName", "TotalRows", "Missing"
    )


def count_orphans(
    warehouse: Warehouse, relationships: Sequence[Relationship]
) -> DataFrame:
    """Count fact rows, null foreign keys, orphan rows and distinct orphan keys for each relationship.

    Each fact table is read once and aggregated to its distinct keys before any dimension is joined.
    """
    keys_by_fact = {
        rel.fact: [other.column for other in relationships if other.fact == rel.fact]
        for rel in relationships
    }
    fact_dfs = run_concurrently(
        warehouse.spark,
        {
            fact: partial(warehouse.table, fact, *keys_by_fact[fact])
            for fact in keys_by_fact
        },
    )

    def unpivot_foreign_keys(fact: str) -> DataFrame:
        stack_rows = [
            f"{index}, {rel.column}"
            for index, rel in enumerate(relationships)
            if rel.fact == fact
        ]
        return fact_dfs[fact].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (Link, Key)"
        )

    fields = ("FactTable", "KeyColumn", "Dimension")
    field_exprs = {
        field: f"{array_of(values)}[Link]"
        for field, values in zip(fields, zip(*relationships))
    }
    foreign_keys_df = with_exprs(
        union_all(map(unpivot_foreign_keys, fact_dfs)).groupBy("Link", "Key").count(),
        **field_exprs,
    )
    dimension_keys_df = union_all(
        select_exprs(
            warehouse.table(name),
            Dimension=f"'{name}'",
            Key=get_primary_key(name),
            IsMember="true",
        )
        for name in sorted({rel.dimension for rel in relationships})
    )
    joined_df = foreign_keys_df.join(
        dimension_keys_df.distinct(), ["Dimension", "Key"], "left"
    )
    relationships_df = create_parameter_df(warehouse.spark, fields, relationships)
    is_orphan = "Key IS NOT NULL AND IsMember IS NULL"
    agg_exprs = named(
        FactRows=sum_or_zero("count"),
        NullKeys=sum_or_zero("count", "Key IS NULL"),
        OrphanRows=sum_or_zero("count", is_orphan),
        OrphanKeys=f"count_if({is_orphan})",
    )
    return (
        union_all([joined_df, relationships_df])
        .groupBy("FactTable", "KeyColumn")
        .agg(*agg_exprs)
    )


def dq_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's record count, date coverage and date range, flagging dates outside the calendar."""
    daily_counts_df = open_warehouse(spark, data_dir).recall_counts(
        "Source", "RecallDate"
    )
    agg_exprs = named(
        RecordCount=sum_or_zero("Recalls"),
        ValidDates=sum_or_zero("Recalls", "RecallDate IS NOT NULL"),
        EarliestDate="min(RecallDate)",
        LatestDate="max(RecallDate)",
        YearSpan="year(max(RecallDate)) - year(min(RecallDate))",
        OutsideRange=sum_or_zero("Recalls", f"NOT {in_calendar('RecallDate')}"),
    )
    return with_exprs(
        daily_counts_df.groupBy("Source").agg(*agg_exprs),
        Status="if(OutsideRange = 0, 'OK', 'WARNING')",
    )


def dq_null_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values for each key column of ``fact_recalls``, with a warning at 5% or more."""
    return with_exprs(
        count_missing(open_warehouse(spark, data_dir)),
        MissingPct=safe_divide("100 * Missing", "TotalRows"),
        Status=missing_status("Missing", "TotalRows"),
    )


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of every fact-to-dimension relationship."""
    return count_orphans(open_warehouse(spark, data_dir), RELATIONSHIPS)


def dq_expected_counts(
    spark: SparkSession, data_dir: str, expected: Mapping[str, int] = EXPECTED_ROWS
) -> DataFrame:
    """Check each source's loaded row count: 'LOW' below half the expected count, 'HIGH' above double."""
    warehouse = open_warehouse(spark, data_dir)
    loaded_dfs = [
        select_exprs(warehouse.table("fact_recalls", "Source"), "Source", Rows="1"),
        select_exprs(
            warehouse.table("fact_health_impact", "Year"), Source="'CDC'", Rows="1"
        ),
        select_exprs(
            warehouse.table("fact_adverse_events", "Year"), Source="'CAERS'", Rows="1"
        ),
    ]
    expected_df = create_parameter_df(spark, ["Source", "Expected"], expected.items())
    grouped = union_all([*loaded_dfs, expected_df]).groupBy("Source")
    counts_df = grouped.agg(
        *named(Expected="sum(Expected)", Actual=sum_or_zero("Rows"))
    ).filter("Expected IS NOT NULL")
    status_expr = "CASE WHEN 2 * Actual < Expected THEN 'LOW' WHEN Actual > 2 * Expected THEN 'HIGH' ELSE 'OK' END"
    return with_exprs(
        counts_df, Ratio=safe_divide("Actual", "Expected"), Status=status_expr
    )
