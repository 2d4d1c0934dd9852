"""Staging for CDC outbreak reports, which arrive as full snapshots in date-stamped files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from platewatch.functions.columns import with_exprs, select_exprs
from platewatch.functions.numbers import truncate_to_bigint, parse_int
from platewatch.functions.text import null_if_missing
from platewatch.staging.widths import DECLARED_WIDTHS, TextWidths

IS_FOOD_BORNE = "primary_mode = 'Food'"
ONSET_YEAR = parse_int("onset_year", 4, 4)
COUNT_DIGITS = 9

_IS_SNAPSHOT = "startswith(file_name, 'cdc_nors_') AND endswith(file_name, '.json') AND NOT contains(file_name, 'validation')"


def is_snapshot(file_name: str) -> bool:
    """Return whether the file name matches the outbreak snapshot naming convention."""
    return (
        file_name.startswith("cdc_nors_")
        and file_name.endswith(".json")
        and "validation" not in file_name
    )


def latest_snapshot_filters(reports_df: DataFrame, num_snapshots: int) -> list[Column]:
    """Return a filter for each of the latest ``num_snapshots`` snapshots, newest first.

    Filters for missing snapshots match no rows. File names are collected up front to allow predicate pushdown.
    """
    file_names = (
        reports_df.filter(_IS_SNAPSHOT)
        .select("file_name")
        .distinct()
        .orderBy(desc("file_name"))
        .take(num_snapshots)
    )
    return [col("file_name") == name for (name,) in file_names] + [lit(False)] * (
        num_snapshots - len(file_names)
    )


def filter_latest_snapshot(reports_df: DataFrame) -> DataFrame:
    """Return only the rows from the latest snapshot."""
    return reports_df.filter(*latest_snapshot_filters(reports_df, 1))


def parse_people_count(expr: str) -> str:
    """Parse a count of people, truncating decimals and defaulting to 0 for missing or invalid values."""
    return f"coalesce(CAST({truncate_to_bigint(expr, COUNT_DIGITS)} AS INT), 0)"


def stage_outbreaks(
    reports_df: DataFrame, widths: TextWidths = DECLARED_WIDTHS
) -> DataFrame:
    """Stage foodborne outbreaks from the latest snapshot, with ``DateKey`` set to the first of the onset month."""
    outbreaks_df = select_exprs(
        filter_latest_snapshot(reports_df).filter(IS_FOOD_BORNE),
        RowId="row_id",
        OutbreakID=null_if_missing("cdcid"),
        Year=ONSET_YEAR,
        Month=f"coalesce({parse_int('onset_month', 1, 2)}, 1)",
        State=null_if_missing("state"),
        Illnesses=parse_people_count("illnesses"),
        Hospitalizations=parse_people_count("hospitalizations"),
        Deaths=parse_people_count("deaths"),
        Pathogen=widths.short(null_if_missing("etiology")),
        Serotype=widths.short(null_if_missing("serotype_or_genotype")),
        FoodVehicle=widths.short(null_if_missing("food_vehicle")),
        IFSACCategory=widths.short(null_if_missing("ifsac_category")),
        Setting=widths.short(null_if_missing("setting")),
        PrimaryMode="primary_mode",
    )
    return with_exprs(outbreaks_df, DateKey="Year * 10000 + Month * 100 + 1")
