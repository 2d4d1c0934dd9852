"""Load the company dimension incrementally, keeping published surrogate keys stable."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from platewatch.functions.columns import with_exprs
from platewatch.operators.changes import find_new_rows
from platewatch.sources.feeds import Feeds
from platewatch.staging.us import stage_fda
from platewatch.storage.scratch import checkpoint, make_scratch_folder
from platewatch.storage.versions import VersionedTable
from platewatch.warehouse.dimensions import company_members, with_keys
from platewatch.warehouse.schemas import GOLD_SCHEMAS

LOADED_COMPANY_SCHEMA = {**GOLD_SCHEMAS["dim_company"], "LoadNumber": "int"}


def append_new_companies(
    enforcement_df: DataFrame, table_dir: str, load_number: int
) -> DataFrame:
    """Append new companies to the dimension in ``table_dir`` without rewriting it, and return the full dimension."""
    table = VersionedTable(
        enforcement_df.sparkSession, table_dir, LOADED_COMPANY_SCHEMA
    )
    existing_df = table.read()
    (max_key,) = existing_df.selectExpr("coalesce(max(CompanyKey), 0)").first()
    new_companies_df = find_new_rows(
        existing_df,
        checkpoint(company_members(stage_fda(enforcement_df))),
        "CompanyName",
    )
    table.append(
        with_exprs(
            with_keys(new_companies_df, "dim_company", max_key + 1),
            LoadNumber=str(load_number),
        )
    )
    return table.read()


def load_companies(
    spark: SparkSession, input_dir: str, table_dir: str, load_number: int
) -> DataFrame:
    """Load new companies from the enforcement feed into the company dimension in ``table_dir``."""
    return append_new_companies(
        Feeds(spark, input_dir).read("fda_enforcement"), table_dir, load_number
    )


def dim_company_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return the company dimension after two loads: rows landed before ``cutoff`` (UTC), then the rest."""
    enforcement_df = Feeds(spark, data_dir).read("fda_enforcement")
    table_dir = make_scratch_folder(spark, "companies")
    is_before_cutoff = f"landed_at < TIMESTAMP_NTZ '{cutoff}'"
    append_new_companies(
        enforcement_df.filter(is_before_cutoff), table_dir, load_number=1
    )
    return append_new_companies(
        enforcement_df.filter(f"NOT {is_before_cutoff}"), table_dir, load_number=2
    )
