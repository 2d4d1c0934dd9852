"""Registration of gold tables as temporary views or external tables. The catalog never manages the data files."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession

from platewatch.functions.columns import literal
from platewatch.storage import files
from platewatch.storage.tables import to_ddl
from platewatch.warehouse.model import StoredWarehouse
from platewatch.warehouse.schemas import GOLD_SCHEMAS, GOLD_TABLES
from platewatch.warehouse.views import VIEW_INPUTS, open_view, view_definitions


def register_tables(
    spark: SparkSession, gold_dir: str, tables: Collection[str] = GOLD_TABLES
) -> None:
    """Create or replace a temporary view for each table, using its declared schema."""
    warehouse = StoredWarehouse(spark, gold_dir)
    for name in tables:
        warehouse.table(name).createOrReplaceTempView(name)


def register_with_views(
    spark: SparkSession, gold_dir: str, tables: Collection[str] = GOLD_TABLES
) -> None:
    """Register the given tables, their dependent views and any other tables those views read."""
    views = {
        name: inputs
        for name, inputs in VIEW_INPUTS.items()
        if not inputs.isdisjoint(tables)
    }
    register_tables(spark, gold_dir, set(tables).union(*views.values()))
    for name, inputs in views.items():
        open_view(
            name, {table: spark.table(table) for table in inputs}
        ).createOrReplaceTempView(name)


def register_in_database(spark: SparkSession, gold_dir: str, database: str) -> None:
    """Create the external tables and both views in an existing metastore database, for use by BI tools.

    Raises ``ValueError`` if a gold table already exists as a managed table, since dropping it would delete its files.
    """
    for existing in spark.catalog.listTables(database):
        if existing.name in GOLD_TABLES and existing.tableType == "MANAGED":
            raise ValueError(f"{database}.{existing.name} is a managed table")
    for name, schema in GOLD_SCHEMAS.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        location = literal(files.qualify_path(spark, files.join_path(gold_dir, name)))
        spark.sql(
            f"CREATE TABLE {database}.{name} ({to_ddl(schema)}) USING parquet LOCATION {location}"
        )
    for name, definition in view_definitions(
        lambda table: f"{database}.{table}"
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")
