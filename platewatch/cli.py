"""Command-line interface. Each command is a library function whose parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewatch.plans import (
    agency_files,
    alerts,
    builds,
    company_loads,
    enforcement_upsert,
    gold,
    landing,
    outbreak_snapshots,
    page_ingest,
    refresh,
    review_export,
    schema_update,
    star_loads,
)
from platewatch.quality import sql_script, validation
from platewatch.registry import all_queries
from platewatch.session import start_session
from platewatch.streaming import jobs
from platewatch.warehouse.catalog import register_in_database, register_with_views


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of the queries that ``list`` shows."""
    return all_queries()[name](spark, data_dir)


def run_sql(spark: SparkSession, gold_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement on the gold tables and views."""
    register_with_views(spark, gold_dir)
    return spark.sql(statement)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "refresh": refresh.refresh,
    "build-star": builds.write_star,
    "build-star-from-downloads": agency_files.write_star_from_downloads,
    "load-recalls": star_loads.load_recalls,
    "build-adverse-events": builds.write_adverse_events,
    "build-species": builds.write_species,
    "build-yearly-summary": builds.write_yearly_summary,
    "publish": gold.publish,
    "refresh-catalog": gold.refresh_catalog,
    "register-database": register_in_database,
    "update-schemas": schema_update.update_schemas,
    "validate": validation.validate_star,
    "quality-script": sql_script.run_quality_script,
    "export-review": review_export.export_review,
    "land-feeds": landing.land_feeds,
    "ingest-downloads": agency_files.ingest_downloads,
    "ingest-pages": page_ingest.ingest_pages,
    "upsert-pages": enforcement_upsert.upsert_pages,
    "export-outbreaks": outbreak_snapshots.export_snapshot,
    "merge-outbreaks": outbreak_snapshots.merge_newest_snapshot,
    "load-companies": company_loads.load_companies,
    "raise-alerts": alerts.raise_alerts,
    "follow-alerts": jobs.follow_alerts,
    "follow-pages": jobs.follow_pages,
    "follow-reasons": jobs.follow_reasons,
    "follow-reports": jobs.follow_reports,
    "follow-quality": jobs.follow_quality,
    "query": run_query,
    "sql": run_sql,
}

_CONVERTERS = {"int": int, "date": date.fromisoformat}


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation == "bool":
        subparser.add_argument(flag, action="store_true")
        return
    choices = {"name": all_queries(), "stop_after": refresh.STAGES}
    subparser.add_argument(
        flag,
        type=_CONVERTERS.get(parameter.annotation, str),
        required=parameter.default is parameter.empty,
        default=parameter.default,
        choices=choices.get(parameter.name),
        metavar=parameter.name.upper(),
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="platewatch", description="Build and query the food-safety warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show all queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(function),
            description=_get_help_summary(function),
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print so many rows of the result",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, starting one if none is provided."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, function in all_queries().items():
            print(f"{name}: {_get_help_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("platewatch").setLevel(logging.INFO)
    output_path = options.pop("save_to")
    rows_to_show = options.pop("show")
    spark = spark or start_session()
    result = COMMANDS[command](spark, **options)
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)
