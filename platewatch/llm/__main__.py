"""Run one corpus query and write its result: ``python -m platewatch.llm QUERY --data-dir DIR --save-to DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from platewatch.llm import queries
from platewatch.session import start_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, starting a Spark session if none is given."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    available_queries = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="platewatch.llm", description=queries.__doc__)
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument(
        "--save-to",
        required=True,
        help="write the result to this new folder as Parquet",
    )
    args = parser.parse_args(argv)
    available_queries[args.query](
        spark or start_session(), args.data_dir
    ).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
