"""Query discovery. A query is a public function whose first two parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

_PACKAGES = (
    "staging",
    "taxonomy",
    "warehouse",
    "plans",
    "quality",
    "reports",
    "streaming",
    "insights",
)


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in layer order."""
    queries = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"platewatch.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for _, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_local_public = (
                    function.__module__ == module_info.name
                    and not function.__name__.startswith("_")
                )
                if is_local_public and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    queries[function.__name__] = function
    return queries
