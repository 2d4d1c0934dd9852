"""DuckDB reference implementations of the queries, used to cross-check results on small datasets.

Each lives in the ``sql`` directory next to its Spark query and reads the feeds through views of the same name. They
favour the simplest approach (all-pairs joins, a global sort) and share no code with the Spark jobs. A file
declares its dependencies with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def duckdb_sql(name: str) -> str:
    """Return the named SQL statement with its dependencies included."""
    return with_dependency_ctes(statements()[name])


def with_dependency_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(statements()[dep]), dep)
        )
    )
