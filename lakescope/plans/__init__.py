"""Predefined queries. Each takes a Spark session and the directory containing the input tables.

Queries that write output use a new directory under the session's shared directory; use `lakescope.jobs` and
`lakescope.streaming` to choose the location. A `.sql` file next to a query contains the equivalent DuckDB SQL.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "lake",
    "feeds",
    "archive",
    "scans",
    "profiles",
    "products",
    "runs",
    "streams",
    "predictions",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, if any. The SQL reads views named after the input tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
