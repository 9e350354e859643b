"""Predefined queries. Each is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables of :mod:`starmart.sources.tables`. Queries that write data use
a scratch folder; to keep the output, call the job they wrap with a folder of your own.

Where a query can be expressed in plain SQL, a DuckDB file of the same name is stored next to it.
These files are reference implementations that favor clarity over scalability, and the tests
compare query results against them.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from datetime import date
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Queries that replay history as incremental loads split the feeds at these ingestion dates.
LOAD_CUTOFFS = (date(2025, 5, 1), date(2025, 6, 1))


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions of this package's subpackages), keyed by name."""
    subpackages = (
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, subpackages)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_definitions() -> dict[str, str]:
    """Return the contents of every SQL definition file, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def load_expected_sql(name: str) -> str:
    """Build a single DuckDB statement that computes a query's expected rows from the input tables.

    A definition declares its dependencies in a ``-- uses:`` line; they are prepended as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_definitions()[cte_name]
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
