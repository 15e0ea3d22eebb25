"""Predefined queries over a directory of Parquet tables, each taking `(spark, data_dir)`.

A query that wraps a job runs it with a scratch output path and returns the job's output. Where the
result can be expressed in plain SQL, a DuckDB reference statement is defined next to the query as
`<NAME>_SQL`, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name.startswith("_"):
            continue
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
