"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitmill import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions with signature (spark, data_dir), keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if (
                parameters == ["spark", "data_dir"]
                and function.__module__ == module.__name__
            ):
                queries[name] = function
    return {name: queries[name] for name in sorted(queries) if not name.startswith("_")}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if its module defines none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
