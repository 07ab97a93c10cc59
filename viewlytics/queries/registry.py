"""Discovery and lookup of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from viewlytics import queries

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all modules in this package, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    queries_per_module = (
        get_module_queries(importlib.import_module(module.name)) for module in modules
    )
    return {
        name: query
        for module_queries in queries_per_module
        for name, query in module_queries.items()
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference DuckDB SQL, or None if it has no single correct result."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
