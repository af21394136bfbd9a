"""Discovery and lookup of the built-in queries by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from logloom.plans import (
    exchange,
    gateway,
    insights,
    messages,
    names,
    people,
    steps,
    stores,
    texts,
    upkeep,
)

_QUERY_MODULES = (
    texts,
    people,
    names,
    stores,
    gateway,
    messages,
    exchange,
    upkeep,
    insights,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str:
    """Return a query's equivalent DuckDB SQL over the landed tables. Not all queries have one."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
