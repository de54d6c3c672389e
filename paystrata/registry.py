"""Query registry: the public functions of the `queries` modules, each taking a session and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_AREAS = (
    "sources",
    "operators",
    "plans",
    "reports",
    "quality",
    "fraud",
    "graph",
    "sketches",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in subpackage order."""
    modules = [
        import_module(f"paystrata.{subpackage}.queries") for subpackage in _AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries(names: Iterable[str]) -> str:
    """Format one line per query with its name and docstring."""
    queries = named_queries()
    return "\n".join(f"  {name:<29} {inspect.getdoc(queries[name])}" for name in names)
