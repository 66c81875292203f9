"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``sources.tables`` describes the
tables. Each ``*_sql`` module holds the DuckDB reference SQL used to test the matching module.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "jobs",
    "steps",
    "selections",
    "diagnostics",
    "relations",
    "streams",
    "learning",
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
