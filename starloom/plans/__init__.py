"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)``.

Queries never modify the dataset. Those that write output use a new warehouse and return rows read
back from it. That warehouse exists for the lifetime of the application, unless the session config
``spark.starloom.output.dir`` specifies a directory to persist it in.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "files",
    "cleansing",
    "dimensions",
    "facts",
    "catalog",
    "slices",
    "audits",
    "prices",
    "reports",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
