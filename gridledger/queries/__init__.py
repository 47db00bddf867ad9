"""Predefined queries over a folder of input tables, each a function of ``(spark, data_dir)``.

A query that wraps a job writes the job's outputs to a scratch folder; call the job in ``plans`` or
``streaming`` directly to persist them. Each ``*_sql`` module reimplements the corresponding module's queries
in DuckDB SQL, as an independent reference for the tests.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "workbooks",
    "archive",
    "listings",
    "reports",
    "stations",
    "demand",
    "generation",
    "forecasts",
    "streams",
    "steps",
)


def find_queries(*topics: str) -> dict[str, Query]:
    """Return the queries for the given topics (all topics by default), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in topics or TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
