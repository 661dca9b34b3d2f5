"""Predefined reports and jobs over a folder of input tables.

Each is a function ``(spark, tables) -> DataFrame`` that uses the default settings, where ``tables`` is
the folder described in ``stockcast.sources.tables``. Jobs write their output to a new subfolder of
``spark.checkpoint.dir``. To customize paths or settings, call the underlying operators and plans.
"""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from stockcast.queries import (
    accuracy,
    catalog,
    forecasts,
    ingestion,
    planning,
    profiles,
    runs,
    sales,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order."""
    modules = (
        ingestion,
        catalog,
        sales,
        profiles,
        forecasts,
        accuracy,
        planning,
        updates,
        runs,
    )
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
