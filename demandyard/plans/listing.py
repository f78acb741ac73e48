"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandyard.plans import (
    analysis,
    dashboards,
    dimensions,
    facts,
    ingestion,
    loads,
    measures,
    monitoring,
    quality,
    reports,
    streams,
)

_QUERY_MODULES = (
    loads,
    ingestion,
    dimensions,
    facts,
    quality,
    reports,
    measures,
    dashboards,
    analysis,
    monitoring,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
