"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from knockwatch.queries import (
    deliveries,
    detection,
    estimates,
    history,
    landing,
    live,
    logs,
    measurements,
    serving,
)

QUERY_MODULES = (
    logs,
    landing,
    history,
    detection,
    deliveries,
    live,
    serving,
    measurements,
    estimates,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
