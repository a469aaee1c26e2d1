"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.queries import (
    baskets,
    dashboard,
    etl,
    maintenance,
    markets,
    models,
    quality,
    requests,
    series,
    sketches,
    streams,
)

QUERY_MODULES = (
    etl,
    dashboard,
    baskets,
    requests,
    quality,
    maintenance,
    series,
    markets,
    sketches,
    models,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
