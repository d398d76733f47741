"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import (
    dashboard,
    estimates,
    history,
    ingest,
    live,
    network,
    punctuality,
    quality,
    state,
    upkeep,
)

_QUERY_MODULES = (
    ingest,
    dashboard,
    state,
    upkeep,
    quality,
    history,
    punctuality,
    live,
    network,
    estimates,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
