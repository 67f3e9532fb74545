"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.queries import (
    airspace,
    feeds,
    flights,
    jobs,
    metrics,
    models,
    quality,
    reports,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            feeds,
            models,
            quality,
            metrics,
            reports,
            airspace,
            flights,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
