"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fairweather.queries import (
    activities,
    cities,
    climate,
    loads,
    models,
    places,
    quality,
    star,
    streams,
    weather,
)

QUERY_MODULES = (
    cities,
    loads,
    weather,
    climate,
    activities,
    places,
    star,
    quality,
    streams,
    models,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
