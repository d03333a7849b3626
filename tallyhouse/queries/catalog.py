"""Find queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    cleaning,
    fraud,
    learning,
    portfolio,
    reports,
    service,
    streams,
    warehouse,
)

QUERY_MODULES = (
    warehouse,
    cleaning,
    reports,
    fraud,
    portfolio,
    service,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
