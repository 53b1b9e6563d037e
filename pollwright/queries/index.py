"""Index of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pollwright.queries import (
    connectors,
    documents,
    extraction,
    fetching,
    jobs,
    monitoring,
    registry,
    reports,
    scheduling,
    streams,
)

_MODULES = (
    jobs,
    documents,
    connectors,
    fetching,
    extraction,
    scheduling,
    registry,
    reports,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
