"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced.

    Aggregates over an empty array, which passes the initial value directly to the finish function.
    """
    return F.aggregate(F.array(), value, lambda acc, _element: acc, func)


def once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into each filter condition, but does not
    inline the output of a generator.
    """
    return F.explode(F.array(value))
