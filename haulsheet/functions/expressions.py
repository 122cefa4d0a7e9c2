"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, get, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` for use in a projection so downstream filters and joins don't recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    duplicates expensive text processing. It never does this with the output of a generator.
    """
    return explode(array(value))


def array_of(column_names: Iterable[str]) -> Column:
    """Combine columns into an array so that a single expression can process a wide record."""
    return expr(f"array({', '.join(f'`{name}`' for name in column_names)})")


def name_at(column_names: Iterable[str], index: Column) -> Column:
    """Return the name of the column at a zero-based index in ``array_of(column_names)``."""
    return get(expr(f"array({', '.join(map(repr, column_names))})"), index)
