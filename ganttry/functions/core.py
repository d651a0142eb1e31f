"""Helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, get, transform

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote `name` as an SQL identifier, so that dots and spaces in spreadsheet headers are safe."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnLike) -> Column:
    """Return a Column unchanged, or resolve a string as an exact column name."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to an expensive `value`, evaluating it once however often `body` references it."""
    return get(transform(array(value), lambda x: body(x)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive `value` so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, but stops at a generator.
    Like any generator, this must be a top-level column of its `select`.
    """
    return explode(array(value))
