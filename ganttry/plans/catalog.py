"""Registry of all predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ganttry.plans import (
    boards,
    documents,
    exports,
    register,
    risk_models,
    schedules,
    services,
    sheets,
    similarity,
    words,
)

_MODULES = (
    exports,
    schedules,
    sheets,
    services,
    boards,
    register,
    words,
    similarity,
    risk_models,
    documents,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
