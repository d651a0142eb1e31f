"""Broadcast this package's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class WorkerCachedValue(Generic[Value]):
    """A bounded-size broadcast value that each Python worker unpickles once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
            del cache["pickled"]
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only when no further query will read the value."""
        self._broadcast.destroy()
