"""Running NumPy code over a column of texts, a bounded number of bytes at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ganttry.functions.core import ColumnLike, column, evaluate_once
from ganttry.llm.arrays import run_start_mask

CHUNK_BYTES = 1 << 20

# What a row counts for besides its text, which bounds the rows of a chunk of tiny texts.
_ROW_BYTES = 64

Columns = Mapping[str, Any]


def sanitize_text(text: ColumnLike) -> Column:
    """A text as tasks expect it: never null, and valid UTF-8."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def temp_column_name() -> str:
    """A name for a working column that no input has."""
    return f"_{uuid.uuid4().hex}"


def slices(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Runs of rows that weigh less than `limit` without their last row."""
    before = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(run_start_mask(before // limit)).tolist()
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rows in runs that hold about `size` bytes of `text`. A text is never cut."""
    for batch in batches:
        yield from slices(
            batch, pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, size
        )


def map_partitions(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields its columns by name."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, layout) for columns in work(batches))
        _release_memory()

    return frame.mapInArrow(run, schema)


def map_chunks(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """The rows that `work` makes of each chunk of a frame with a `text` column."""
    return map_partitions(
        frame, lambda batches: map(work, iter_chunks(batches, size)), schema
    )


def with_text_metrics(
    docs: DataFrame,
    text_col: str,
    measure: Callable[[pa.Array], Columns],
    schema: str,
    size: int = CHUNK_BYTES,
    prefix: str = "",
) -> DataFrame:
    """`docs` with the columns that `measure` gives for each text, their names after `prefix`.

    Only the texts go to Python.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def measure_texts(strings: pa.Array) -> pa.Array:
        parts = iter_chunks([pa.record_batch({"text": strings})], size)
        measured = [_to_record_batch(measure(part["text"]), layout) for part in parts]
        _release_memory()
        return pa.concat_batches(measured).to_struct_array()

    function = arrow_udf(measure_texts, fields)
    held = temp_column_name()
    return (
        docs.withColumn(held, evaluate_once(function(sanitize_text(text_col))))
        .withColumns({prefix + name: col(held)[name] for name in fields.names})
        .drop(held)
    )


def _release_memory() -> None:
    """Hand freed memory back to the system, so that an idle worker does not keep its peak size."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, layout: pa.Schema) -> pa.RecordBatch:
    def convert(values: Any, kind: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(kind)
        is_hash = isinstance(values, np.ndarray) and values.dtype == np.uint64
        return pa.array(values.view(np.int64) if is_hash else values, kind)

    return pa.record_batch(
        [convert(columns[field.name], field.type) for field in layout], layout
    )
