"""Arithmetic on vectors stored as arrays, in columns and in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    lit,
    sqrt,
    try_divide,
    zip_with,
)

from ganttry.functions.core import ColumnLike, column


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """The dot product, in double precision."""
    products = zip_with(column(left), column(right), lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def cosine_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """One minus the cosine; null if either vector is all zeros."""
    return 1 - try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def is_nonzero(vector: ColumnLike) -> Column:
    """Whether any element differs from zero, so that the vector has a direction."""
    vector = column(vector)
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long, non-null lists as a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.asarray(vectors.flatten(), dtype=np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of `matrix` as an Arrow column of lists. NaN becomes a null element."""
    rows, width = matrix.shape
    offsets = pa.array(np.arange(rows + 1) * width, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """`matrix` with every row scaled to length one. Zero rows become NaN."""
    with np.errstate(invalid="ignore", divide="ignore"):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
