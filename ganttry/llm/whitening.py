"""PCA whitening of embeddings with MLlib's `BlockMatrix`.

Raw embeddings are concentrated in a few directions, which inflates their pairwise similarity.
Whitening projects them onto their principal components and scales each component to unit variance.

Centred rows are packed into the blocks of a distributed matrix X. The scatter matrix X'X is
computed by block multiplication, its eigenvectors are computed locally, and a second block
multiplication projects the rows. Only d x d matrices, where d is the embedding dimension, are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    forall,
    lit,
    posexplode,
    size,
    spark_partition_id,
    struct,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from ganttry.common.workspace import discard, eager_shuffle_cleanup, stage
from ganttry.functions.core import ColumnLike, column
from ganttry.functions.vectors import from_matrix, to_matrix
from ganttry.llm.arrays import to_list_array

BLOCK_VALUES = 1 << 17
BLOCKS_PER_TASK = 32

# MLlib lists every block to plan a multiplication, so use panels of about this many blocks.
PANEL_BLOCKS = 1 << 16

# Components below this fraction of the largest variance are treated as floating-point noise.
NEGLIGIBLE = 1e-12

_BLOCKS = "part int, place int, height int, sums array<double>, cells binary"
_MATRIX_BLOCKS = "place struct<row: long, col: long>"


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def identity_error(self) -> float:
        """The maximum absolute difference between the covariance and the identity matrix."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform. `components` has unit columns, by descending variance."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def matrix(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_finite_vector(vector: ColumnLike) -> Column:
    """Check that a vector is non-null and contains no null, NaN or infinite values."""
    all_finite = forall(
        column(vector), lambda value: F.abs(value.cast("double")) < math.inf
    )
    return coalesce(all_finite, lit(False))


def compute_moments(vectors: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, using the scatter matrix of the centred rows.

    A vector is valid if it is finite and has the most common length among the finite, non-empty
    vectors; ties go to the shortest length. Duplicate rows are all counted. If no vector is valid,
    the result has zero dimensions.
    """
    lengths = vectors.where(is_finite_vector(vector_col)).select(
        size(column(vector_col))
    )
    width_counts = lengths.toDF("width").where("width > 0").groupBy("width").count()
    most_common = width_counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    width, count = most_common
    with _build_panels(vectors, vector_col, width, kept=[]) as panels:
        mean = sum(panel.sums() for panel in panels) / count
        return Moments(
            count, mean, sum(panel.scatter(mean) for panel in panels) / count
        )


def fit_whitening(
    vectors: DataFrame, vector_col: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit the top `components` (default: all) on the valid vectors; see `compute_moments`.

    Zero-variance components cannot be scaled and are dropped, so fewer may be returned, and none
    for empty input or identical vectors. Signs are chosen so that each component's largest entry is
    positive. Components with equal variance form an arbitrary orthogonal basis of their eigenspace.
    """
    moments = compute_moments(vectors, vector_col)
    variances, eigenvectors = np.linalg.eigh(moments.covariance)
    rounding_error = (NEGLIGIBLE * np.abs(moments.mean).max(initial=0)) ** 2
    noise_floor = max(NEGLIGIBLE * variances.max(initial=0), rounding_error)
    selected = np.flatnonzero(variances > noise_floor)[::-1][:components]
    signs = [np.sign(max(eigenvectors[:, i], key=abs)) for i in selected]
    return Whitening(moments, eigenvectors[:, selected] * signs, variances[selected])


def whiten(
    vectors: DataFrame, whitening: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Replace each vector with its whitened form, an array of doubles.

    Rows are dropped if their vector is null, is not finite or does not match the fitted dimension.
    All other rows are kept, including duplicates. Other columns are passed through regardless of
    their names or null values. Empty input produces an empty result.
    """
    width, num_components = whitening.components.shape
    if not num_components:
        empty_array = array().cast("array<double>")
        return _filter_valid_vectors(vectors, vector_col, width).withColumn(
            vector_col, empty_array
        )
    other_fields = [field for field in vectors.schema if field.name != vector_col]
    schema = StructType(
        [*other_fields, StructField(vector_col, ArrayType(DoubleType()))]
    )

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in (row for batch in batches for row in zip(*batch.columns)):
            projected = _from_dense(matrix)[: len(rows)]
            _, *other_columns = rows.values.flatten()
            yield pa.record_batch(
                [*other_columns, from_matrix(projected)], schema.names
            )

    results = [vectors.sparkSession.createDataFrame([], schema).limit(0)]
    with _build_panels(
        vectors, vector_col, width, [field.name for field in other_fields]
    ) as panels:
        for panel in panels:
            with panel.product(whitening.moments.mean, whitening.matrix) as blocks:
                joined = (
                    panel.blocks.select("block", "rows")
                    .join(blocks, "block")
                    .drop("block")
                )
                results.append(stage(joined.mapInArrow(unpack_blocks, schema)))
    return reduce(DataFrame.union, results).select(*map(column, vectors.columns))


@dataclass(frozen=True)
class _Panel:
    """A group of `count` staged blocks of up to `height` vectors, indexed from 0 by `block`."""

    blocks: DataFrame
    count: int
    height: int
    width: int

    def sums(self) -> np.ndarray:
        totals = self.blocks.select(posexplode("sums")).groupBy("pos").agg(F.sum("col"))
        return totals.toArrow().sort_by("pos").column(1).to_numpy()

    def scatter(self, mean: np.ndarray) -> np.ndarray:
        """Compute the scatter matrix X'X of the centred rows X."""
        with self._centred(mean, side_by_side=1) as centred:
            # X'X is a single block, and only the JVM overload can split its sum across tasks.
            product = _to_java_matrix(centred.transpose()).multiply(
                _to_java_matrix(centred), self._tasks
            )
            with _with_shuffle_cleanup(
                BlockMatrix(product, self.width, self.width)
            ) as scatter:
                return scatter.toLocalMatrix().toArray()

    @contextmanager
    def product(self, mean: np.ndarray, matrix: np.ndarray) -> Iterator[DataFrame]:
        """Multiply the centred rows by `matrix` and yield a (block, matrix) DataFrame.

        MLlib partitions a product on a square grid, so a single column of blocks gets few tasks.
        To improve parallelism, the blocks are arranged in a square and multiplied by a
        block-diagonal matrix that repeats `matrix`.
        """
        spark = self.blocks.sparkSession
        grid_size = math.ceil(math.sqrt(self.count))
        indices = spark.range(grid_size, numPartitions=min(grid_size, self._tasks))
        diagonal = _build_block_matrix(
            indices, lambda i: ((i, i), matrix), matrix.shape, (grid_size, grid_size)
        )
        with self._centred(mean, grid_size) as centred, _with_shuffle_cleanup(
            centred.multiply(diagonal)
        ) as whitened:
            blocks = callMLlibFunc("getMatrixBlocks", _to_java_matrix(whitened)).toDF(
                "place", "matrix"
            )
            block_id = expr(f"place._1 * {grid_size} + place._2 AS block")
            yield blocks.select(block_id, unwrap_udt("matrix").alias("matrix"))

    @property
    def _tasks(self) -> int:
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(min(self.count, parallelism), self.count // BLOCKS_PER_TASK)

    @contextmanager
    def _centred(self, mean: np.ndarray, side_by_side: int) -> Iterator[BlockMatrix]:
        """Yield the rows minus `mean`. Partial blocks are zero-padded; products are unaffected."""
        shape = self.height, self.width

        def centre_block(
            block_id: int, height: int, buffer: bytes
        ) -> tuple[tuple[int, int], np.ndarray]:
            values = np.zeros(shape)
            itemsize = len(buffer) // (height * shape[1])
            values[:height] = (
                np.frombuffer(buffer, f"f{itemsize}").reshape(height, -1) - mean
            )
            return divmod(block_id, side_by_side), values

        blocks_df = self.blocks.select("block", "height", "cells")
        grid_shape = math.ceil(self.count / side_by_side), side_by_side
        matrix = _build_block_matrix(blocks_df, centre_block, shape, grid_shape).cache()
        try:
            yield matrix
        finally:
            _to_java_matrix(matrix).blocks().unpersist(False)


def _filter_valid_vectors(vectors: DataFrame, vector_col: str, width: int) -> DataFrame:
    matches_width = size(column(vector_col)) == width
    return vectors.where(is_finite_vector(vector_col) & matches_width & lit(width > 0))


@contextmanager
def _build_panels(
    vectors: DataFrame, vector_col: str, width: int, kept: Sequence[str]
) -> Iterator[list[_Panel]]:
    """Pack each partition's valid vectors into blocks, storing the `kept` columns in `rows`.

    Packing needs no shuffle. The blocks are staged so that their IDs are stable across task retries.
    """
    is_float32 = vectors.schema[vector_col].dataType.elementType == FloatType()
    vector = column(vector_col).cast("array<float>" if is_float32 else "array<double>")
    row = struct(lit(True).alias(vector_col), *map(column, kept))
    valid_df = (
        _filter_valid_vectors(vectors, vector_col, width)
        .select(vector, row)
        .toDF("vector", "row")
    )
    height = max(1, BLOCK_VALUES // width)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, height)
            for batch in batches
            for i in range(0, len(batch), height)
        )
        for index, block in enumerate(chunks):
            values = to_matrix(block["vector"])
            metadata = np.array(
                [[block["part"][0].as_py()], [index], [len(block)]], np.int32
            )
            buffer = values.astype(np.float32 if is_float32 else np.float64).tobytes()
            row_list = to_list_array(block["row"], np.array([0, len(block)]))
            yield pa.record_batch(
                [*metadata, [values.sum(axis=0)], [buffer], row_list], schema.names
            )

    schema = StructType.fromDDL(_BLOCKS).add(
        "rows", ArrayType(valid_df.schema["row"].dataType)
    )
    blocks = stage(
        valid_df.withColumn("part", spark_partition_id()).mapInArrow(
            pack_blocks, schema
        )
    )
    partition_stats = (
        blocks.groupBy("part")
        .agg(F.count("*"), F.max("height"))
        .toArrow()
        .sort_by("part")
    )
    partition_ids, counts, heights = (
        values.to_numpy() for values in partition_stats.columns
    )
    starts, panels = np.cumsum(counts) - counts, []
    for _, group in groupby(
        range(len(partition_stats)), lambda i: starts[i] // PANEL_BLOCKS
    ):
        indices = list(group)
        offsets = pa.table(
            {
                "part": partition_ids[indices],
                "first": starts[indices] - starts[indices[0]],
            }
        )
        indexed_blocks = (
            blocks.where(
                col("part").between(
                    int(partition_ids[indices[0]]), int(partition_ids[indices[-1]])
                )
            )
            .join(broadcast(vectors.sparkSession.createDataFrame(offsets)), "part")
            .withColumn("block", expr("int(first + place)"))
        )
        panels.append(
            _Panel(
                indexed_blocks,
                int(counts[indices].sum()),
                int(heights[indices].max()),
                width,
            )
        )
    with eager_shuffle_cleanup(vectors.sparkSession):
        yield panels
    discard(blocks)


@contextmanager
def _with_shuffle_cleanup(product: BlockMatrix) -> Iterator[BlockMatrix]:
    """Yield a matrix product, then delete its shuffle files to free disk space."""
    yield product
    _to_java_matrix(product).blocks().cleanShuffleDependencies(True)


def _build_block_matrix(
    df: DataFrame,
    block_fn: Callable,
    shape: tuple[int, int],
    grid_shape: tuple[int, int],
) -> BlockMatrix:
    """Build a `BlockMatrix` with a `grid_shape` grid of blocks, each of the given `shape`.

    `block_fn` maps each row of `df` to a block's coordinates and values. Blocks are sent to the JVM
    as Arrow buffers because PySpark's constructor pickles them value by value.
    """
    schema = StructType.fromDDL(_MATRIX_BLOCKS).add("matrix", MatrixUDT())
    coords_type, matrix_type = to_arrow_schema(schema).types

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            coords, values = block_fn(*(scalar.as_py() for scalar in row))
            columns = [pa.array([coords], coords_type), _to_dense(values, matrix_type)]
            yield pa.record_batch(columns, ["place", "matrix"])

    blocks = df.mapInArrow(pack_blocks, schema)
    matrix_shape = np.multiply(shape, grid_shape).tolist()
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", blocks, *shape, *matrix_shape), *shape
    )


def _to_dense(values: np.ndarray, matrix_type: pa.StructType) -> pa.StructArray:
    """Encode a dense matrix as a `MatrixUDT` struct in row-major order."""
    flat_values = to_list_array(values.ravel(), np.array([0, values.size]))
    field_values = (
        [1],
        [values.shape[0]],
        [values.shape[1]],
        [None],
        [None],
        flat_values,
        [True],
    )
    arrays = [
        pa.array(value).cast(field.type)
        for value, field in zip(field_values, matrix_type)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(matrix_type))


def _from_dense(matrix: pa.StructScalar) -> np.ndarray:
    order = "C" if matrix["isTransposed"].as_py() else "F"
    return (
        matrix["values"]
        .values.to_numpy()
        .reshape(matrix["numRows"].as_py(), -1, order=order)
    )


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model
