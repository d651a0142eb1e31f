"""Shared model utilities: aggregation over training data and prediction from stored arrays.

Most models are fitted from sums over rows. Each task computes partial sums with NumPy, and these
are combined by tree aggregation, so only model-sized arrays ever leave the executors.
"""

import io
import math
import warnings
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, spark_partition_id

from ganttry.common.storage import Location
from ganttry.functions.vectors import to_matrix
from ganttry.models.sparse import SparseRows

MAX_MERGED_BYTES = 64 << 20
MAX_COLLECTED_BYTES = 1 << 20
BLOCK_VALUES = 1 << 22
PREDICTION_BLOCK_ROWS = 256

# Spark sends Python thousands of rows per batch, so a packed block is stored as many small rows.
PIECE_BYTES = 1 << 10

# (features, targets) pairs. Each target matrix holds at most about `BLOCK_VALUES` values.
Blocks = Iterator[tuple[SparseRows, np.ndarray]]


class SummaryStats(NamedTuple):
    """The row count, and the mean and population variance of every feature and target."""

    rows: int
    feature_mean: np.ndarray
    feature_variance: np.ndarray
    target_mean: np.ndarray
    target_variance: np.ndarray


@dataclass(frozen=True)
class TrainingSet:
    """Training rows of (draw, features, label), where `draw` is a deterministic random number.

    If `classes` is positive, labels are zero-based class indices. The leading features are the
    one-hot slot indices of categorical columns whose sizes are given by `slot_counts`. Tasks never
    expand them into dense one-hot vectors.
    """

    rows: DataFrame
    classes: int = 0
    slot_counts: Sequence[int] = ()

    def mapped(
        self, transform: Callable[[Blocks], Blocks], precision: type = np.float32
    ) -> "TrainingSet":
        """Apply `transform` and pack the blocks at `precision` for repeated `total` calls."""
        read_blocks = self._reader()

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, y in transform(read_blocks(batches)):
                arrays = x.indices, x.values.astype(precision), y.astype(np.float64)
                packed = b"".join(array.tobytes() for array in arrays)
                offsets = np.append(
                    np.arange(0, len(packed) or 1, PIECE_BYTES), len(packed)
                )
                buffers = [
                    None,
                    pa.py_buffer(offsets.astype(np.int32)),
                    pa.py_buffer(packed),
                ]
                chunks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
                shape = np.int64(
                    [len(x), x.slots, *(array.nbytes for array in arrays[:2])]
                )
                shapes = [
                    pa.nulls(len(chunks) - 1, pa.binary()),
                    pa.array([shape.tobytes()]),
                ]
                yield pa.record_batch(
                    {"piece": chunks, "shape": pa.concat_arrays(shapes)}
                )

        packed_df = self.rows.mapInArrow(pack, "piece binary, shape binary")
        return _PackedBlocks(packed_df, precision=precision)

    def tabulated(
        self, block_fn: Callable[[SparseRows], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Return a DataFrame of the rows that `block_fn` yields for each block's features."""
        read_blocks = self._reader()

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, _ in read_blocks(batches):
                yield from block_fn(x)

        return self.rows.mapInArrow(map_blocks, schema)

    def total(
        self, partition_fn: Callable[[Blocks], np.ndarray | int], values: int
    ) -> np.ndarray:
        """Sum per-partition arrays of about `values` elements and return the flattened result.

        `partition_fn` may return 0 for an empty partition, as the built-in `sum` does. Executors
        merge the partial sums in a deterministic order until only one remains or their combined
        size is small enough to collect.
        """
        read_blocks = self._reader()

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_partial_sum(partition_fn(read_blocks(batches)))

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = (part.as_py() for batch in batches for part in batch["part"])
            return _serialize_partial_sum(sum(map(np.frombuffer, partial_sums)))

        sums_df = self.rows.mapInArrow(sum_partition, "part binary")
        fan_in = max(2, MAX_MERGED_BYTES // (8 * values))
        num_parts = self._partitions
        while num_parts > min(fan_in, max(1, MAX_COLLECTED_BYTES // (8 * values))):
            num_parts = math.ceil(num_parts / fan_in)
            keyed_df = sums_df.withColumn("origin", spark_partition_id())
            sorted_df = keyed_df.repartitionById(
                num_parts, "origin"
            ).sortWithinPartitions("origin")
            sums_df = sorted_df.mapInArrow(merge_partial_sums, "part binary")
        collected = [np.frombuffer(row.part) for row in sums_df.collect()]
        require_rows(len(collected))
        return sum(collected)

    def _reader(self) -> Callable[[Iterator[pa.RecordBatch]], Blocks]:
        """Return a batch-to-block decoder. Targets are the label, one-hot encoded for classes."""
        classes = self.classes
        slot_counts = self.slot_counts
        rows_per_block = math.ceil(BLOCK_VALUES / (1 + classes))

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Blocks:
            for batch in batches:
                for start in range(0, batch.num_rows, rows_per_block):
                    block = batch.slice(start, rows_per_block)
                    labels = block["label"].to_numpy()[:, None]
                    targets = labels == np.arange(classes) if classes else labels
                    features = SparseRows.of(to_matrix(block["features"]), slot_counts)
                    yield features, targets.astype(np.float64)

        return read_blocks

    @cached_property
    def _partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()

    @property
    def slots(self) -> int:
        return sum(self.slot_counts)

    @cached_property
    def width(self) -> int:
        """The number of features, or 0 if there are no rows."""
        first_row = self.rows.selectExpr("size(features)").first()
        return first_row[0] + self.slots - len(self.slot_counts) if first_row else 0

    @cached_property
    def summary(self) -> SummaryStats:
        """Feature and target means and variances, computed in a single pass."""
        require_rows(self.width)
        slots = self.slots
        num_columns = self.width + max(self.classes, 1) + 1

        def sum_moments(blocks: Blocks) -> np.ndarray:
            sums, squares = totals = np.zeros((2, num_columns))
            for x, y in blocks:
                augmented = x.with_values(
                    np.column_stack([x.values, y, np.ones(len(x))])
                )
                augmented.add_transposed(sums, np.ones(len(x)))
                squares[slots:] += (augmented.values**2).sum(axis=0)
            squares[:slots] = sums[:slots]
            return totals

        sums = self.total(sum_moments, 2 * num_columns).reshape(2, -1)
        num_rows = int(sums[0, -1])
        mean, mean_square = sums[:, :-1] / num_rows
        variance = np.maximum(mean_square - mean**2, 0)
        dim = self.width
        return SummaryStats(
            num_rows, mean[:dim], variance[:dim], mean[dim:], variance[dim:]
        )

    def sample(self, count: int) -> SparseRows:
        """Sample `count` rows and deduplicate their features, independently of partitioning."""
        sampled = self.rows.orderBy("draw").limit(count).select("features").toArrow()
        require_rows(len(sampled))
        return SparseRows.of(
            np.unique(to_matrix(sampled["features"]), axis=0), self.slot_counts
        )

    def shuffled(self, shards: int) -> "TrainingSet":
        """Randomly shard and order the rows, independently of the input partitioning."""
        shuffled_df = self.rows.repartition(shards, "draw").sortWithinPartitions("draw")
        return replace(self, rows=shuffled_df)


@dataclass(frozen=True)
class _PackedBlocks(TrainingSet):
    """Serialized blocks, each split across consecutive rows.

    Every row holds a chunk of bytes in `piece`. Only a block's last row has a non-null `shape`.
    """

    precision: type = np.float32

    def _reader(self) -> Callable[[Iterator[pa.RecordBatch]], Blocks]:
        dtypes = np.int64, self.precision, np.float64

        def unpack(batches: Iterator[pa.RecordBatch]) -> Blocks:
            for packed, (num_rows, slots, *byte_sizes) in _reassemble_blocks(batches):
                indices, values, targets = (
                    np.require(segment.view(dtype), requirements="A").reshape(
                        num_rows, -1
                    )
                    for segment, dtype in zip(
                        np.split(packed, np.cumsum(byte_sizes)), dtypes
                    )
                )
                yield SparseRows(
                    indices, values.astype(np.float64, copy=False), slots
                ), targets

        return unpack


def _reassemble_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Yield the bytes and shape of each packed block, even if it spans multiple batches."""
    pending = []
    for batch in batches:
        chunks = batch["piece"]
        shapes = batch["shape"]
        first = 0
        _, offsets_buffer, data = chunks.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32, len(chunks) + 1, 4 * chunks.offset
        )
        data = np.frombuffer(data, np.uint8)
        for last in np.flatnonzero(shapes.is_valid()):
            pending.append(data[offsets[first] : offsets[last + 1]])
            yield np.concatenate(pending), np.frombuffer(
                shapes[last].as_py(), np.int64
            ).tolist()
            pending, first = [], last + 1
        pending.append(data[offsets[first] : offsets[-1]])


def require_rows(count: int) -> None:
    if not count:
        raise ValueError("There are no rows to train on")


def warn_if_not_converged(converged: bool, budget: str) -> None:
    """Warn if a fit exhausted its iteration budget before reaching its tolerance."""
    if not converged:
        warnings.warn(
            f"The fit was still improving after {budget}.", RuntimeWarning, stacklevel=3
        )


def _serialize_partial_sum(partial_sum: np.ndarray | int) -> Iterator[pa.RecordBatch]:
    if isinstance(partial_sum, np.ndarray):
        yield pa.record_batch({"part": [partial_sum.astype(np.float64).tobytes()]})


@dataclass(frozen=True)
class ArrayModel:
    """A fitted model whose fields are NumPy arrays and scalars."""

    def evaluate(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Return the predicted value or class index for each row."""
        raise NotImplementedError

    def slot_weights(self, slots: int) -> np.ndarray:
        """Return one weight row per slot. The model uses only the sum of the active slots' rows."""
        return np.zeros((slots, 0))

    def on_slot_sums(self, slots: int) -> "ArrayModel":
        """Return an equivalent model that takes summed slot weights in place of the slots."""
        raise NotImplementedError

    def predict(
        self, df: DataFrame, output: str = "prediction", slot_counts: Sequence[int] = ()
    ) -> DataFrame:
        """Add a prediction column computed from `features`. Null features give a null prediction.

        This broadcasts the model. `Model.predict` first checks the part that grows with the data.
        """
        model_cls = type(self)
        broadcast = df.sparkSession.sparkContext.broadcast(self._values())

        def predict_batch(features: pa.Array) -> pa.Array:
            valid = features.is_valid().to_numpy(zero_copy_only=False)
            result = np.zeros(len(features))
            if valid.any():
                x = to_matrix(features.drop_null())
                result[valid] = _predict_in_blocks(
                    model_cls(**broadcast.value), x, slot_counts
                )
            return pa.array(result, mask=~valid)

        return df.withColumn(output, arrow_udf(predict_batch, "double")("features"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fields to `<path>.npz`."""
        save_arrays(spark, f"{path}.npz", self._values())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ArrayModel":
        """Load the model from `<path>.npz`."""
        return cls(**load_arrays(spark, f"{path}.npz"))

    def _values(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}


class Untrained(ArrayModel):
    """A placeholder model used when there is no training data. It always predicts null."""

    def predict(
        self, df: DataFrame, output: str = "prediction", slot_counts: Sequence[int] = ()
    ) -> DataFrame:
        return df.withColumn(output, lit(None).cast("double"))


def save_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Write arrays and scalars to a single `.npz` file."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    Location(spark, path).write(buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays and scalars written by `save_arrays`."""
    arrays = np.load(io.BytesIO(Location(spark, path).read()), allow_pickle=False)
    return {name: array[()] for name, array in arrays.items()}


def _predict_in_blocks(
    model: ArrayModel, features: np.ndarray, slot_counts: Sequence[int]
) -> np.ndarray:
    # Floating-point rounding in matrix products depends on the shape. Fixed-size blocks ensure that
    # identical rows get identical predictions, and they bound memory usage.
    padded = np.pad(
        features, [(0, -len(features) % PREDICTION_BLOCK_ROWS), (0, 0)], "edge"
    )
    blocks = np.split(padded, len(padded) // PREDICTION_BLOCK_ROWS)
    predictions = [
        model.evaluate(SparseRows.of(block, slot_counts)) for block in blocks
    ]
    return np.concatenate(predictions)[: len(features)]


def outputs_to_predictions(outputs: np.ndarray, is_classifier: bool) -> np.ndarray:
    """Return each row's highest-scoring class, or its single output for a regressor."""
    return outputs.argmax(axis=1) if is_classifier else outputs[:, 0]


def exclude_absent_classes(bias: np.ndarray, dataset: TrainingSet) -> np.ndarray:
    """Return `bias` with -inf for classes without training rows, so they are never predicted."""
    return (
        np.where(dataset.summary.target_mean > 0, bias, -np.inf)
        if dataset.classes
        else bias
    )
