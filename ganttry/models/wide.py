"""Distributed least squares for models with too many one-hot slots to collect on every pass.

The normal equations are sparse, so they are aggregated once and persisted on the executors:

* Slots are partitioned round-robin into *stripes*. A stripe holds its slots' products with the
  dense columns, and their segment of the solver's vectors.
* *Tiles* hold the co-occurrence counts of slot pairs.

In each conjugate gradient iteration, stripes send every tile the values of the slots it references,
and tiles return partial sums. The driver collects only a few inner products per iteration, and the
weights once at the end.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ganttry.common.workspace import discard, stage_and_count
from ganttry.models.sparse import NO_SLOT, SparseRows
from ganttry.models.training import Blocks, TrainingSet

STRIPE_VALUES = 1 << 21
TILE_PAIRS = 1 << 20

# Checkpoint the solver's vectors at this interval to bound recomputation after an executor is lost.
PASSES_PER_CHECKPOINT = 16


@dataclass(frozen=True)
class WideProblem:
    """A regression of the label on one-hot slots and dense columns, in well-scaled coordinates.

    Multiplying the values of `blocks` by `columns` gives the dense columns, the label and the
    constant 1. Each slot's column is multiplied by `scale` applied to its count. If `alpha` is
    positive, it is the L2 penalty added to the squared error, and the tolerance is relative.
    Otherwise the slots are centered, the other columns must already be centered, and the label
    must have unit norm.
    """

    blocks: TrainingSet
    slots: int
    columns: np.ndarray
    scale: Callable[[np.ndarray], np.ndarray]
    alpha: float = 0.0

    def solve(
        self, tolerance: float, max_passes: int
    ) -> tuple[np.ndarray, np.ndarray, int, bool]:
        """Return the unscaled slot weights, dense column weights, pass count and convergence flag.

        If the solution is not unique, this is the minimum-norm one in the scaled coordinates.
        """
        dim = self.columns.shape[1]
        dense = self.columns[:, :-2]
        gram = self.blocks.total(
            partial(_dense_gram_matrix, self.columns), dim**2
        ).reshape(dim, dim)
        centering = 0 if self.alpha else gram[-1, -1] ** -0.5
        pairs_df, num_pairs = stage_and_count(
            self.blocks.tabulated(_count_slot_pairs, "pair long, rows long")
        )
        parallelism = pairs_df.sparkSession.sparkContext.defaultParallelism
        num_tiles = max(parallelism, math.ceil(num_pairs / TILE_PAIRS))
        num_stripes = max(
            parallelism, math.ceil(self.slots * (dim + 4) / STRIPE_VALUES)
        )
        tiles = _persist(_build_tiles(pairs_df, num_tiles, num_stripes))
        stripes = _persist(self._stripes(tiles, num_stripes, centering))
        try:
            regularized_gram = gram[:-2, :-2] + self.alpha * dense.T @ dense
            equations = _NormalEquations(
                stripes, tiles, regularized_gram, gram[:-2, -2]
            )
            return equations.solve(self.slots, tolerance, self.alpha > 0, max_passes)
        finally:
            stripes.unpersist()
            tiles.unpersist()
            discard(pairs_df)

    def _stripes(self, tiles: RDD, count: int, centering: float) -> RDD:
        """Build each stripe's part of the equations, with the local slot indices of each tile."""
        slots = self.slots
        dim = self.columns.shape[1]
        scale_fn = self.scale
        alpha = self.alpha

        def sum_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((math.ceil(slots / count), dim))
            stripe_id = None
            for batch in batches:
                indices, (stripe_id, *_) = np.divmod(batch["slot"].to_numpy(), count)
                np.add.at(
                    sums, indices, batch["sums"].flatten().to_numpy().reshape(-1, dim)
                )
            if stripe_id is not None:
                yield pa.record_batch({"stripe": [stripe_id], "sums": [sums.tobytes()]})

        def get_routes(entry: tuple) -> list[tuple]:
            tile_id, tile = entry
            return [
                (stripe_id, (tile_id, indices))
                for stripe_id, indices in tile["places"].items()
            ]

        def build_stripe(parts: tuple) -> dict:
            partial_sums, routes = parts
            sums = np.zeros((math.ceil(slots / count), dim))
            for packed in partial_sums:
                sums += np.frombuffer(packed).reshape(sums.shape)
            counts, scale = sums[:, -1], scale_fn(sums[:, -1])
            return {
                "scale": scale,
                "diagonal": scale**2 * (counts + alpha),
                "coupling": scale[:, None]
                * np.column_stack([sums[:, :-2], centering * counts]),
                "target": scale * sums[:, -2],
                "places": dict(routes),
            }

        slot_sums_fn = partial(_slot_sums, self.columns)
        slot_sums_df = self.blocks.tabulated(
            slot_sums_fn, "slot long, sums array<double>"
        )
        partitioned_df = slot_sums_df.repartitionById(
            count, (col("slot") % count).cast("int")
        )
        sums_rdd = partitioned_df.mapInArrow(
            sum_by_slot, "stripe long, sums binary"
        ).rdd.map(tuple)
        return sums_rdd.cogroup(tiles.flatMap(get_routes), count).mapValues(
            build_stripe
        )


@dataclass(frozen=True)
class _NormalEquations:
    """Normal equations: RDDs for the slots, local `products` and `target` for the dense columns."""

    stripes: RDD
    tiles: RDD
    products: np.ndarray
    target: np.ndarray

    def solve(
        self, slots: int, tolerance: float, is_relative: bool, max_passes: int
    ) -> tuple[np.ndarray, np.ndarray, int, bool]:
        """Solve by conjugate gradients, using one Spark job per iteration.

        To avoid a second job, the next residual norm is predicted from the current inner products.
        The step size and the convergence check use the norm that is actually measured afterwards.
        """
        dense_vectors = _init_cg_vectors(self.target)
        step = 0.0
        beta = 0.0
        state = self.stripes.mapValues(
            lambda stripe: _with_inner_products(
                stripe, _init_cg_vectors(stripe["target"])
            )
        )
        coupling_terms = _sum_inner_products(state)[0, 3:]
        try:
            for passes in range(max_passes + 1):
                dense_vectors = _update_cg_vectors(dense_vectors, step, beta)
                dense_vectors[3] = (
                    self.products @ dense_vectors[2] + coupling_terms[:-1]
                )
                factors = np.append(dense_vectors[2], -coupling_terms[-1])
                prev_state, state = state, _persist(
                    self._multiplied(state, step, beta, factors)
                )
                if (passes + 1) % PASSES_PER_CHECKPOINT == 0:
                    state.checkpoint()
                sums = _sum_inner_products(state)
                prev_state.unpersist()
                inner = sums[:, :3] + dense_vectors[1:] @ dense_vectors[1:].T
                residual_sq = inner[0, 0]
                if not passes:
                    threshold = tolerance**2 * (residual_sq if is_relative else 1)
                if not residual_sq > threshold:
                    break
                step = residual_sq / inner[1, 2]
                beta = max(
                    1 + step * (step * inner[2, 2] - 2 * inner[0, 2]) / residual_sq, 0
                )
                coupling_terms = np.array([1, beta, -step]) @ sums[:, 3:]
            num_stripes = self.stripes.getNumPartitions()
            weights = np.zeros((math.ceil(slots / num_stripes), num_stripes))
            weights_rdd = _cogroup_values(self.stripes, state).mapValues(
                lambda parts: _weights(*parts)
            )
            for stripe_id, stripe_weights in weights_rdd.toLocalIterator():
                weights[:, stripe_id] = stripe_weights
        finally:
            state.unpersist()
        return (
            weights.ravel()[:slots],
            dense_vectors[0],
            passes,
            bool(residual_sq <= threshold),
        )

    def _multiplied(
        self, state: RDD, step: float, beta: float, factors: np.ndarray
    ) -> RDD:
        """Advance each stripe's vectors one step and multiply the new direction by the matrix."""

        def scatter(entry: tuple) -> list[tuple]:
            stripe_id, (stripe, (vectors, _)) = entry
            weights = stripe["scale"] * _update_cg_vectors(vectors, step, beta)[2]
            return [
                (tile_id, (stripe_id, weights[idx]))
                for tile_id, idx in stripe["places"].items()
            ]

        def multiply(entry: tuple) -> list[tuple]:
            tile_id, (tile, *messages) = entry
            stripe_ids, segments = zip(*sorted(messages))
            weights, sums = np.concatenate(segments), 0
            for row_idx, col_idx in (tile["ends"], tile["ends"][::-1]):
                sums += np.bincount(
                    row_idx, tile["rows"] * weights[col_idx], len(weights)
                )
            results = np.split(sums, np.cumsum([len(segment) for segment in segments]))
            return [
                (stripe_id, (tile_id, result))
                for stripe_id, result in zip(stripe_ids, results)
            ]

        def gather(parts: list) -> tuple:
            stripe, (vectors, _), *messages = parts
            vectors = _update_cg_vectors(vectors, step, beta)
            sums = np.zeros(len(stripe["scale"]))
            for tile_id, partial_sum in sorted(messages):
                sums[stripe["places"][tile_id]] += partial_sum
            slot_product = stripe["scale"] * sums + stripe["diagonal"] * vectors[2]
            vectors[3] = slot_product + stripe["coupling"] @ factors
            return _with_inner_products(stripe, vectors)

        tile_inputs = _cogroup_values(self.stripes, state).flatMap(scatter)
        tile_outputs = _cogroup_values(self.tiles, tile_inputs).flatMap(multiply)
        return _cogroup_values(self.stripes, state, tile_outputs).mapValues(gather)


def _init_cg_vectors(target: np.ndarray) -> np.ndarray:
    """Return the initial solution, residual, search direction and matrix-direction product."""
    return np.outer([0, 1, 0, 0], target)


def _update_cg_vectors(vectors: np.ndarray, step: float, beta: float) -> np.ndarray:
    solution, residual, direction, matvec = vectors
    residual = residual - step * matvec
    return np.array(
        [solution + step * direction, residual, residual + beta * direction, matvec]
    )


def _with_inner_products(
    stripe: dict, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `vectors`, and the products of the last three with each other and the coupling."""
    return vectors, np.hstack(
        [vectors[1:] @ vectors[1:].T, vectors[1:] @ stripe["coupling"]]
    )


def _weights(stripe: dict, stripe_state: tuple) -> np.ndarray:
    return stripe["scale"] * stripe_state[0][0]


def _sum_inner_products(state: RDD) -> np.ndarray:
    return state.values().map(lambda stripe_state: stripe_state[1]).sum()


def _persist(parts: RDD) -> RDD:
    return parts.persist(StorageLevel.MEMORY_AND_DISK)


def _cogroup_values(first: RDD, *others: RDD) -> RDD:
    """Cogroup the RDDs into one list of values per key, in argument order.

    `first` must have one key per partition, and is not shuffled.
    """

    def group_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        if entries := list(entries):
            yield entries[0][0], [value for _, value in entries]

    rdds = (rdd.partitionBy(first.getNumPartitions()) for rdd in others)
    return reduce(RDD.union, rdds, first).mapPartitions(
        group_partition, preservesPartitioning=True
    )


def _dense_gram_matrix(columns: np.ndarray, blocks: Blocks) -> np.ndarray | int:
    return sum(dense.T @ dense for dense in (x.values @ columns for x, _ in blocks))


def _slot_sums(columns: np.ndarray, x: SparseRows) -> Iterator[pa.RecordBatch]:
    """Sum the dense columns of a block, grouped by active slot."""
    dense = x.values @ columns
    for slots in x.indices.T:
        order = np.argsort(slots)[(slots == NO_SLOT).sum() :]
        active_slots, starts = np.unique(slots[order], return_index=True)
        if len(active_slots):
            sums = np.add.reduceat(dense[order], starts)
            offsets = np.arange(len(active_slots) + 1, dtype=np.int32) * dense.shape[1]
            sums_array = pa.ListArray.from_arrays(offsets, sums.ravel())
            yield pa.record_batch({"slot": active_slots, "sums": sums_array})


def _count_slot_pairs(x: SparseRows) -> Iterator[pa.RecordBatch]:
    """Count the co-occurrences of each pair of slots in a block."""
    for left, right in combinations(x.indices.T, 2):
        both_active = (left != NO_SLOT) & (right != NO_SLOT)
        pairs, counts = np.unique((left << 32 | right)[both_active], return_counts=True)
        yield pa.record_batch({"pair": pairs, "rows": counts})


def _build_tiles(pairs: DataFrame, count: int, num_stripes: int) -> RDD:
    """Range-partition the pairs into tiles, each indexing its slots by (stripe, local index)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"pairs": [np.column_stack(batch.columns).tobytes()]})

    def build_tile(tile_id: int, packed: Iterator[tuple]) -> Iterator[tuple]:
        entries = np.frombuffer(b"".join(row[0] for row in packed), np.int64).reshape(
            -1, 2
        )
        if len(entries):
            distinct_pairs, pair_ids = np.unique(entries[:, 0], return_inverse=True)
            slots = np.concatenate(np.divmod(distinct_pairs, 1 << 32))
            keys, coords = np.unique(
                slots % num_stripes << 32 | slots // num_stripes, return_inverse=True
            )
            stripe_ids, starts = np.unique(keys >> 32, return_index=True)
            routes = dict(
                zip(stripe_ids.tolist(), np.split(keys.astype(np.int32), starts[1:]))
            )
            coords = coords.astype(np.int32).reshape(2, -1)
            counts = np.bincount(pair_ids, entries[:, 1])
            yield tile_id, {"places": routes, "ends": coords, "rows": counts}

    packed_df = pairs.repartitionByRange(count, "pair").mapInArrow(pack, "pairs binary")
    return packed_df.rdd.mapPartitionsWithIndex(build_tile).partitionBy(count)
