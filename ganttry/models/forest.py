"""Depth-limited random forest regression, trained level by level on bootstraps of the full dataset.

Every split considers all features. A *cut* is a candidate split: either a one-hot slot or a bin
edge of a continuous feature. Its gain is computed from the weight and label sum of the rows to its
right. Each task computes partial sums for its rows, and Spark aggregates them by node and block of
cuts. Sums are only emitted for slots that are active in a node's rows, so the cost scales with the
number of non-zero entries.

Bootstrap weights are derived from hashes and labels are summed as integers, so the result does not
depend on partitioning. Classification trees are in `ganttry.models.groves`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    pmod,
    rint,
    sequence,
    struct,
    xxhash64,
)

from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.workspace import checkpoint
from ganttry.models.groves import (
    BIN_SAMPLE_ROWS,
    binned_features,
    unpack_binned_features,
)
from ganttry.models.sparse import NO_SLOT, SparseRows
from ganttry.models.training import ArrayModel, TrainingSet
from ganttry.models.trees import (
    LEAF,
    NODE_DTYPE,
    FeatureBinner,
    bootstrap_weights,
    find_leaves,
    tree_hashes,
)

SHARD_CELLS = 1 << 25
HISTOGRAM_CELLS = 1 << 20

# The forest is broadcast, and this limit keeps it under 64 MB.
MAX_NODES = 1 << 20

# Together, these limits keep per-shard sums exact in double precision.
_SHARD_ROWS = 1 << 20
_LABEL_BITS = 30

_BLOCK_CUTS = 1 << 13
_SUMS = np.dtype([("cut", "<u2"), ("weight", "<i4"), ("total", "<i8")])


@dataclass(frozen=True)
class Forest(ArrayModel):
    """A regression forest that averages the trees in `nodes`, where the roots are stored first.

    For each node, `weights` holds the total weight of its rows, `means` their mean label, and
    `gains` the reduction in squared error from its split.
    """

    edges: np.ndarray
    slot_counts: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    gains: np.ndarray

    @cached_property
    def bins(self) -> FeatureBinner:
        return FeatureBinner(self.edges, self.slot_counts)

    @cached_property
    def trees(self) -> int:
        return int((self.nodes["depth"] == 0).sum())

    def evaluate(self, features: SparseRows | np.ndarray) -> np.ndarray:
        binned = self.bins.cells(features)
        rows, roots = np.divmod(np.arange(len(binned) * self.trees), self.trees)
        predictions = self.means[
            find_leaves(self.bins, self.nodes, binned, rows, roots)
        ]
        by_row = predictions.reshape(-1, self.trees)
        return by_row.mean(axis=1).clip(by_row.min(axis=1), by_row.max(axis=1))

    def importances(self) -> pa.Table:
        """Return the number of `splits` and `share` of total gain per used feature `position`."""
        is_internal = self.nodes["feature"] != LEAF
        positions, inverse, split_counts = np.unique(
            self.nodes["feature"][is_internal], return_inverse=True, return_counts=True
        )
        shares = np.bincount(
            inverse, self.gains[is_internal] / self.gains.sum()
        ).astype(np.float64)
        return pa.table(
            {"position": positions, "splits": split_counts, "share": shares}
        )


def fit_forest(
    data: TrainingSet,
    trees: int,
    max_depth: int,
    seed: int = 0,
    bins: int = 32,
    bin_sample_rows: int = BIN_SAMPLE_ROWS,
    shard_cells: int = SHARD_CELLS,
) -> Forest:
    """Fit `trees` regression trees whose splits minimise squared error; ties go to the first cut.

    Continuous features are discretised into `bins` bins, with edges estimated from a random sample
    of `bin_sample_rows` rows. A task holds about `shard_cells` values at a time, which affects only
    the execution plan. A tree with an empty bootstrap sample, as can happen on tiny datasets,
    predicts the mean of the other samples. Raises `ValueError` if labels are infinite or the forest
    exceeds `MAX_NODES`.
    """
    binner = FeatureBinner.fit(data.sample(bin_sample_rows), data.slot_counts, bins)
    row_count, min_label, max_label = data.rows.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if not math.isfinite(max_label - min_label):
        raise ValueError("A forest needs finite labels")
    scale = (max_label - min_label) / 2 ** min(
        _LABEL_BITS, 61 - row_count.bit_length()
    ) or 1.0
    binned_df = data.rows.select(
        binned_features(binner).alias("cells"),
        "draw",
        rint((col("label") - min_label) / scale).cast("long").alias("steps"),
    )

    # Each shard emits sums for every node, so parallelise small inputs by tree, not by more shards.
    width = len(binner.slot_counts) + len(binner.edges)
    shard_rows = min(math.ceil(shard_cells / width), _SHARD_ROWS)
    num_shards = math.ceil(row_count / shard_rows)
    parallelism = binned_df.sparkSession.sparkContext.defaultParallelism
    num_groups = min(math.ceil(parallelism / num_shards), trees)
    replicated_df = binned_df.withColumn(
        "group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    partition_id = pmod(xxhash64("draw", "cells"), lit(num_shards)) * num_groups + col(
        "group"
    )
    sharded_df = checkpoint(
        replicated_df.repartitionById(num_shards * num_groups, partition_id.cast("int"))
    )

    sampler = _BootstrapSampler(
        binner, tree_hashes(seed, np.arange(trees)), num_groups, shard_rows
    )
    levels = _Levels.of_roots(sharded_df, sampler)
    while levels.depth != max_depth and len(
        splits := _find_best_splits(sharded_df, sampler, levels)
    ):
        levels = levels.deepened(binner, splits)
    global_mean = np.full(len(levels.nodes), levels.totals[:trees].sum(dtype=float))
    global_mean /= max(levels.weights[:trees].sum(), 1)
    scaled_means = np.divide(
        levels.totals, levels.weights, out=global_mean, where=levels.weights > 0
    )
    means = (min_label + scale * scaled_means).clip(min_label, max_label)
    gains = levels.gains * scale * scale
    return Forest(
        binner.edges, binner.slot_counts, levels.nodes, levels.weights, means, gains
    )


@dataclass(frozen=True)
class _BootstrapSampler:
    """Draws a bootstrap sample per tree hash in `trees`, assigned round-robin to `groups` groups."""

    bins: FeatureBinner
    trees: np.ndarray
    groups: int
    shard_rows: int

    def shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered, row_count = [], 0
        for batch in batches:
            buffered.append(batch)
            if (row_count := row_count + len(batch)) >= self.shard_rows:
                yield pa.Table.from_batches(buffered)
                buffered, row_count = [], 0
        if row_count:
            yield pa.Table.from_batches(buffered)

    def draw(self, shard: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (tree, sampled row indices, row stats) for each tree in the shard's group.

        The stats array stacks the bootstrap weights and the weighted quantised labels.
        """
        row_seeds = shard["draw"].to_numpy().view(np.uint64)
        labels = shard["steps"].to_numpy()
        for tree in range(shard["group"][0].as_py(), len(self.trees), self.groups):
            weights = bootstrap_weights(
                row_seeds, np.ones_like(labels), self.trees[[tree]]
            ).ravel()
            rows = np.flatnonzero(weights)
            yield tree, rows, np.array(
                [weights[rows], weights[rows] * labels[rows]], np.float64
            )


@dataclass(frozen=True)
class _Levels:
    """The `nodes` built so far, with their `weights`, quantised label `totals` and split `gains`."""

    nodes: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    gains: np.ndarray

    @classmethod
    def of_roots(cls, sharded_df: DataFrame, sampler: _BootstrapSampler) -> "_Levels":
        def compute_root_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in sampler.shards(batches):
                sums = [
                    (tree, *row_stats.sum(axis=1))
                    for tree, _, row_stats in sampler.draw(shard)
                ]
                yield pa.record_batch(
                    [*np.array(sums, np.int64).T], ["tree", "weight", "total"]
                )

        partial_sums = sharded_df.mapInArrow(
            compute_root_sums, "tree long, weight long, total long"
        )
        root_sums = (
            partial_sums.groupBy("tree")
            .sum("weight", "total")
            .toArrow()
            .sort_by("tree")
        )
        tree_ids, weights, totals = (column.to_numpy() for column in root_sums.columns)
        roots = np.zeros(len(tree_ids), NODE_DTYPE)
        roots["tree"], roots["feature"] = tree_ids, LEAF
        return cls(roots, weights, totals, np.zeros(len(roots)))

    @property
    def depth(self) -> int:
        return int(self.nodes["depth"][-1])

    def deepened(self, bins: FeatureBinner, splits: pa.Table) -> "_Levels":
        """Return a copy with one more level, containing two children for each of the `splits`."""
        parents, cuts, weights, totals, split_gains = (
            column.to_numpy() for column in splits.columns
        )
        if len(self.nodes) + 2 * len(parents) > MAX_NODES:
            raise ValueError(
                f"The forest outgrows {MAX_NODES} nodes; use max_depth={self.depth}"
            )
        nodes = self.nodes.copy()
        gains = np.append(self.gains, np.zeros(2 * len(parents)))
        children = np.repeat(nodes[parents], 2)
        children["depth"] += 1
        feature, edge = np.divmod(cuts - bins.slots, bins.count - 1)
        nodes["feature"][parents] = np.where(feature < 0, cuts, bins.slots + feature)
        nodes["cut"][parents] = np.where(feature < 0, 0, edge)
        nodes["child"][parents], gains[parents] = (
            len(nodes) + 2 * np.arange(len(parents)),
            split_gains,
        )

        def append_child_sums(sums: np.ndarray, right_sums: np.ndarray) -> np.ndarray:
            return np.append(
                sums, np.column_stack([sums[parents] - right_sums, right_sums])
            )

        sums = append_child_sums(self.weights, weights), append_child_sums(
            self.totals, totals
        )
        return _Levels(np.append(nodes, children), *sums, gains)


def _find_best_splits(
    sharded_df: DataFrame, sampler: _BootstrapSampler, levels: _Levels
) -> pa.Table:
    """Return the best (node, cut, weight, total, gain) per last-level node with a positive gain."""
    shared = WorkerCachedValue(sharded_df.sparkSession, (sampler, levels))

    def find_best_split_in_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights, totals = right_sums = np.zeros((2, _BLOCK_CUTS), np.int64)
        for batch in batches:
            for sums in (
                np.frombuffer(packed.as_buffer(), _SUMS) for packed in batch["sums"]
            ):
                right_sums[:, sums["cut"]] += np.array([sums["weight"], sums["total"]])
        node, block, (_, shared_levels) = (
            batch["node"][0].as_py(),
            batch["block"][0].as_py(),
            shared.get(),
        )
        node_weight = shared_levels.weights[node]
        node_total = shared_levels.totals[node]
        cuts = np.flatnonzero((weights > 0) & (weights < node_weight))
        left_weights = node_weight - weights[cuts]
        mean_diffs = (
            totals[cuts] / weights[cuts] - (node_total - totals[cuts]) / left_weights
        )
        gains = mean_diffs**2 * weights[cuts] * left_weights / node_weight
        if gains.any():
            cut = cuts[gains.argmax()]
            best_split = (
                node,
                block * _BLOCK_CUTS + cut,
                weights[cut],
                totals[cut],
                gains.max(),
            )
            yield pa.record_batch([[value] for value in best_split], split_cols)

    split_cols = ["node", "cut", "weight", "total", "gain"]
    best_splits = (
        sharded_df.mapInArrow(
            partial(_compute_split_sums, shared), "node long, block long, sums binary"
        )
        .groupBy("node", "block")
        .applyInArrow(
            find_best_split_in_block,
            "node long, cut long, weight long, total long, gain double",
        )
        .groupBy("node")
        .agg(max_by(struct(*split_cols), struct("gain", -col("cut"))).alias("best"))
        .select("best.*")
        .toArrow()
    )
    shared.release()
    return best_splits.sort_by("node")


def _compute_split_sums(
    shared: WorkerCachedValue, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums as `_SUMS` records, per last-level node and block of cuts."""
    sampler, levels = shared.get()
    bins = sampler.bins
    num_categorical = len(sampler.bins.slot_counts)
    chunk_size = max(1, HISTOGRAM_CELLS // max(bins.edges.size, 1))
    for shard in sampler.shards(batches):
        binned = unpack_binned_features(bins, shard["cells"])
        columns = binned[:, num_categorical:].T.astype(
            np.min_scalar_type(bins.count), order="C"
        )
        for tree, rows, row_stats in sampler.draw(shard):
            leaves = find_leaves(
                bins, levels.nodes, binned, rows, np.full(len(rows), tree)
            )
            frontier = np.unique(leaves[levels.nodes["depth"][leaves] == levels.depth])
            for nodes in (
                frontier[i : i + chunk_size]
                for i in range(0, len(frontier), chunk_size)
            ):
                mask = (nodes[0] <= leaves) & (leaves <= nodes[-1])
                node_indices = np.searchsorted(nodes, leaves[mask])
                stats = row_stats.compress(mask, axis=1)
                yield from _pack_split_sums(
                    nodes,
                    *_slot_sums(
                        binned[rows[mask], :num_categorical], node_indices, stats
                    ),
                )
                yield from _pack_split_sums(
                    nodes,
                    *_bin_edge_sums(bins, columns, rows[mask], node_indices, stats),
                )


def _slot_sums(
    slots: np.ndarray, node_indices: np.ndarray, row_stats: np.ndarray
) -> tuple:
    """Return (node index, cut, weight, total) arrays for the slots active in each node's rows."""
    rows, cols = np.nonzero(slots != NO_SLOT)
    keys, inverse = np.unique(
        node_indices[rows] << 32 | slots[rows, cols], return_inverse=True
    )
    return *np.divmod(keys, 1 << 32), *(
        np.bincount(inverse, stat[rows]) for stat in row_stats
    )


def _bin_edge_sums(
    bins: FeatureBinner,
    columns: np.ndarray,
    rows: np.ndarray,
    node_indices: np.ndarray,
    row_stats: np.ndarray,
) -> tuple:
    """Return (node index, cut, weight, total) arrays for bin edges with a node's rows above them."""
    num_nodes = node_indices.max() + 1
    offsets = node_indices * bins.count
    histograms = np.empty((2, num_nodes, len(columns), bins.count))
    for feature, column in enumerate(columns):
        bin_indices = offsets + column.take(rows)
        for histogram, stat in zip(histograms, row_stats):
            histogram[:, feature] = np.bincount(
                bin_indices, stat, num_nodes * bins.count
            ).reshape(num_nodes, -1)
    right_sums = (
        histograms.sum(axis=3, keepdims=True) - histograms.cumsum(axis=3)[..., :-1]
    )
    weights, totals = right_sums.reshape(2, num_nodes, bins.edges.size)
    node_index, edge = nonzero = np.nonzero(weights)
    return node_index, bins.slots + edge, weights[nonzero], totals[nonzero]


def _pack_split_sums(
    nodes: np.ndarray,
    node_indices: np.ndarray,
    cuts: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    if len(cuts):
        sums, (blocks, offsets) = np.empty(len(cuts), _SUMS), np.divmod(
            cuts, _BLOCK_CUTS
        )
        sums["cut"], sums["weight"], sums["total"] = offsets, weights, totals
        group_starts = np.flatnonzero(
            np.diff(node_indices, prepend=-1) | np.diff(blocks, prepend=0)
        )
        keys = {
            "node": nodes[node_indices[group_starts]],
            "block": blocks[group_starts],
        }
        groups = np.split(sums, group_starts[1:])
        yield pa.record_batch({**keys, "sums": [group.tobytes() for group in groups]})
