"""A distributed random forest classifier, stored as a table of subtree groups (groves).

Fully grown trees scale with the data, so no process ever holds the whole forest. Following PLANET
(Panda et al., 2009), trees are trained in batches (*waves*), each in two phases:

1. Nodes with too many rows for one task are split level by level, using histograms aggregated by
   Spark. These few upper nodes form the wave's *trunk*. Rows are partitioned and sorted by class
   once, and that partitioning is reused for every level.
2. The subtrees below the trunk are grouped into *groves*, and groves into *bundles* of bounded
   size. Each row is shuffled once per bundle it reaches, in bit-packed blocks. A bundle's task
   routes its rows through the trunk again and trains its groves sequentially.

For prediction, rows are assigned IDs, routed through each wave's trunk and joined with its bundles.
A bundle returns one compressed block of votes per *district*, a hash bucket of a few thousand rows.
The blocks are then cogrouped with the district's rows and summed. Duplicate rows are shuffled once,
with their count, and groves stay compressed until they are traversed. Every tree samples from all
rows, and the wave, bundle and grove sizes affect only the execution plan, never the trees.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    lit,
    lpad,
    pmod,
    row_number,
    sequence,
    unhex,
    xxhash64,
)

from ganttry.common.scaling import skew_join
from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.workspace import (
    cached,
    discard,
    new_scratch_path,
    stage,
    stage_and_count,
)
from ganttry.functions.vectors import to_matrix
from ganttry.models.training import TrainingSet, load_arrays, save_arrays
from ganttry.models.trees import (
    ABSTAINS,
    LEAF,
    NODE_DTYPE,
    SPLIT_DTYPE,
    FeatureBinner,
    TreeBuilder,
    find_best_splits,
    bootstrap_weights,
    find_leaves,
    is_out_of_bag,
    tree_hashes,
)

GROVE_ROWS = 200_000
WAVE_GROVES = 4096
BIN_SAMPLE_ROWS = 10_000

# Sentinel grove ID under which a wave's trunk is stored.
TRUNK = -1

_ROUTED_AT_ONCE = 1 << 19
_WALKED_AT_ONCE = 1 << 16
_COUNTED_BYTES = 8 << 20

# Spark buffers a task's shuffle output until the task ends, so cap the (row, tree) pairs per task.
_WAYS_PER_TASK = 1 << 22

# Each row is shuffled once per bundle. These limits bound the approximate bytes of row data in a
# training task and the number of compressed nodes in a prediction task.
_GROVES_PER_BUNDLE = 256
_ROW_BYTES_PER_BUNDLE = 256 << 20
_NODES_PER_BUNDLE = 1 << 25

# Approximate number of rows whose votes a task aggregates at a time.
_DISTRICT_ROWS = 1 << 12

_NUMBERS = ("label", "copies", "draw")
_BLOCKS = (
    "bundle int, row_count int, cells binary, label binary, copies binary, draw binary"
)
_GROVES = "grove int, node_count int, nodes binary"
_BALLOTS = pa.schema(
    {"district": pa.int64(), "ballot_count": pa.int32(), "ballots": pa.binary()}
)
_VOTES = pa.schema({"cells": pa.binary(), "label": pa.int32(), "votes": pa.int64()})


@dataclass(frozen=True)
class GroveForest:
    """A random forest stored in the Parquet table at `path`, with one row per wave and grove."""

    spark: SparkSession
    path: str
    bins: FeatureBinner
    waves: int
    seed: int
    grove_rows: int = GROVE_ROWS

    def nodes(self) -> DataFrame:
        """Return one row per node. `feature` and `cut` are null for leaves."""
        nodes_df = self._groves().mapInArrow(
            _unpack_grove_nodes, ", ".join(f"{n} int" for n in NODE_DTYPE.names)
        )
        split_exprs = [
            f"if(feature = {LEAF}, NULL, {name}) AS {name}"
            for name in ("feature", "cut")
        ]
        return nodes_df.selectExpr("tree", "depth", *split_exprs, "label")

    def predict(
        self, df: DataFrame, output: str = "prediction", slot_counts: Sequence[int] = ()
    ) -> DataFrame:
        """Add the class code with the most votes (lowest on ties), or null if `features` is null."""
        prediction = expr("double(max_by(label, struct(votes, -label)))").alias(output)
        return self._joined(df, self._votes(df).groupBy("_cells").agg(prediction))

    def votes(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and predicted class `code`, with its number of `votes`."""
        return self._joined(df, self._votes(df).withColumnRenamed("label", "code"))

    def out_of_bag_votes(self, training_df: DataFrame) -> DataFrame:
        """Return `votes` for each training row, using only trees for which it is out of bag.

        About 37% of the trees qualify, and they score the row as if it had been held out. Rows
        with the same `features` and `label` share the votes of their first copy. A row that is in
        every tree's bootstrap sample has a null `code`.
        """
        examples, count = stage_and_count(_deduplicate_examples(training_df, self.bins))
        label_bytes = unhex(lpad(F.hex(col("label").cast("long")), 16, "0"))
        totals_df = self._tally(
            examples.withColumn("cells", concat("cells", label_bytes)), count
        )
        discard(examples)
        keyed_df = training_df.withColumn(
            "_cells", concat(binned_features(self.bins), label_bytes)
        )
        votes_df = totals_df.withColumnRenamed("label", "code")
        return skew_join(keyed_df, votes_df, ["_cells"], "left").drop("_cells")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to the directory `path`. The groves are copied by the executors."""
        self._groves().write.partitionBy("wave").parquet(f"{path}/groves")
        arrays = {
            "edges": self.bins.edges,
            "slot_counts": self.bins.slot_counts,
            "is_packed": True,
        }
        save_arrays(
            spark,
            f"{path}/forest.npz",
            {**arrays, "waves": self.waves, "seed": self.seed},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GroveForest":
        """Load the forest at `path`. Groves are read in place unless they use the legacy format."""
        arrays = load_arrays(spark, f"{path}/forest.npz")
        bins = FeatureBinner(arrays["edges"], arrays["slot_counts"])
        groves_path = (
            f"{path}/groves"
            if "is_packed" in arrays
            else _convert_legacy_groves(spark, f"{path}/groves")
        )
        return cls(spark, groves_path, bins, int(arrays["waves"]), int(arrays["seed"]))

    def _groves(self) -> DataFrame:
        return self.spark.read.schema(f"{_GROVES}, wave int").parquet(self.path)

    def _joined(self, df: DataFrame, results_df: DataFrame) -> DataFrame:
        binned_df = df.withColumn("_cells", binned_features(self.bins))
        return skew_join(binned_df, results_df, ["_cells"], "left").drop("_cells")

    def _votes(self, df: DataFrame) -> DataFrame:
        """(_cells, label, votes) for the distinct rows of `frame`."""
        cells = binned_features(self.bins).alias("cells")
        distinct_df, count = stage_and_count(
            df.filter("features IS NOT NULL").select(cells).distinct()
        )
        totals_df = self._tally(distinct_df, count)
        discard(distinct_df)
        return totals_df

    def _tally(self, df: DataFrame, count: int) -> DataFrame:
        """Sum the votes across all waves. Rows with a `draw` column get only out-of-bag votes."""
        districts = max(1, math.ceil(count / min(_DISTRICT_ROWS, self.grove_rows)))
        indexed_df = stage(_add_voter_ids(df, count, districts))
        wave_votes = [
            stage(self._ballots(wave, indexed_df, count, districts))
            for wave in range(self.waves)
        ]
        bucketed_df = indexed_df.selectExpr(
            f"bigint(voter % {districts}) AS district", "voter", "cells"
        )
        left, right = (
            side.groupBy("district")
            for side in (bucketed_df, reduce(DataFrame.union, wave_votes))
        )
        summed_df = left.cogroup(right).applyInArrow(
            _sum_votes, "cells binary, label int, votes long"
        )
        totals_df = stage(summed_df)
        discard(indexed_df, *wave_votes)
        return totals_df.withColumnRenamed("cells", "_cells")

    def _ballots(
        self, wave: int, df: DataFrame, count: int, districts: int
    ) -> DataFrame:
        """Compute a wave's vote blocks by cogrouping bundles with their rows, salting hot bundles."""
        groves = self._groves().filter(f"wave = {wave}")
        max_node_count = groves.agg(F.max("node_count")).scalar().alias("largest")
        trunk_table = (
            groves.filter(f"grove = {TRUNK}").select("*", max_node_count).toArrow()
        )
        [(_, nodes)], max_tile_rows = _unpack_nodes(trunk_table), 2 * self.grove_rows
        trunk = _Trunk(self.bins, nodes, seed=self.seed)
        shared = WorkerCachedValue(self.spark, trunk)
        cores = self.spark.sparkContext.defaultParallelism
        # With more tiles (salted partitions) per bundle, fewer bundles keep all cores busy.
        concurrency = math.ceil(cores / max(1, math.ceil(count / max_tile_rows)))
        bundle_size = trunk.bundle_size(
            _NODES_PER_BUNDLE // trunk_table["largest"][0].as_py(), concurrency
        )
        routed_df = _repartition_for_fanout(
            df, count * trunk.trees, _WAYS_PER_TASK
        ).mapInArrow(
            partial(_route_prediction_rows, shared, bundle_size),
            df.withColumn("bundle", lit(0)).schema,
        )
        # Index 0 is the trunk, which also votes when it has leaves of its own.
        tile_counts = np.ones(math.ceil(trunk.groves / bundle_size) - TRUNK, np.int32)
        if count > max_tile_rows:
            for bundle, row_count in routed_df.groupBy("bundle").count().collect():
                tile_counts[bundle - TRUNK] = math.ceil(row_count / max_tile_rows)
        first_tile, num_tiles = (
            get(expr(f"array({', '.join(map(str, values))})"), col("bundle") - TRUNK)
            for values in (np.cumsum(tile_counts) - tile_counts, tile_counts)
        )
        bundled_df = groves.withColumn(
            "bundle", floor(col("grove") / bundle_size).cast("int")
        )
        sides = (
            routed_df.withColumn(
                "tile", first_tile + (col("voter") % districts % num_tiles).cast("int")
            ),
            bundled_df.withColumn(
                "tile", explode(sequence(first_tile, first_tile + num_tiles - 1))
            ),
        )
        left, right = (
            s.repartitionById(int(tile_counts.sum()), "tile").groupBy("tile")
            for s in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda rows, tile_groves: _vote(shared, districts, rows, tile_groves),
            "district long, ballot_count int, ballots binary",
        )


def grow_groves(
    data: TrainingSet,
    trees: int,
    max_depth: int | None = None,
    bins: int = 32,
    seed: int = 0,
    bin_sample_rows: int = BIN_SAMPLE_ROWS,
    grove_rows: int = GROVE_ROWS,
    wave_groves: int = WAVE_GROVES,
) -> GroveForest:
    """Train `trees` trees on bootstrap samples of all rows, to pure leaves or `max_depth`.

    Each split minimises Gini impurity over a random sqrt(n) of the n features. Features are
    discretised into `bins` bins, with edges fitted on `bin_sample_rows` random rows. A grove has at
    most twice `grove_rows` rows, and a wave has enough trees to fill about `wave_groves` groves.
    """
    spark = data.rows.sparkSession
    binner = FeatureBinner.fit(data.sample(bin_sample_rows), data.slot_counts, bins)
    examples, count = stage_and_count(_deduplicate_examples(data.rows, binner))
    path = new_scratch_path(spark, "groves")
    trees_per_wave = max(1, wave_groves * grove_rows // count)
    waves = [
        np.arange(start, min(start + trees_per_wave, trees))
        for start in range(0, trees, trees_per_wave)
    ]
    for wave, tree_ids in enumerate(waves):
        roots = np.zeros(len(tree_ids), NODE_DTYPE)
        roots[["grove", "feature", "label"]], roots["tree"] = (
            TRUNK,
            LEAF,
            ABSTAINS,
        ), tree_ids
        path_hashes = tree_hashes(seed, tree_ids)
        partitioned_df = _partition_by_class(examples, count * len(tree_ids))
        with cached(partitioned_df):
            trunk = _grow_trunk(
                partitioned_df,
                count,
                TreeBuilder(binner, roots, path_hashes, max_depth),
                grove_rows,
            )
        partitioned_df = _repartition_for_fanout(
            examples, count * len(tree_ids), _WAYS_PER_TASK
        )
        _grow_groves(partitioned_df, count, trunk, max_depth).write.parquet(
            f"{path}/wave={wave}"
        )
    discard(examples)
    return GroveForest(spark, path, binner, len(waves), seed, grove_rows)


def _deduplicate_examples(rows: DataFrame, bins: FeatureBinner) -> DataFrame:
    """Deduplicate on (`cells`, `label`), adding a count `copies` and a sampling hash `draw`."""
    return (
        rows.select(binned_features(bins).alias("cells"), col("label").cast("int"))
        .groupBy("cells", "label")
        .agg(F.count("*").alias("copies"), xxhash64("cells", "label").alias("draw"))
    )


@dataclass(frozen=True)
class _Trunk:
    """The upper `nodes` of a wave's trees and, during training, their path hashes in `paths`.

    A node assigned to a grove is a placeholder for one of that grove's roots, which are stored in
    the same order. `most_rows` is an upper bound on the number of training rows per grove.
    """

    bins: FeatureBinner
    nodes: np.ndarray
    paths: np.ndarray | None = None
    seed: int = 0
    most_rows: int = 1

    @property
    def is_growing(self) -> bool:
        return self.paths is not None

    @property
    def trees(self) -> int:
        return int((self.nodes["depth"] == 0).sum())

    @property
    def groves(self) -> int:
        return int(self.nodes["grove"].max()) + 1

    def bundle_size(self, max_groves: int, concurrency: int) -> int:
        """Return a bundle size, up to `max_groves`, that fills full rounds of `concurrency` tasks."""
        max_size = max(1, min(max_groves, _GROVES_PER_BUNDLE))
        rounds = max(1, math.ceil(self.groves / (max_size * concurrency)))
        return max(1, math.ceil(self.groves / (rounds * concurrency)))

    def arrivals(self, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple]:
        """Route rows to bundles of `size` groves, yielding (chunk, cells, bundles, row indices)."""
        trees = np.arange(self.trees)
        node_bundles = self.nodes["grove"] // size - TRUNK
        chunk_size = max(1, _ROUTED_AT_ONCE // len(trees))
        for chunk in (
            b.slice(n, chunk_size)
            for b in batches
            for n in range(0, len(b), chunk_size)
        ):
            cells = unpack_binned_features(self.bins, chunk["cells"])
            rows, _, leaves = self.ways(chunk, cells, trees)
            is_reached = np.zeros((node_bundles.max() + 1, len(chunk)), bool)
            is_reached[node_bundles[leaves], rows] = True
            bundle_indices, rows = np.nonzero(is_reached)
            yield chunk, cells, (bundle_indices + TRUNK).astype(np.int32), rows

    def entrances(
        self, table: pa.Table, cells: np.ndarray
    ) -> Callable[[int], Iterator[tuple]]:
        """Return a function that yields chunks of the (rows, roots, weights) routed to a grove.

        If groves are requested in order, the rows of `table` traverse each tree only once.
        """
        local_indices = self.places()
        trees = self.nodes["tree"] - self.nodes["tree"][0]
        offsets = range(0, len(table), _WALKED_AT_ONCE)

        @lru_cache(1)
        def traverse_tree(tree: int) -> list[tuple]:
            tree_indices = np.array([tree])
            return [
                self.ways(table.slice(n, _WALKED_AT_ONCE), cells[n:], tree_indices)
                for n in offsets
            ]

        def route_to_grove(grove: int) -> Iterator[tuple]:
            is_grove_leaf = (self.nodes["grove"] == grove) & (
                self.nodes["feature"] == LEAF
            )
            for tree in np.unique(trees[is_grove_leaf]).tolist():
                for offset, (rows, weights, leaves) in zip(
                    offsets, traverse_tree(tree)
                ):
                    mask = is_grove_leaf[leaves]
                    yield offset + rows[mask], local_indices[leaves[mask]], weights[
                        mask
                    ]

        return route_to_grove

    def ways(
        self, part: pa.RecordBatch | pa.Table, cells: np.ndarray, trees: np.ndarray
    ) -> tuple:
        """Traverse from the roots `trees`, returning each path's row, weight and trunk leaf."""
        weights = self._weights(part, trees)
        rows, tree_indices = np.nonzero(weights)
        return (
            rows,
            weights[rows, tree_indices],
            find_leaves(self.bins, self.nodes, cells, rows, trees[tree_indices]),
        )

    def places(self) -> np.ndarray:
        """Return each node's index within the grove that stores it."""
        groves = self.nodes["grove"]
        indices = np.arange(len(self.nodes), dtype=np.int32)
        order = np.argsort(groves, kind="stable")
        ranks = np.empty_like(indices)
        ranks[order] = indices - np.searchsorted(groves[order], groves[order])
        return np.where(groves == TRUNK, indices, ranks)

    def _weights(
        self, part: pa.RecordBatch | pa.Table, trees: np.ndarray
    ) -> np.ndarray:
        """Return the weight of each row in each tree."""
        if "draw" not in part.column_names:
            return np.ones((len(part), len(trees)), np.int64)
        row_hashes = part["draw"].to_numpy().view(np.uint64)
        copies = part["copies"].to_numpy()
        if self.is_growing:
            return bootstrap_weights(row_hashes, copies, self.paths[trees])
        return is_out_of_bag(
            row_hashes, copies, tree_hashes(self.seed, self.nodes["tree"][trees])
        )


def _grow_trunk(
    examples: DataFrame, count: int, builder: TreeBuilder, grove_rows: int
) -> _Trunk:
    """Split nodes until none exceeds `grove_rows` rows, then assign the open nodes to groves."""
    path_hashes = builder.open["path"].copy()
    sizes = np.full(len(builder.open), count)
    while len(oversized := builder.open[sizes[builder.open["node"]] > grove_rows]):
        builder.open = oversized
        best_splits = _split_level(
            examples, _Trunk(builder.bins, builder.nodes, path_hashes), oversized
        )
        splits = np.zeros(len(oversized), SPLIT_DTYPE)
        child_sizes = np.zeros((2, len(oversized)), np.int64)
        splits["is_pure"], splits["label"] = True, ABSTAINS
        for name in SPLIT_DTYPE.names:
            splits[name][best_splits["place"]] = best_splits[name]
        child_sizes[:, best_splits["place"]] = (
            best_splits["left_rows"],
            best_splits["right_rows"],
        )
        counts, _ = builder.apply(splits)
        sizes[oversized["node"][counts != 1]] = 0
        sizes = np.append(sizes, child_sizes.T[counts == 2])
        path_hashes = np.append(
            path_hashes, builder.open["path"][builder.open["node"] >= len(path_hashes)]
        )

    frontier = np.flatnonzero(sizes)
    frontier = frontier[np.argsort(builder.nodes["tree"][frontier], kind="stable")]
    # Round the task count up to a multiple of the core count to balance the load.
    total_rows = sizes.sum()
    cores = examples.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(1, math.ceil(total_rows / grove_rows / cores)) * cores
    buckets = (np.cumsum(sizes[frontier]) - sizes[frontier]) // max(
        1, math.ceil(total_rows / num_tasks)
    )
    builder.nodes["grove"][frontier] = np.unique(buckets, return_inverse=True)[1]
    max_rows = int(np.bincount(buckets, sizes[frontier]).max(initial=1))
    return _Trunk(builder.bins, builder.nodes, path_hashes, most_rows=max_rows)


def _split_level(examples: DataFrame, trunk: _Trunk, level: np.ndarray) -> pa.Table:
    """Return each open node's best split and child row counts, keyed by its `place` in `level`."""
    bins = trunk.bins
    shared = WorkerCachedValue(examples.sparkSession, (trunk, level))

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_trunk, nodes = shared.get()
        level_indices = np.full(len(worker_trunk.nodes), -1)
        candidates = bins.candidates(nodes)
        level_indices[nodes["node"]] = np.arange(len(nodes))
        trees = (
            np.unique(worker_trunk.nodes["tree"][nodes["node"]])
            - worker_trunk.nodes["tree"][0]
        )
        # Process many rows against few trees at a time to emit fewer partial histograms per node.
        for batch in _coalesce_batches(batches, _COUNTED_BYTES):
            cells = unpack_binned_features(bins, batch["cells"])
            labels = batch["label"].to_numpy()
            trees_per_chunk = max(1, _ROUTED_AT_ONCE // len(batch))
            for start in range(0, len(trees), trees_per_chunk):
                rows, weights, leaves = worker_trunk.ways(
                    batch, cells, trees[start : start + trees_per_chunk]
                )
                is_open = level_indices[leaves] >= 0
                if not is_open.any():
                    continue
                rows = rows[is_open]
                weights = weights[is_open]
                node_indices = level_indices[leaves[is_open]]
                keys, key_indices = np.unique(
                    node_indices << 32 | labels[rows], return_inverse=True
                )
                sums = np.empty((len(keys), 2, len(candidates), bins.count), np.int64)
                for candidate, features in enumerate(candidates):
                    histogram = partial(
                        bins.histogram, cells, rows, features[keys >> 32], key_indices
                    )
                    sums[:, 0, candidate], sums[:, 1, candidate] = (
                        histogram(weights),
                        histogram(),
                    )
                columns = *np.divmod(keys, 1 << 32), _to_binary_slices(
                    _downcast_unsigned(sums), np.arange(len(keys) + 1)
                )
                yield pa.record_batch(list(columns), ["place", "label", "sums"])

    def select_best_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        size = 2 * math.isqrt(bins.width) * bins.count
        for batch in batches:
            for label, packed in zip(batch["label"].to_pylist(), batch["sums"]):
                sums[label] += _decode_unsigned(packed.as_py(), size)
        labels = np.array(sorted(sums))
        weights, row_counts = np.stack(
            [sums[n].reshape(2, -1, bins.count) for n in labels], axis=2
        )
        histograms = weights.astype(np.float64)
        split = find_best_splits(
            np.zeros_like(labels), labels, histograms[0].sum(axis=1), histograms
        )
        left_rows = row_counts[split["candidate"][0], :, : split["cut"][0] + 1].sum()
        child_sizes = {
            "left_rows": [left_rows],
            "right_rows": [row_counts[0].sum() - left_rows],
        }
        fields = {name: split[name] for name in SPLIT_DTYPE.names}
        yield pa.record_batch({"place": batch["place"][:1], **fields, **child_sizes})

    histograms_df = examples.mapInArrow(
        build_histograms, "place long, label long, sums binary"
    )
    split_schema = """place long, candidate int, cut int, label int, is_pure boolean,
        left_rows long, right_rows long"""
    best_splits = (
        histograms_df.groupBy("place")
        .applyInArrow(select_best_split, split_schema)
        .toArrow()
    )
    shared.release()
    return best_splits


def _grow_groves(
    examples: DataFrame, count: int, trunk: _Trunk, max_depth: int | None
) -> DataFrame:
    """Train a wave's groves with one task per bundle, and return them together with the trunk."""
    spark, bins = examples.sparkSession, trunk.bins
    row_bytes = (len(bins.slot_counts) + len(bins.edges)) * bins.cell_type.itemsize
    max_bundle_rows = _ROW_BYTES_PER_BUNDLE // (row_bytes + 8 * len(_NUMBERS))
    max_groves = (
        trunk.groves if count <= max_bundle_rows else max_bundle_rows // trunk.most_rows
    )
    bundle_size = trunk.bundle_size(max_groves, spark.sparkContext.defaultParallelism)
    shared = WorkerCachedValue(spark, trunk)

    def train_bundle(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        worker_trunk = shared.get()
        first_grove = key[0].as_py() * bundle_size
        table, cells = _received(bins, batches)
        route_to_grove = worker_trunk.entrances(table, cells)
        labels = table["label"].to_numpy()
        for grove in range(
            first_grove, min(first_grove + bundle_size, worker_trunk.groves)
        ):
            rows, roots, weights = map(np.concatenate, zip(*route_to_grove(grove)))
            unique_rows, rows = np.unique(rows, return_inverse=True)
            in_grove = worker_trunk.nodes["grove"] == grove
            builder = TreeBuilder(
                bins,
                worker_trunk.nodes[in_grove],
                worker_trunk.paths[in_grove],
                max_depth,
            )
            nodes = builder.finish(
                cells[unique_rows], labels[unique_rows], rows, roots, weights
            )
            yield _pack_nodes(grove, nodes)

    blocks_df = examples.mapInArrow(
        partial(_route_training_blocks, shared, bundle_size), _BLOCKS
    )
    num_tasks = max(1, math.ceil(trunk.groves / bundle_size))
    groves_df = (
        blocks_df.repartitionById(num_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(train_bundle, _GROVES)
    )
    return groves_df.union(
        spark.createDataFrame(pa.table(_pack_nodes(TRUNK, trunk.nodes)), _GROVES)
    )


def _route_training_blocks(
    shared: WorkerCachedValue, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one packed block per chunk of training rows and destination bundle of `size` groves."""
    trunk = shared.get()
    for chunk, cells, bundles, rows in trunk.arrivals(batches, size):
        bundles, rows = bundles[bundles != TRUNK], rows[bundles != TRUNK]
        if len(bounds := np.flatnonzero(np.diff(bundles, prepend=TRUNK, append=TRUNK))):
            numeric_columns = {
                name: _downcast_unsigned(chunk[name].to_numpy().astype(np.uint64))
                for name in _NUMBERS
            }
            columns = {"cells": trunk.bins.pack(cells), **numeric_columns}
            yield pa.record_batch(
                {
                    "bundle": bundles[bounds[:-1]],
                    "row_count": np.diff(bounds).astype(np.int32),
                    **{
                        name: _to_binary_slices(values[rows], bounds)
                        for name, values in columns.items()
                    },
                }
            )


def _received(
    bins: FeatureBinner, batches: Iterator[pa.RecordBatch]
) -> tuple[pa.Table, np.ndarray]:
    """Decode `_route_training_blocks` output into a `_NUMBERS` table and a binned feature matrix."""
    cells = bytearray()
    buffers = {name: bytearray() for name in _NUMBERS}
    for chunk in (b.slice(n, 64) for b in batches for n in range(0, len(b), 64)):
        cells += bins.unpack(b"".join(chunk["cells"].to_pylist())).tobytes()
        for name, buffer in buffers.items():
            for block, count in zip(
                chunk[name].to_pylist(), chunk["row_count"].to_pylist()
            ):
                buffer += _decode_unsigned(block, count).tobytes()
    table = pa.table(
        {name: np.frombuffer(buffer, np.int64) for name, buffer in buffers.items()}
    )
    return table, np.frombuffer(cells, bins.cell_type).reshape(len(table), -1)


def _add_voter_ids(rows: DataFrame, count: int, districts: int) -> DataFrame:
    """Add a row ID `voter`, where `divmod(voter, districts)` is (index in district, district)."""
    district = pmod(xxhash64("cells"), districts)
    row_index = (
        row_number().over(Window.partitionBy(district).orderBy("cells")).cast("long")
        - 1
    )
    # Districts differ in size, so the IDs have gaps and their type needs some headroom.
    id_type = "int" if count < 1 << 27 else "long"
    return rows.withColumn("voter", (row_index * districts + district).cast(id_type))


def _route_prediction_rows(
    shared: WorkerCachedValue, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row, with its features packed, once per bundle of `size` groves that it reaches."""
    trunk = shared.get()
    num_columns = len(trunk.bins.slot_counts) + len(trunk.bins.edges)
    for chunk, cells, bundles, rows in trunk.arrivals(batches, size):
        packed = _to_binary_slices(
            trunk.bins.pack(cells[:, :num_columns]), np.arange(len(chunk) + 1)
        )
        chunk = chunk.set_column(chunk.column_names.index("cells"), "cells", packed)
        yield chunk.take(rows).append_column("bundle", pa.array(bundles))


def _vote(
    shared: WorkerCachedValue, districts: int, rows: pa.Table, groves: pa.Table
) -> pa.Table:
    """Compute a bundle's vote blocks, decompressing and traversing one grove at a time."""
    if not len(rows):
        return _BALLOTS.empty_table()
    trunk = shared.get()
    rows = rows.take(np.lexsort(np.divmod(rows["voter"], districts)))
    cells = trunk.bins.unpack(b"".join(rows["cells"].to_numpy()))
    route_to_grove = trunk.entrances(rows, cells)

    def generate_votes() -> Iterator[pa.RecordBatch]:
        for grove, nodes in _unpack_nodes(groves):
            for row_indices, roots, _ in route_to_grove(grove):
                labels = nodes["label"][
                    find_leaves(trunk.bins, nodes, cells, row_indices, roots)
                ]
                yield pa.record_batch(
                    {"ballot": (row_indices << 32 | labels)[labels != ABSTAINS]}
                )

    # A sentinel larger than every (row, label) key keeps the searchsorted positions in bounds.
    keys = np.array([np.iinfo(np.int64).max])
    votes = np.zeros(1, np.int64)
    for batch in _coalesce_batches(generate_votes(), _COUNTED_BYTES):
        batch_keys, counts = np.unique(batch["ballot"].to_numpy(), return_counts=True)
        positions = np.searchsorted(keys, batch_keys)
        is_new = keys[positions] != batch_keys
        votes[positions[~is_new]] += counts[~is_new]
        keys = np.insert(keys, positions[is_new], batch_keys[is_new])
        votes = np.insert(votes, positions[is_new], counts[is_new])
    row_ids = rows["voter"].to_numpy()[keys[:-1] >> 32]
    labels = keys[:-1].astype(np.int32)
    return _pack_votes(districts, row_ids, labels, votes[:-1])


def _pack_votes(
    districts: int, row_ids: np.ndarray, labels: np.ndarray, votes: np.ndarray
) -> pa.Table:
    """Compress votes into one block per district. `row_ids` must be sorted by district, then ID."""
    district_ids, starts, counts = np.unique(
        row_ids % districts, return_index=True, return_counts=True
    )
    blocks = []
    for span in map(slice, starts, starts + counts):
        deltas = np.diff(row_ids[span] // districts, prepend=0)
        blocks.append(
            zlib.compress(
                _downcast_unsigned(np.stack([deltas, labels[span], votes[span]])), 1
            )
        )
    return pa.table([district_ids, counts, blocks], schema=_BALLOTS)


def _sum_votes(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Decode a district's vote blocks and sum the votes by row and label."""
    if not len(blocks):
        return _VOTES.empty_table()
    decoded = []
    for block, count in zip(
        blocks["ballots"].to_pylist(), blocks["ballot_count"].to_pylist()
    ):
        deltas, labels, votes = _decode_unsigned(
            zlib.decompress(block), 3 * count
        ).reshape(3, count)
        decoded.append([np.cumsum(deltas) << 32 | labels, votes])
    keys, votes = np.hstack(decoded)
    keys, key_indices = np.unique(keys, return_inverse=True)
    cells = rows.sort_by("voter")["cells"].take(keys >> 32)
    totals = np.bincount(key_indices, votes).astype(np.int64)
    return pa.table([cells, keys.astype(np.int32), totals], schema=_VOTES)


def _repartition_for_fanout(rows: DataFrame, ways: int, max_per_task: int) -> DataFrame:
    """Repartition staged rows evenly into enough tasks to route `ways` (row, tree) pairs."""
    num_tasks = max(
        _effective_parallelism(rows.sparkSession, ways), math.ceil(ways / max_per_task)
    )
    return rows.repartition(num_tasks, "cells") if num_tasks > 1 else rows


def _partition_by_class(examples: DataFrame, ways: int) -> DataFrame:
    """Range-partition and sort by class, since each batch emits a histogram per node and class."""
    num_tasks = _effective_parallelism(examples.sparkSession, ways)
    sort_columns = ("label", "cells")
    return examples.repartitionByRange(num_tasks, *sort_columns).sortWithinPartitions(
        *sort_columns
    )


def _effective_parallelism(spark: SparkSession, ways: int) -> int:
    """Return the number of cores that routing `ways` (row, tree) pairs can keep busy."""
    return min(spark.sparkContext.defaultParallelism, math.ceil(ways / _ROUTED_AT_ONCE))


def binned_features(bins: FeatureBinner) -> Column:
    """Return the binned `features` as a binary column, preserving nulls."""

    def bin_features(features: pa.Array) -> pa.Array:
        if features.null_count == len(features):
            return pa.nulls(len(features), pa.binary())
        cells = bins.cells(to_matrix(features.drop_null()))
        is_valid = np.asarray(features.is_valid())
        packed = pa.Array.from_buffers(
            pa.binary(cells[0].nbytes), len(cells), [None, pa.py_buffer(cells)]
        )
        return packed.cast(pa.binary()).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    return arrow_udf(bin_features, "binary")("features")


def unpack_binned_features(
    bins: FeatureBinner, packed: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Decode `binned_features` into a matrix. Appended bytes become columns that trees ignore."""
    cells = np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), bins.cell_type
    )
    return cells.reshape(len(packed), len(cells) // max(len(packed), 1))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about `size` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialise the rows of `values` into one binary value per pair of consecutive `bounds`."""
    offsets = bounds * values.itemsize * math.prod(values.shape[1:])
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _downcast_unsigned(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _decode_unsigned(block: bytes, count: int) -> np.ndarray:
    """Decode a block of `count` integers produced by `_downcast_unsigned`."""
    return np.frombuffer(block, f"u{len(block) // count}").astype(np.int64)


def _pack_nodes(grove: int, nodes: np.ndarray) -> pa.RecordBatch:
    """Serialise a grove into one row, with its nodes byte-shuffled and compressed."""
    # Children mostly follow those of the previous node, so delta encoding yields mostly zeros.
    encoded = nodes.copy()
    is_internal = nodes["feature"] != LEAF
    encoded["child"][is_internal] = np.diff(nodes["child"][is_internal], prepend=0) - 2
    encoded["feature"] -= LEAF
    byte_planes = encoded.view(np.uint8).reshape(len(nodes), NODE_DTYPE.itemsize).T
    packed = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    metadata = {"grove": np.int32([grove]), "node_count": np.int32([len(nodes)])}
    return pa.record_batch({**metadata, "nodes": [packed]})


def _unpack_nodes(
    groves: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the ID and decoded nodes of each packed grove, in ID order."""
    for index in np.argsort(groves["grove"].to_numpy()).tolist():
        size = groves["node_count"][index].as_py() * NODE_DTYPE.itemsize
        byte_planes = pa.decompress(
            groves["nodes"][index].as_py(), size, "zstd", asbytes=True
        )
        node_bytes = (
            np.frombuffer(byte_planes, np.uint8).reshape(NODE_DTYPE.itemsize, -1).T
        )
        nodes = node_bytes.flatten().view(NODE_DTYPE)
        nodes["feature"] += LEAF
        is_internal = nodes["feature"] != LEAF
        nodes["child"][is_internal] = np.cumsum(nodes["child"][is_internal] + 2)
        yield groves["grove"][index].as_py(), nodes


def _unpack_grove_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of packed groves, excluding the trunk's placeholders for grove roots."""
    for batch in batches:
        for grove, nodes in _unpack_nodes(batch):
            in_grove = nodes["grove"] == grove
            yield pa.record_batch(
                {name: nodes[name][in_grove] for name in NODE_DTYPE.names}
            )


def _convert_legacy_groves(spark: SparkSession, path: str) -> str:
    """Write a packed copy of groves whose nodes were saved as lists, and return its path."""

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(n, 1) for batch in batches for n in range(len(batch))):
            node_structs = row["nodes"].flatten()
            nodes = np.empty(len(node_structs), NODE_DTYPE)
            for name in NODE_DTYPE.names:
                nodes[name] = node_structs.field(name)
            yield _pack_nodes(row["grove"][0].as_py(), nodes).append_column(
                "wave", row["wave"]
            )

    output_path = new_scratch_path(spark, "groves")
    legacy_df = spark.read.parquet(path)
    legacy_df.mapInArrow(repack, f"{_GROVES}, wave int").write.partitionBy(
        "wave"
    ).parquet(output_path)
    return output_path
