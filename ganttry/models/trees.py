"""Classification trees stored as flat node arrays, and their split selection.

All randomness comes from hashing: bootstrap weights from the row and the tree, and a node's
candidate features from its path from the root. Splits are selected from integer counts. A tree is
therefore deterministic, regardless of how its construction is distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from ganttry.models.sparse import NO_SLOT, SparseRows

# Sentinels for the feature of a leaf node and the label of a tree with an empty bootstrap sample.
LEAF = -1
ABSTAINS = -1

# A row is routed to node `child` if its bin for `feature` is at most `cut`, else to `child + 1`.
# `label` is the node's majority class, and `grove` identifies where the node is stored.
NODE_DTYPE = np.dtype(
    [(name, "<i4") for name in "tree depth grove feature cut child label".split()]
)

# A node waiting to be split: its index, its path hash, and the number of features already tried.
OPEN_NODE_DTYPE = np.dtype([("node", "<i8"), ("path", "<u8"), ("tried", "<i8")])

# An open node's best split. `candidate` indexes its candidate features, or is `LEAF` for no split.
SPLIT_DTYPE = np.dtype(
    [("candidate", "<i4"), ("cut", "<i4"), ("label", "<i4"), ("is_pure", "?")]
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with one step of the SplitMix64 generator."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def tree_hashes(seed: int, tree_ids: np.ndarray) -> np.ndarray:
    """Return one hash per tree, which seeds all of that tree's random choices."""
    return splitmix64(
        splitmix64(np.array([seed], np.uint64)) + tree_ids.astype(np.uint64)
    )


def bootstrap_weights(
    row_hashes: np.ndarray, row_counts: np.ndarray, trees: np.ndarray
) -> np.ndarray:
    """Return how many times each row is sampled for each tree hash in `trees`.

    Row `i` represents `row_counts[i]` duplicates. The weights are Poisson distributed, which
    approximates sampling with replacement.
    """
    uniforms = (splitmix64(row_hashes[:, None] ^ trees) >> 11) * 2.0**-53
    weights = np.empty(uniforms.shape, np.int64)
    order = np.argsort(row_counts, kind="stable")
    for start, end in pairwise(
        np.flatnonzero(np.diff(row_counts[order], prepend=-1, append=-1))
    ):
        group = order[start:end]
        mean = int(row_counts[order[start]])
        half_width = 10 * math.isqrt(mean) + 20
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_pmf = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
        weights[group] = support[np.searchsorted(cdf / cdf[-1], uniforms[group])]
    return weights


def is_out_of_bag(
    row_hashes: np.ndarray, row_counts: np.ndarray, trees: np.ndarray
) -> np.ndarray:
    """Return whether each tree's bootstrap sample excludes the first duplicate of each row.

    Each time row `i` is sampled, one of its `row_counts[i]` duplicates is chosen uniformly.
    """
    uniforms = (splitmix64(splitmix64(row_hashes[:, None] ^ trees)) >> 11) * 2.0**-53
    return uniforms < (1 - 1 / row_counts[:, None]) ** bootstrap_weights(
        row_hashes, row_counts, trees
    )


@dataclass(frozen=True)
class FeatureBinner:
    """Encodes features as small integers (cells): active slot indices, then dense feature bins.

    `edges[j]` holds the bin edges of the j-th dense feature. A one-hot slot has bins 0 and 1.
    """

    edges: np.ndarray
    slot_counts: np.ndarray

    @classmethod
    def fit(
        cls, sample: SparseRows, slot_counts: Iterable[int], max_bins: int
    ) -> FeatureBinner:
        """Fit up to `max_bins` quantile bins per feature over its distinct values in `sample`."""
        edges = np.full((sample.values.shape[1], max_bins - 1), np.inf)
        for feature_edges, values in zip(edges, map(np.unique, sample.values.T)):
            bin_starts = np.setdiff1d(
                np.arange(max_bins) * len(values) // max_bins, [0]
            )
            feature_edges[: len(bin_starts)] = (
                values[bin_starts - 1] + values[bin_starts]
            ) / 2
        return cls(edges, np.array(list(slot_counts), np.int64))

    @property
    def count(self) -> int:
        return self.edges.shape[1] + 1

    @property
    def slots(self) -> int:
        return int(self.slot_counts.sum())

    @property
    def width(self) -> int:
        return self.slots + len(self.edges)

    @property
    def cell_type(self) -> np.dtype:
        return np.min_scalar_type(-max(self.count, self.slots))

    def cells(self, features: np.ndarray) -> np.ndarray:
        rows = SparseRows.of(features, self.slot_counts)
        dense_bins = map(np.searchsorted, self.edges, rows.values.T)
        return np.column_stack([rows.indices, *dense_bins]).astype(
            self.cell_type, order="C"
        )

    def pack(self, binned: np.ndarray) -> np.ndarray:
        """Pack each row into bit planes, least significant first, omitting unused high bits."""
        shifted = binned.astype(np.int64) - self._lowest
        return np.hstack(
            [np.packbits(shifted >> bit & 1, axis=1) for bit in range(self._bits)]
        )

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decode the binned rows serialized by `pack`."""
        num_cols = len(self.slot_counts) + len(self.edges)
        planes = np.frombuffer(packed, np.uint8).reshape(
            -1, self._bits, math.ceil(num_cols / 8)
        )
        binned = np.full((len(planes), num_cols), self._lowest, self.cell_type)
        for bit in range(self._bits):
            binned += (
                np.unpackbits(planes[:, bit], axis=1, count=num_cols).astype(
                    binned.dtype
                )
                << bit
            )
        return binned

    def read(
        self, binned: np.ndarray, rows: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the bin of feature `features[i]` in row `rows[i]`."""
        if not len(self.slot_counts):
            return binned.take(rows * binned.shape[1] + features)
        values = binned[rows, self._cell_of_feature[features]]
        return np.where(features < self.slots, values == features, values)

    def histogram(
        self,
        binned: np.ndarray,
        rows: np.ndarray,
        features: np.ndarray,
        groups: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a weighted histogram for each row group `g` over the bins of `features[g]`."""
        indices = groups * self.count + self.read(binned, rows, features[groups])
        return np.bincount(indices, weights, len(features) * self.count).reshape(
            -1, self.count
        )

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Return the next sqrt(width) features in each open node's permutation, a column each."""
        strides = self._strides[(nodes["path"] >> 32) % len(self._strides)]
        positions = nodes["tried"] + np.arange(math.isqrt(self.width))[:, None]
        return (
            (nodes["path"] % self.width).astype(np.int64) + strides * positions
        ) % self.width

    @property
    def _lowest(self) -> int:
        return NO_SLOT if len(self.slot_counts) else 0

    @property
    def _bits(self) -> int:
        return (max(self.count, self.slots, 2) - 1 - self._lowest).bit_length()

    @cached_property
    def _cell_of_feature(self) -> np.ndarray:
        sizes = np.append(self.slot_counts, np.ones(len(self.edges), np.int64))
        return np.repeat(np.arange(len(sizes)), sizes)

    @cached_property
    def _strides(self) -> np.ndarray:
        """The strides coprime to `width`, which visit every feature exactly once."""
        return np.flatnonzero(np.gcd(np.arange(self.width), self.width) == 1)


def find_best_splits(
    node_ids: np.ndarray,
    labels: np.ndarray,
    totals: np.ndarray,
    histograms: Iterable[np.ndarray],
) -> np.ndarray:
    """Return the split with the lowest Gini impurity for each node, as a `SPLIT_DTYPE` array.

    `node_ids` must be zero-based and sorted. Node `node_ids[i]` has weight `totals[i]` for class
    `labels[i]`, and row `i` of each candidate's histogram breaks that weight down by bin. Ties go
    to the earlier candidate and the lower class. A threshold is centered in any run of empty bins.
    """
    num_nodes = node_ids[-1] + 1
    splits = np.zeros(num_nodes, SPLIT_DTYPE)
    nodes = np.arange(num_nodes)
    splits["candidate"], splits["is_pure"] = LEAF, np.bincount(node_ids) == 1
    splits["label"] = labels[
        np.lexsort((labels, -totals, node_ids))[np.searchsorted(node_ids, nodes)]
    ]
    weight = np.bincount(node_ids, totals)
    squares = np.bincount(node_ids, totals**2)
    best_purity = np.zeros(num_nodes)
    offsets = np.cumsum(totals) - totals
    for candidate, histogram in enumerate(histograms):
        nonzero, num_bins = np.flatnonzero(histogram > 0), histogram.shape[1]
        pair_ids = nonzero // num_bins
        indices = (nonzero - pair_ids * num_bins) * num_nodes + node_ids[pair_ids]
        # Moving the threshold past a non-empty bin changes its class's squared weight on each side.
        counts = histogram.take(nonzero)
        added = counts * (2 * (np.cumsum(counts) - offsets[pair_ids]) - counts)
        removed = 2 * counts * totals[pair_ids] - added
        left, left_squares, removed_squares = (
            _cumulative_histogram(indices, x, (num_bins, num_nodes))
            for x in (counts, added, removed)
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            purity = left_squares / left + (squares - removed_squares) / (weight - left)
        purity[(left == 0) | (left == weight)] = 0
        improved = np.flatnonzero(purity.max(axis=0) > best_purity)
        thresholds = purity[:, improved].argmax(axis=0)
        gaps = (left[:, improved] == left[thresholds, improved]).sum(axis=0) - 1
        best_purity[improved] = purity[thresholds, improved]
        splits["candidate"][improved], splits["cut"][improved] = (
            candidate,
            thresholds + gaps // 2,
        )
    return splits


def _cumulative_histogram(
    indices: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Sum `values` into a matrix at the flat `indices`, then take cumulative sums along axis 0."""
    sums = np.bincount(indices, values, math.prod(shape)).reshape(shape)
    for previous_row, row in pairwise(sums):
        row += previous_row
    return sums


class TreeBuilder:
    """Builds trees one level at a time. The first entries of `nodes` are the roots."""

    def __init__(
        self,
        bins: FeatureBinner,
        roots: np.ndarray,
        path_hashes: np.ndarray,
        max_depth: int | None,
    ):
        self.bins = bins
        self.nodes = roots.copy()
        self.max_depth = max_depth
        self.open = np.zeros(len(roots), OPEN_NODE_DTYPE)
        self.open["node"], self.open["path"] = np.arange(len(roots)), path_hashes

    def apply(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the open nodes and return each one's successor count and offset in the new `open`.

        A split node has two successors and a leaf has none. An impure node that its candidates
        cannot split is requeued to try the next candidates, until it has tried all features.
        """
        nodes = self.nodes
        node_ids = self.open["node"]
        candidates = self.bins.candidates(self.open)
        nodes["label"][node_ids] = splits["label"]
        can_split = ~splits["is_pure"] & (nodes["depth"][node_ids] != self.max_depth)
        has_split = can_split & (splits["candidate"] != LEAF)
        retry = (
            can_split
            & ~has_split
            & (self.open["tried"] + len(candidates) < self.bins.width)
        )
        parents = node_ids[has_split]
        children = np.repeat(nodes[parents], 2)
        children["depth"] += 1
        nodes["feature"][parents] = candidates[
            splits["candidate"][has_split], has_split
        ]
        nodes["cut"][parents] = splits["cut"][has_split]
        nodes["child"][parents] = len(nodes) + 2 * np.arange(len(parents))

        counts = 2 * has_split + retry
        offsets = np.cumsum(counts) - counts
        next_open = np.repeat(self.open, counts)
        next_open["tried"] += len(candidates)
        for side in (0, 1):
            idx = offsets[has_split] + side
            next_open["node"][idx], next_open["tried"][idx] = (
                nodes["child"][parents] + side,
                0,
            )
            next_open["path"][idx] = splitmix64(next_open["path"][idx] + side)
        self.nodes, self.open = np.concatenate([nodes, children]), next_open
        return counts, offsets

    def finish(
        self,
        binned: np.ndarray,
        labels: np.ndarray,
        rows: np.ndarray,
        roots: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Grow the trees to completion. Row `rows[i]` has weight `weights[i]` in `roots[i]`."""
        # Track each row by its (open node, class) pair.
        pairs, pair_ids = np.unique(
            roots.astype(np.int64) << 32 | labels[rows], return_inverse=True
        )
        weights = weights.astype(np.float64)
        while len(pairs):
            open_ids, classes = pairs >> 32, pairs.astype(np.int32)
            splits = np.zeros(len(self.open), SPLIT_DTYPE)
            splits["is_pure"], splits["label"] = True, ABSTAINS
            splits["label"][open_ids] = classes
            is_impure = np.bincount(open_ids, minlength=len(splits)) > 1
            mask = is_impure[open_ids]
            active, open_ids, classes = (
                np.flatnonzero(mask[pair_ids]),
                open_ids[mask],
                classes[mask],
            )
            rows, weights, pair_ids = (
                rows[active],
                weights[active],
                (np.cumsum(mask) - 1)[pair_ids[active]],
            )
            if len(rows):
                histograms = (
                    self.bins.histogram(
                        binned, rows, features[open_ids], pair_ids, weights
                    )
                    for features in self.bins.candidates(self.open)
                )
                impure_ids = (np.cumsum(is_impure) - 1)[open_ids]
                totals = np.bincount(pair_ids, weights)
                splits[is_impure] = find_best_splits(
                    impure_ids, classes, totals, histograms
                )
            node_ids = self.open["node"][open_ids]
            counts, offsets = (array[open_ids] for array in self.apply(splits))
            if not counts.all():
                active = np.flatnonzero(counts[pair_ids])
                rows, weights, pair_ids = (
                    rows[active],
                    weights[active],
                    pair_ids[active],
                )
            branch_ids = 2 * pair_ids + _goes_right(
                self.bins, self.nodes[node_ids], binned, rows, pair_ids
            )
            has_rows = np.bincount(branch_ids) > 0
            source, side = np.divmod(np.flatnonzero(has_rows), 2)
            next_open_ids = offsets[source] + side * (counts[source] == 2)
            pairs, inverse = np.unique(
                next_open_ids << 32 | classes[source], return_inverse=True
            )
            pair_ids = inverse[np.cumsum(has_rows) - 1][branch_ids]
        return self.nodes


def find_leaves(
    bins: FeatureBinner,
    nodes: np.ndarray,
    binned: np.ndarray,
    rows: np.ndarray,
    start_ids: np.ndarray,
) -> np.ndarray:
    """Return the index of the leaf that row `rows[i]` reaches from node `start_ids[i]`."""
    is_internal = nodes["feature"] != LEAF
    children = nodes["child"].astype(np.int64)
    node_ids = start_ids.astype(np.int64)
    active = np.flatnonzero(is_internal[node_ids])
    while len(active):
        current = node_ids[active]
        node_ids[active] = current = children[current] + _goes_right(
            bins, nodes, binned, rows[active], current
        )
        active = active[is_internal[current]]
    return node_ids


def _goes_right(
    bins: FeatureBinner,
    nodes: np.ndarray,
    binned: np.ndarray,
    rows: np.ndarray,
    node_ids: np.ndarray,
) -> np.ndarray:
    return bins.read(binned, rows, nodes["feature"][node_ids]) > nodes["cut"][node_ids]
