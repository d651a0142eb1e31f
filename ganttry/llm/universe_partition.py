"""Primitives for a partition-based exact set similarity join (Deng, Li, Wen and Feng, 2015).

The universe of shingles is hash-partitioned into segments, which splits each set into subsets.
Probing with a subset finds the sets that match it exactly in that segment; probing with its
one-deletion neighbourhood as well also finds those that differ by one shingle. A probe that misses
a set therefore proves at least one or two differences. By the pigeonhole principle, probes that
together prove more differences than a similar pair can have must find every similar set. Each set
can independently choose the cheapest such probes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ganttry.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_lists,
    mix64,
    concat_ranges,
    run_start_mask,
    sums,
    window_hashes,
)
from ganttry.llm.texts import TextBatch

# Give each band more segments than it needs, so that expensive segments can be skipped.
SEGMENT_OVERPROVISION_FACTOR = 1.25


class ShingleSets(NamedTuple):
    """Sets of hashed shingles, each sorted in ascending order."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build each text's set of `shingle_size`-word shingles; a shorter text is a single shingle."""
        words = TextBatch(pc.ascii_lower(texts)).words()
        word_offsets = words.bounds()
        word_counts = np.diff(word_offsets)
        # Zero-pad each text so that a short text still fills one shingle.
        padded = np.insert(words.hashes(), word_offsets[1:].repeat(shingle_size - 1), 0)
        counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        starts = word_offsets[:-1] + np.arange(len(counts)) * (shingle_size - 1)
        shingles = window_hashes(padded, shingle_size)[concat_ranges(starts, counts)]
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(shingles[is_first], counts_to_offsets(sums(is_first, offsets)))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> ShingleSets:
        shingles, offsets = from_lists(lists)
        return cls(shingles.view(np.uint64), offsets)

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a hash of each set, with the lowest bit cleared for callers to use as a flag."""
        return mix64(sums(self.shingles, self.bounds, np.uint64)).view(np.int64) & ~1


class SegmentedSets(NamedTuple):
    """Sets, each partitioned into the segments of one band; `bounds` delimits each set's segments.

    A subset's signature is a sum over its shingles, so deleting a shingle is a subtraction.
    `segment_of` holds the segment index of each entry in `shingles`.
    """

    signatures: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray
    segment_of: np.ndarray


@dataclass(frozen=True)
class Partitioning:
    """Size bands and their segments for a Jaccard similarity threshold of `percent`.

    Band `b` covers set sizes in (2 ** (b - 1), 2 ** b]. A set is indexed in its own band, and also
    probes the next band if a similar set could be that large.
    """

    percent: int = 80

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError("The similarity must be from 50 to 100 percent.")

    def similar(self, intersection_size, left_size, right_size):
        """Return whether a pair meets the Jaccard threshold; accepts arrays or Spark columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        return np.frexp(sizes - 1)[1].astype(np.int64)

    def visits_next_band(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.percent > 1 << self.bands(sizes)

    def seats(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all band assignments: the set's row, the band, and 1 if it only probes that band."""
        rows, is_probe_only = np.column_stack(
            [sizes > 0, self.visits_next_band(sizes)]
        ).nonzero()
        return rows, self.bands(sizes[rows]) + is_probe_only, is_probe_only

    def differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set and a similar set in the band."""
        max_match_sizes = np.minimum(sizes * 100 // self.percent, 1 << bands)
        return (sizes + max_match_sizes) * (100 - self.percent) // (100 + self.percent)

    def segments(self, bands: np.ndarray) -> np.ndarray:
        return np.ceil(
            SEGMENT_OVERPROVISION_FACTOR * (self.differences(1 << bands, bands) + 1)
        ).astype(np.int64)

    def empty_signatures(self, bands: np.ndarray) -> np.ndarray:
        """Return the signature of the empty subset for every segment of the given bands."""
        return mix64(
            concat_ranges(bands << 40, self.segments(bands)).view(np.uint64)
            + GOLDEN_RATIO_64
        )

    def cut(
        self, sets: ShingleSets, rows: np.ndarray, bands: np.ndarray
    ) -> SegmentedSets:
        """Partition `sets[rows]` into the segments of the given bands, including empty subsets."""
        sizes = sets.sizes()[rows]
        segment_counts = self.segments(bands)
        shingles = sets.shingles[concat_ranges(sets.bounds[rows], sizes)]
        offsets = counts_to_offsets(segment_counts)
        segment_indices = (shingles >> 32).view(np.int64) * segment_counts.repeat(
            sizes
        ) >> 32
        segment_indices += offsets[:-1].repeat(sizes)
        signatures = self.empty_signatures(bands)
        np.add.at(signatures, segment_indices, shingles)
        return SegmentedSets(signatures, offsets, shingles, segment_indices)


def allocate_differences(
    first_costs: np.ndarray, second_costs: np.ndarray, n_required: int
) -> np.ndarray:
    """Choose how many differences (0 to 2) to prove per segment so that they sum to `n_required`.

    A segment's second difference can only be proved after its first. Where the second is cheaper,
    both are assigned their mean cost, which keeps the greedy choice within one step of the optimum.
    """
    mean_costs = (first_costs + second_costs) / 2
    adjusted_costs = np.concatenate(
        [np.minimum(first_costs, mean_costs), np.maximum(second_costs, mean_costs)]
    )
    segments = np.tile(np.arange(len(mean_costs)), 2)
    return np.bincount(
        segments[np.lexsort((segments, adjusted_costs))[:n_required]],
        minlength=len(mean_costs),
    )
