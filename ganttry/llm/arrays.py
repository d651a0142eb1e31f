"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence `i` of such an array is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return `counts / totals`, treating 0 / 0 as 0."""
    return counts / np.maximum(totals, 1)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def shift_values(values: np.ndarray, periods: int) -> np.ndarray:
    """Shift `values` right by `periods` positions, or left if negative, filling with zeros."""
    shifted = np.zeros_like(values)
    if periods > 0:
        shifted[periods:] = values[:-periods]
    else:
        shifted[:periods] = values[-periods:]
    return shifted


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as integer codes, returning the codes and the first index of each code."""
    codes, _ = pd.factorize(values)
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window that starts at each position. Trailing windows are truncated."""
    windows = hashes.copy()
    for offset in range(1, window_size):
        windows[:-offset] *= GOLDEN_RATIO_64
        windows[:-offset] += hashes[offset:]
    return mix64(windows)


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each `hashes[start:end]` in time independent of span length."""
    powers = np.full(len(hashes), GOLDEN_RATIO_64).cumprod()
    inverse_powers = np.full(
        len(hashes), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of windows that fit in one sequence, and the count per sequence."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return list_array.flatten().to_numpy(), counts_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
