"""Online detection of repetitions in a sequence using dyadic catchers (after Kosolobov, 2014).

A square is a substring immediately followed by a copy of itself. Its first half always contains a
full block of 2 ** k words aligned to a multiple of 2 ** k, where k depends only on the period.
Each such block is therefore assigned a *catcher* once it is complete. While the sequence ends 2 to
4 block lengths past the block, the catcher compares the block with the sequence's suffix, so two
catchers of each size are active at any time. A match opens a *comparison* at that distance, which
is extended backwards once and then forwards with each new word. A comparison reports a square once
it spans twice its period, and squares that span the same words are merged into one run.
"""

from __future__ import annotations

import numpy as np

from ganttry.llm.arrays import run_start_mask

# Substrings are compared by polynomial rolling hashes modulo these two primes, with these bases.
# Hashing modulo 2 ** 64 would be faster, but collides on the halves of a Thue-Morse sequence.
_PRIMES = np.array([[4294967291], [4294967279]], np.uint64)
_BASES = np.array([[2654435761], [2246822519]], np.uint64)

RUN_DTYPE = np.dtype([("start", np.int64), ("end", np.int64), ("period", np.int64)])


class PeriodicRunDetector:
    """Finds every run with a period of up to `max_period` in a stream of 64-bit word hashes.

    A run is a maximal periodic substring at least twice as long as its smallest period.
    Appending words one at a time or in batches gives the same result. Processing n words takes
    O(n log n) time on prose and O(n log^2 n) in the worst case.
    """

    def __init__(self, max_period: int):
        self.max_period, self.size = max_period, 0
        self._words = np.zeros(0, np.uint64)
        self._powers = np.ones((2, 1), np.uint64)
        self._sums = np.zeros((2, 1), np.uint64)
        self._comparisons = np.zeros(0, RUN_DTYPE)
        self._closed = []

    def append(self, words: np.ndarray) -> np.ndarray:
        """Append words and return the first square of each newly detected run."""
        prev_size = self.size
        self._store(words)
        block_sizes = (
            1 << level for level in range((self.max_period + 1).bit_length() - 1)
        )
        active = np.concatenate(
            [self._comparisons, *(self._catch(size, prev_size) for size in block_sizes)]
        )
        active["end"] += self._agreeing(
            active["end"], active["period"], self.size - active["end"], 1
        )

        is_square = active["end"] - active["start"] >= 2 * active["period"]
        squares = active[is_square]
        squares = squares[
            np.lexsort([squares[name] for name in reversed(RUN_DTYPE.names)])
        ]
        runs = squares[
            run_start_mask(squares["start"]) | run_start_mask(squares["end"])
        ]
        self._closed.append(runs[runs["end"] < self.size])
        active = np.concatenate([runs, active[~is_square]])
        self._comparisons = active[active["end"] == self.size]

        runs["end"] = runs["start"] + 2 * runs["period"]
        return runs[runs["end"] > prev_size]

    def runs(self) -> np.ndarray:
        """Return all runs so far, sorted by start and period. Runs at the end may still grow."""
        found = np.concatenate([*self._closed, self._comparisons])
        found = found[found["end"] - found["start"] >= 2 * found["period"]]
        return found[np.lexsort((found["period"], found["start"]))]

    def _store(self, words: np.ndarray) -> None:
        old_size = self.size
        new_size = self.size + len(words)
        while (capacity := self._powers.shape[1]) <= new_size:
            next_power = self._powers[:, -1:] * _BASES % _PRIMES
            self._powers = np.hstack(
                [self._powers, self._powers * next_power % _PRIMES]
            )
            self._sums = np.pad(self._sums, [(0, 0), (0, capacity)])
            self._words = np.pad(self._words, (0, capacity))
        self._words[old_size:new_size], self.size = words, new_size
        terms = words % _PRIMES * self._powers[:, old_size:new_size] % _PRIMES
        self._sums[:, old_size + 1 : new_size + 1] = self._sums[
            :, [old_size]
        ] + terms.cumsum(axis=1)

    def _catch(self, block_size: int, prev_size: int) -> np.ndarray:
        """Return the comparisons that catchers of `block_size` open at the newly appended words."""
        ends = np.arange(max(prev_size + 1, 3 * block_size - 1), self.size + 1)
        latest_block_ends = (ends + 1 - 2 * block_size) & -block_size
        last_words = self._words[ends - 1]
        # Prefilter on the last word, which rules out most suffixes.
        candidates = [
            (ends[matches], ends[matches] - block_ends[matches])
            for block_ends in (latest_block_ends, latest_block_ends - block_size)
            for matches in np.nonzero(
                (self._words[block_ends - 1] == last_words) & (block_ends > 0)
            )
        ]
        ends, periods = map(np.concatenate, zip(*candidates))
        is_match = (periods <= self.max_period) & self._repeats(
            ends - block_size, ends, periods
        )
        ends, periods = ends[is_match], periods[is_match]
        starts = ends - block_size - periods
        left_extension = self._agreeing(
            ends - block_size, periods, np.minimum(starts, block_size), -1
        )
        comparisons = np.rec.fromarrays(
            [starts - left_extension, ends, periods], RUN_DTYPE
        )
        # If the entire preceding block also repeats, its catcher already covers this comparison.
        return np.asarray(comparisons[left_extension < block_size], RUN_DTYPE)

    def _repeats(
        self, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
    ) -> np.ndarray:
        """Return whether each substring equals the substring one period earlier."""
        is_match = np.ones(len(starts), bool)
        for sums, powers, (prime,) in zip(self._sums, self._powers, _PRIMES):
            prev_hashes = (sums[ends - periods] - sums[starts - periods]) % prime
            is_match &= (
                prev_hashes * powers[periods] % prime
                == (sums[ends] - sums[starts]) % prime
            )
        return is_match

    def _agreeing(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        limits: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return how many words after (`direction` 1) or before (-1) each position repeat.

        Tries the full limit first, then falls back to a galloping search.
        """
        low, high = np.zeros_like(limits), limits.copy()
        pending = np.arange(len(limits))
        probe_lengths = limits
        while len(pending):
            pos = positions[pending]
            is_match = self._repeats(
                *(pos, pos + direction * probe_lengths)[::direction], periods[pending]
            )
            low[pending[is_match]], high[pending[~is_match]] = (
                probe_lengths[is_match],
                probe_lengths[~is_match] - 1,
            )
            pending = pending[low[pending] < high[pending]]
            probe_lengths = np.minimum(
                2 * low[pending] + 1, (low[pending] + high[pending] + 1) // 2
            )
        return low
