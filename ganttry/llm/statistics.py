"""Word, line and repetition counts shared by the quality filters.

Words are delimited by ASCII whitespace. Words and lines are compared without normalisation.
"""

from __future__ import annotations

import numpy as np

from ganttry.llm.arrays import (
    GOLDEN_RATIO_64,
    factorize,
    counts_to_parent_indices,
    shift_values,
    sums,
    window_hashes,
    window_starts,
)
from ganttry.llm.texts import Spans, TextBatch

REPEAT_WINDOW_WORDS = 3


def hash_spans_by_text(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return span hashes and each text's offsets into them.

    Hashes are salted with the text index, so they match only for equal spans of the same text.
    """
    offsets = spans.bounds()
    return (
        spans.hashes()
        + counts_to_parent_indices(np.diff(offsets)).view(np.uint64) * GOLDEN_RATIO_64,
        offsets,
    )


def count_distinct_spans(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct spans in each text, given the output of `hash_spans_by_text`."""
    return np.diff(np.searchsorted(factorize(hashes)[1], offsets))


def count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in it."""
    starts, _ = window_starts(offsets, REPEAT_WINDOW_WORDS)
    codes, _ = factorize(window_hashes(hashes, REPEAT_WINDOW_WORDS)[starts])
    covered = np.zeros(len(hashes), bool)
    covered[starts] = np.bincount(codes)[codes] > 1
    for _ in range(REPEAT_WINDOW_WORDS - 1):
        covered |= shift_values(covered, 1)
    return sums(covered, offsets)


def count_lines_and_duplicates(
    texts: TextBatch, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = texts.lines()
    first_word, end_word = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    hashes, offsets = hash_spans_by_text(lines[end_word > first_word])
    return np.diff(offsets), np.diff(offsets) - count_distinct_spans(hashes, offsets)
