"""Detect and collapse periodic runs in text: words or passages that repeat consecutively.

These come from degenerate text generation and faulty scrapers, and models trained on them learn to
repeat themselves. Each text is processed independently, so no shuffle is needed. See
`square_catching` for the detection algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ganttry.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    counts_to_parent_indices,
    sums,
    to_list_array,
)
from ganttry.llm.square_catching import PeriodicRunDetector
from ganttry.llm.tasks import Columns, with_text_metrics
from ganttry.llm.texts import TextBatch

_WORD_BATCH_SIZE = 1 << 16
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length of a run, in words (`min_words`) and periods (`min_repeats`, at least 2)."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run repeats at least twice.")

    def examine(self, strings: pa.Array) -> Columns:
        """Return the `runs` and the `collapsed` form of each text."""
        words = TextBatch(strings).words()
        offsets = words.bounds()
        text_indices = counts_to_parent_indices(np.diff(offsets))
        # All texts are scanned as one sequence, so salt the hashes to prevent cross-text matches.
        hashes = mix64(words.hashes() + text_indices.view(np.uint64) * GOLDEN_RATIO_64)
        detector = PeriodicRunDetector(
            int(np.diff(offsets).max(initial=0)) // self.min_repeats
        )
        for batch_start in range(0, len(hashes), _WORD_BATCH_SIZE):
            detector.append(hashes[batch_start : batch_start + _WORD_BATCH_SIZE])
        runs = detector.runs()
        min_lengths = np.maximum(self.min_words, self.min_repeats * runs["period"])
        runs = runs[runs["end"] - runs["start"] >= min_lengths]

        start = runs["start"]
        end = runs["end"]
        period = runs["period"]
        start_counts, end_counts = (
            np.bincount(pos, minlength=len(words) + 1) for pos in (start + period, end)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        retained_words = to_list_array(
            words[keep_mask].strings(), counts_to_offsets(sums(keep_mask, offsets))
        )
        fields = {
            "start": start - offsets[text_indices[start]],
            "length": end - start,
            "period": period,
        }
        run_structs = pa.record_batch(fields).to_struct_array()
        return {
            "runs": to_list_array(run_structs, np.searchsorted(start, offsets)),
            "collapsed": pc.binary_join(
                retained_words, pa.scalar(" ", pa.large_string())
            ),
        }


def collapse_runs(
    docs: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    text_col: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add columns with each text's `runs`, of any period, and the text with those runs `collapsed`.

    Words are split on ASCII whitespace and indexed from 0. A run is (start, length, period), using
    its smallest period; runs may overlap and are sorted by start, then period. `collapsed` drops
    every word after the first period of a run and joins the remaining words with single spaces.

    A null or empty text has no runs and collapses to an empty string. Texts are not truncated and
    rows are processed independently, so duplicate rows are preserved. Empty input gives empty
    output. The two columns overwrite existing columns of the same name; set `prefix` to avoid this.
    """
    return with_text_metrics(
        docs, text_col, thresholds.examine, _RESULT_SCHEMA, prefix=prefix
    )
