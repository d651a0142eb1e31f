"""Hashed context tables, trained on a whole corpus, that predict bits from the preceding bytes.

Spark counts every distinct byte n-gram made of the longest context and its next byte. The number
of distinct contexts determines the width of each hash, so a more diverse corpus gets a larger
model. Most slots hold duplicate log odds, so each slot stores only an index into shared patterns.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ganttry.common.workspace import discard, stage
from ganttry.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)
from ganttry.llm.tasks import Columns, iter_chunks, map_partitions, sanitize_text
from ganttry.llm.texts import TextBatch

# Maps each predictor's context length in bytes to its initial hash width in bits.
PREDICTORS = MappingProxyType({2: 17, 3: 18, 5: 19})

MAX_MODEL_BYTES = 256 << 20

# This byte never occurs in UTF-8. It pads the initial contexts and is the end-of-text symbol.
END = b"\xff"

STEPS_PER_NAT = 10

# A slot has one cell per nibble value. A context uses one slot for the high nibble of the next
# byte, and the following 16 slots for the low nibble.
_SLOT = 16
_BLOCK_SLOTS = 1 << 16
_BLOCK_CELLS = _BLOCK_SLOTS * _SLOT
_SLOTS_PER_USED = 3
_PRIOR_COUNT = 0.1
_KNOWN_COUNT = 64
_BUFFERED_GRAMS = 1 << 21

_PATTERN = np.dtype([("odds", np.int8, (_SLOT, 4)), ("known", np.uint8)])


@dataclass(frozen=True)
class SlotLayout:
    """Layout of all predictors' slots within a single table."""

    orders: tuple[int, ...]
    hash_bits: tuple[int, ...]

    def bounds(self) -> np.ndarray:
        """Return each predictor's start offset, followed by the total slot count."""
        return counts_to_offsets(
            np.array([(1 << bits) + _SLOT for bits in self.hash_bits])
        )

    def block_count(self) -> int:
        return -(-int(self.bounds()[-1]) // _BLOCK_SLOTS)

    def pointer_bytes(self) -> int:
        return 4 * _BLOCK_SLOTS * self.block_count()

    def slots(self, histories: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each predictor's slot indices for the given eight-byte histories."""
        for order, bits, offset in zip(self.orders, self.hash_bits, self.bounds()):
            yield context_hashes(histories, order, bits) + offset

    def narrowed(self) -> SlotLayout:
        """Return a copy of this layout with its widest hashes reduced by one bit."""
        max_bits = max(self.hash_bits) - 1
        if not max_bits:
            raise ValueError("No model fits into so few bytes.")
        return SlotLayout(
            self.orders, tuple(min(bits, max_bits) for bits in self.hash_bits)
        )


@dataclass(frozen=True)
class ContextModel:
    """Context model whose `pointers` map each slot to a pattern with one cell per nibble value.

    Each cell of `evidence` packs four int8 log odds, one for each bit of its nibble.
    `known` flags the patterns whose context occurred often enough in the corpus to be reliable.
    """

    layout: SlotLayout
    pointers: np.ndarray
    evidence: np.ndarray
    known: np.ndarray

    def look_up(
        self, histories: np.ndarray, next_bytes: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Write each predictor's high- and low-nibble cells for `next_bytes` into `out`.

        Returns the number of known contexts at each position.
        """
        high = next_bytes >> 4
        low = next_bytes & 15
        known_counts = np.zeros(next_bytes.shape, np.uint8)
        for slots, cells in zip(self.layout.slots(histories), out):
            high_pattern = self.pointers.take(slots)
            low_pattern = self.pointers[1:].take(slots + high)
            known_counts += self.known.take(high_pattern)
            cells[..., 0] = self.evidence.take(high_pattern * _SLOT + high)
            cells[..., 1] = self.evidence.take(low_pattern * _SLOT + low)
        return known_counts

    def size(self) -> int:
        """Return the model's in-memory size in bytes."""
        return self.pointers.nbytes + self.evidence.nbytes + self.known.nbytes


def context_hashes(histories: np.ndarray, order: int, bits: int) -> np.ndarray:
    """Hash the last `order` bytes of each eight-byte history to `bits` bits."""
    hashed = histories >> (64 - 8 * order)
    hashed *= GOLDEN_RATIO_64
    hashed >>= 64 - bits
    return hashed.view(np.int64)


def train_context_model(
    docs: DataFrame,
    text_col: str = "text",
    predictors: Mapping[int, int] = PREDICTORS,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> ContextModel:
    """Train a context model by counting every byte of every row in each of its contexts.

    Each hash is widened until its load factor is at most one third. The model size is checked
    before collecting it to the driver; if it exceeds `max_model_bytes`, the hashes are narrowed, so
    more contexts collide and their counts are summed in one slot. No counts are dropped.

    Null texts are treated as empty, and duplicate rows are counted each time they occur. For empty
    input, the model gives every bit even odds.
    """
    if not predictors or not all(1 <= order <= 7 for order in predictors):
        raise ValueError("Contexts have 1 to 7 bytes.")
    ngrams = stage(count_ngrams(docs, text_col, max(predictors) + 1))
    layout = _choose_layout(ngrams, predictors)
    while (model := _build_model(ngrams, layout, max_model_bytes)) is None:
        layout = layout.narrowed()
    discard(ngrams)
    return model


def count_ngrams(docs: DataFrame, text_col: str, width: int) -> DataFrame:
    """Return the `count` of each `width`-byte `gram`, stored in a little-endian long's high bytes."""
    ngram_mask = np.uint64((1 << 64) - (1 << (64 - 8 * width)))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk in iter_chunks(batches):
            texts = TextBatch(chunk["text"], END * 8, END)
            ngrams = (
                texts.octets[
                    concat_ranges(texts.bounds[:-1] + 1, np.diff(texts.bounds) - 8)
                ]
                & ngram_mask
            )
            buffer.append(np.unique(ngrams, return_counts=True))
            if sum(len(ngrams) for ngrams, _ in buffer) > _BUFFERED_GRAMS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > _BUFFERED_GRAMS // 2:
                    yield dict(zip(("gram", "count"), buffer.pop()))
        if buffer:
            yield dict(zip(("gram", "count"), _merge_counts(buffer)))

    texts = docs.select(sanitize_text(text_col).alias("text"))
    partial_counts = map_partitions(texts, count_partition, "gram long, count long")
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) pairs into sorted distinct keys and their summed counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys := keys[order]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _choose_layout(ngrams: DataFrame, predictors: Mapping[int, int]) -> SlotLayout:
    """Size the hashes by estimated slot usage: one per context and one per (context, high nibble)."""

    def count_distinct_sql(order: int, next_byte_mask: int) -> str:
        mask = (1 << (8 * order)) - 1 | next_byte_mask << (8 * order)
        signed_mask = int(np.uint64(mask << (56 - 8 * order)).view(np.int64))
        return f"approx_count_distinct(gram & {signed_mask}L)"

    orders = sorted(predictors)
    used_slots = ngrams.selectExpr(
        *(f"{count_distinct_sql(n, 0)} + {count_distinct_sql(n, 0xF0)}" for n in orders)
    ).first()
    required_bits = ((slots * _SLOTS_PER_USED).bit_length() for slots in used_slots)
    return SlotLayout(
        tuple(orders), tuple(map(max, required_bits, map(predictors.get, orders)))
    )


def _build_model(
    ngrams: DataFrame, layout: SlotLayout, max_bytes: int
) -> ContextModel | None:
    """Build a model with the given layout, or return None if it could exceed `max_bytes`."""
    remaining_bytes = max_bytes - layout.pointer_bytes() - _PATTERN.itemsize
    if remaining_bytes < 0:
        return None
    partial_counts = map_partitions(
        ngrams,
        lambda batches: _cells(batches, layout),
        "block int, cells binary, counts binary",
    )
    partitioned = partial_counts.repartition("block").sortWithinPartitions("block")
    blocks = stage(
        map_partitions(
            partitioned,
            _aggregate_block_counts,
            "block int, pointers binary, patterns binary",
        )
    )
    within_limit = (
        blocks.agg(F.sum(length("patterns"))).first()[0] or 0
    ) <= remaining_bytes
    model = _assemble_model(blocks.toArrow(), layout) if within_limit else None
    discard(blocks)
    return model


def _cells(batches: Iterator[pa.RecordBatch], layout: SlotLayout) -> Iterator[Columns]:
    """Map n-grams to table cells and yield the cell counts, grouped by block."""
    for batch in batches:
        ngrams, counts = (
            batch["gram"].to_numpy().view(np.uint64),
            batch["count"].to_numpy(),
        )
        next_bytes = (ngrams >> 56).view(np.int64)
        offsets = next_bytes >> 4, _SLOT + next_bytes
        cells, counts = _merge_counts(
            [
                (slots * _SLOT + offset, counts)
                for slots in layout.slots(ngrams << 8)
                for offset in offsets
            ]
        )
        blocks, cell_indices = np.divmod(cells, _BLOCK_CELLS)
        starts = np.flatnonzero(run_start_mask(blocks))
        yield {
            "block": blocks[starts],
            "cells": [
                part.tobytes()
                for part in np.split(cell_indices.astype(np.int32), starts[1:])
            ],
            "counts": [part.tobytes() for part in np.split(counts, starts[1:])],
        }


def _aggregate_block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Aggregate each block's partial counts into distinct patterns. Rows must be sorted by block."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for block, parts in groupby(rows, lambda row: row[0].as_py()):
        totals = np.zeros(_BLOCK_CELLS, np.int64)
        for _, cells, counts in parts:
            cell_indices = np.frombuffer(cells.as_buffer(), np.int32)
            totals[cell_indices] += np.frombuffer(counts.as_buffer(), np.int64)
        pointers, patterns = _deduplicate_patterns(
            _counts_to_patterns(totals.reshape(-1, _SLOT))
        )
        yield {
            "block": [block],
            "pointers": [pointers.astype(np.uint16).tobytes()],
            "patterns": [patterns.tobytes()],
        }


def _counts_to_patterns(counts: np.ndarray) -> np.ndarray:
    slot_totals = counts.sum(1)
    patterns = np.zeros(len(counts), _PATTERN)
    patterns["known"] = slot_totals >= _KNOWN_COUNT
    used_slots = np.flatnonzero(slot_totals)
    used_counts = counts[used_slots]
    for bit in range(4):
        # Group the nibbles by their prefix before this bit, then split on the bit's value.
        log_counts = np.log(
            used_counts.reshape(len(used_counts), 1 << bit, 2, 8 >> bit).sum(3)
            + _PRIOR_COUNT
        )
        log_odds = np.rint((log_counts - log_counts[..., ::-1]) * STEPS_PER_NAT).clip(
            -127, 127
        )
        patterns["odds"][used_slots, :, bit] = log_odds.reshape(
            len(used_counts), 2 << bit
        ).repeat(8 >> bit, 1)
    return patterns


def _deduplicate_patterns(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the patterns and return (indices, distinct patterns)."""
    arrow_type = pa.binary(_PATTERN.itemsize)
    encoded = pa.Array.from_buffers(
        arrow_type, len(patterns), [None, pa.py_buffer(patterns)]
    )
    encoded = encoded.dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1], _PATTERN, len(encoded.dictionary)
    )
    return encoded.indices.to_numpy(), distinct


def _assemble_model(blocks: pa.Table, layout: SlotLayout) -> ContextModel:
    """Merge the blocks into a model with one shared pattern table. Unused slots get pattern 0."""
    rows = sorted(
        zip(blocks["block"].to_pylist(), blocks["pointers"], blocks["patterns"])
    )
    block_patterns = [
        np.frombuffer(patterns.as_buffer(), _PATTERN) for *_, patterns in rows
    ]
    pattern_ids, patterns = _deduplicate_patterns(
        np.concatenate([np.zeros(1, _PATTERN), *block_patterns])
    )
    pointers = np.zeros((layout.block_count(), _BLOCK_SLOTS), np.int32)
    for (block, local_pointers, _), offset in zip(
        rows, np.cumsum([1, *map(len, block_patterns)])
    ):
        pointers[block] = pattern_ids[offset:][
            np.frombuffer(local_pointers.as_buffer(), np.uint16)
        ]
    evidence = patterns["odds"].ravel().view(np.int32)
    return ContextModel(layout, pointers.ravel(), evidence, patterns["known"].copy())
