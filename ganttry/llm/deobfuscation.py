"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Each character in a candidate span can be kept, replaced with a letter or deleted, at some edit
cost. The Viterbi algorithm finds the most likely decoding under a character language model and
those costs. The model's context resets at word boundaries, so spans are independent and all spans
in a batch are decoded in one vectorized pass, without truncation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ganttry.common.sharing import WorkerCachedValue
from ganttry.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    shift_values,
)
from ganttry.llm.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    sanitize_text,
    with_text_metrics,
)
from ganttry.llm.texts import MARK, TextBatch, classify_char

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Characters inserted between letters; the last four are invisible.
SEPARATORS = "._-*~/\u00ad\u200b\u200c\u200d"

# Edit costs, in nats.
LEET_COST = 2.0
SPACING_COST = 0.5
SPLIT_WORD_COST = 3.0
REPEATED_CHAR_COST = 0.7
DOUBLING_COST = 5.0

# The model's alphabet: the word boundary, a to z, any digit, and buckets for all other letters.
BOUNDARY, DIGIT_SYMBOL, SYMBOLS = 0, 27, 40
NGRAM_ORDER = 4

_NUM_CONTEXTS = SYMBOLS ** (NGRAM_ORDER - 1)
_NO_SYMBOL = -1
_SMOOTHING = 5.0
_ASCII_SYMBOLS = np.zeros(129, np.int32)
_ASCII_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_ASCII_SYMBOLS[ord("0") : ord("9") + 1] = DIGIT_SYMBOL


class CharacterBatch(NamedTuple):
    """Lowercased texts as code points and model symbols, each text followed by a newline."""

    codes: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> CharacterBatch:
        lowercased = pc.utf8_lower(strings)
        codes = np.frombuffer(
            str(TextBatch(lowercased).data, "utf-8").encode("utf-32-le"), "<i4"
        )
        symbols = _ASCII_SYMBOLS.take(codes, mode="clip")
        non_ascii = np.flatnonzero(codes > 127)
        unique_codes, inverse = np.unique(codes[non_ascii], return_inverse=True)
        is_letter = np.array(
            [classify_char(chr(code)) >= MARK for code in unique_codes], bool
        )
        buckets = DIGIT_SYMBOL + 1 + unique_codes % (SYMBOLS - DIGIT_SYMBOL - 1)
        symbols[non_ascii] = (buckets * is_letter)[inverse]
        return cls(
            codes, symbols, counts_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
        )

    def grams(self) -> np.ndarray:
        """Encode the n-gram ending at each symbol as an integer, resetting at word boundaries."""
        ngrams = self.symbols
        multipliers = shift_values(self.symbols != BOUNDARY, 1) * np.int32(SYMBOLS)
        for _ in range(NGRAM_ORDER - 1):
            ngrams = shift_values(ngrams, 1) * multipliers + self.symbols
        return ngrams


class Lattice(NamedTuple):
    """Candidate decodings as arcs. `bounds[i:i + 2]` is the arc range for position `places[i]`.

    The positions are grouped into consecutive spans with the given `lengths`.
    """

    places: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model, where `costs[ngram]` is -log P(last symbol | preceding symbols)."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from n-gram counts, smoothing each order with the next lower order."""
        probabilities = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        for order in range(1, NGRAM_ORDER + 1):
            order_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(
                0, dtype=np.float32
            )
            probabilities = (order_counts + _SMOOTHING * probabilities) / (
                order_counts.sum(-1, keepdims=True) + _SMOOTHING
            )
        costs = -np.log(np.maximum(probabilities.ravel(), 1e-12))
        # Consecutive boundaries count as one.
        costs[BOUNDARY] = 0
        return cls(costs)

    def restore(self, strings: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, in lowercase."""
        characters = CharacterBatch.of(strings)
        lattice = self.lattice(characters)
        codes = characters.codes.copy()
        codes[lattice.places] = lattice.codes[self.best_arcs(lattice)]
        bounds = characters.bounds - np.searchsorted(
            np.flatnonzero(codes == _NO_SYMBOL), characters.bounds
        )
        restored = str(codes[codes != _NO_SYMBOL], "utf-32-le")
        return pa.array(
            [restored[start : end - 1] for start, end in zip(bounds, bounds[1:])],
            pa.string(),
        )

    def lattice(self, characters: CharacterBatch) -> Lattice:
        """Build the lattice of candidate decodings for all spans with an ambiguous character."""
        codes, symbols, _ = characters
        edit_positions, edit_codes, edit_costs = self._alternatives(characters)
        in_span = symbols != BOUNDARY
        in_span[edit_positions] = True
        edges = np.flatnonzero(in_span != shift_values(in_span, 1))
        end_indices = np.unique(np.searchsorted(edges, edit_positions, "right"))
        # Include each span's trailing boundary so that the end-of-word cost is scored too.
        starts = edges[end_indices - 1]
        lengths = edges[end_indices] - edges[end_indices - 1] + 1
        span_positions = concat_ranges(starts, lengths)

        arc_positions = np.concatenate([span_positions, edit_positions])
        order = np.argsort(arc_positions, kind="stable")
        bounds = np.append(
            np.flatnonzero(run_start_mask(arc_positions[order])), len(order)
        )
        edit_symbols = np.where(
            edit_codes == _NO_SYMBOL, _NO_SYMBOL, _ASCII_SYMBOLS[edit_codes]
        )
        arcs = (
            (codes[span_positions], edit_codes),
            (symbols[span_positions], edit_symbols),
            (np.zeros(len(span_positions)), edit_costs),
        )
        return Lattice(
            span_positions,
            lengths,
            bounds,
            *(np.concatenate(parts)[order] for parts in arcs),
        )

    def best_arcs(self, lattice: Lattice) -> np.ndarray:
        """Return each position's arc on the lowest-cost path. Ties go to the earlier arc."""
        span_offsets = counts_to_offsets(lattice.lengths)
        arc_counts = np.diff(lattice.bounds)
        span = np.arange(len(lattice.lengths))
        context = np.zeros_like(span)
        cost = np.zeros(len(span))
        active = span
        backpointers = []
        while len(active):
            node = span_offsets[span[active]] + len(backpointers)
            arc = concat_ranges(lattice.bounds[node], arc_counts[node])
            parent = np.repeat(active, arc_counts[node])
            span = span[parent]
            prev_context = context[parent]
            symbol = lattice.symbols[arc]
            ngram = prev_context * SYMBOLS + symbol
            is_emitted = symbol != _NO_SYMBOL
            cost = cost[parent] + lattice.costs[arc] + self.costs[ngram] * is_emitted
            is_final = lattice.lengths[span] == len(backpointers) + 1
            context = np.where(is_emitted, ngram % _NUM_CONTEXTS, prev_context) * (
                (symbol != BOUNDARY) & ~is_final
            )
            state = span * _NUM_CONTEXTS + context
            order = np.lexsort((cost, state))
            best = order[run_start_mask(state[order])]
            span = span[best]
            context = context[best]
            cost = cost[best]
            is_final = is_final[best]
            backpointers.append(
                np.array([arc[best], parent[best], is_final], np.int32).tobytes()
            )
            active = np.flatnonzero(~is_final)
        on_best_path = np.zeros(len(lattice.codes), bool)
        current = active
        for step in reversed(backpointers):
            arc, parent, is_final = np.frombuffer(step, np.int32).reshape(3, -1)
            current = np.concatenate([current, np.flatnonzero(is_final)])
            on_best_path[arc[current]] = True
            current = parent[current]
        return np.flatnonzero(on_best_path)

    def _alternatives(
        self, characters: CharacterBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, code point and cost of every candidate substitution or deletion."""
        codes, symbols, _ = characters
        is_letter = (symbols != BOUNDARY) & (symbols != DIGIT_SYMBOL)
        is_leet = _isin_characters(codes, "".join(LEETSPEAK))
        is_separator = _isin_characters(codes, SEPARATORS)
        is_repeat = codes == shift_values(codes, 1)
        is_elongated = is_repeat & (
            shift_values(is_repeat, 1) | shift_values(is_repeat, -1)
        )
        # Treat runs of symbols and trailing exclamation marks as punctuation, not leetspeak.
        is_leet &= ~(
            (is_elongated | shift_values(is_elongated, -1)) & (symbols == BOUNDARY)
        )
        is_leet &= (
            (codes != ord("!"))
            | shift_values(symbols != BOUNDARY, -1)
            | ~shift_values(is_letter | is_leet, 1)
        )

        is_word_char = is_letter | (is_leet & ~is_separator)
        is_isolated = (
            is_word_char
            & ~shift_values(is_word_char, 1)
            & ~shift_values(is_word_char, -1)
        )
        is_gap = (
            (is_separator | (codes == ord(" ")))
            & shift_values(is_isolated, 1)
            & shift_values(is_isolated, -1)
        )
        is_spacing = is_gap & (shift_values(is_gap, 2) | shift_values(is_gap, -2))
        is_split = (
            is_separator
            & ~is_spacing
            & shift_values(is_word_char, 1)
            & shift_values(is_word_char, -1)
        )
        in_word = _filter_runs_containing(
            is_letter, is_letter | is_leet | is_spacing | is_split
        )

        doubled_positions = np.flatnonzero(is_letter & is_repeat & ~is_elongated)
        ngrams = characters.grams()
        doubled_positions = doubled_positions[
            self.costs[ngrams[doubled_positions]]
            + self.costs[ngrams[doubled_positions + 1]]
            > 1.5 * DOUBLING_COST
        ]
        edits = [
            (np.flatnonzero(is_spacing & in_word), _NO_SYMBOL, SPACING_COST),
            (np.flatnonzero(is_split & in_word), _NO_SYMBOL, SPLIT_WORD_COST),
            (
                np.flatnonzero(is_elongated & is_word_char & in_word),
                _NO_SYMBOL,
                REPEATED_CHAR_COST,
            ),
            (doubled_positions, _NO_SYMBOL, DOUBLING_COST),
        ]
        leet_positions = np.flatnonzero(is_leet & in_word)
        for leet_char, letters in LEETSPEAK.items():
            positions = leet_positions[codes[leet_positions] == ord(leet_char)]
            edits += [(positions, ord(letter), LEET_COST) for letter in letters]
        positions, edit_codes, costs = zip(*edits)
        counts = [len(group) for group in positions]
        return (
            np.concatenate(positions),
            np.repeat(edit_codes, counts),
            np.repeat(costs, counts),
        )


def train_character_model(docs: DataFrame, text_col: str = "text") -> CharacterModel:
    """Train a character n-gram model on all texts. Empty input gives a uniform distribution."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(counts, CharacterBatch.of(chunk["text"]).grams(), 1)
        counts[BOUNDARY] = 0
        observed_ngrams = np.flatnonzero(counts)
        yield {"gram": observed_ngrams, "count": counts[observed_ngrams]}

    partial_counts = map_partitions(
        docs.select(sanitize_text(text_col).alias("text")),
        count_partition,
        "gram int, count long",
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.float32)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel.from_counts(counts)


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, text_col: str = "text", prefix: str = ""
) -> DataFrame:
    """Add the lowercased, deobfuscated text as column `{prefix}restored`. Null texts become ''."""
    cached_model = WorkerCachedValue(docs.sparkSession, model)

    def restore_batch(strings: pa.Array) -> Columns:
        return {"restored": cached_model.get().restore(strings)}

    return with_text_metrics(
        docs, text_col, restore_batch, "restored string", prefix=prefix
    )


def _isin_characters(codes: np.ndarray, characters: str) -> np.ndarray:
    lookup = np.zeros(ord(max(characters)) + 2, bool)
    lookup[[ord(character) for character in characters]] = True
    return lookup.take(codes, mode="clip")


def _filter_runs_containing(required: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return a copy of `mask` with every run that contains no `required` position cleared."""
    optional = mask & ~required
    starts, ends = (
        np.flatnonzero(optional != shift_values(optional, 1)).reshape(-1, 2).T
    )
    is_isolated = ~required[starts - 1] & ~required[ends]
    filtered = mask.copy()
    filtered[concat_ranges(starts[is_isolated], (ends - starts)[is_isolated])] = False
    return filtered
