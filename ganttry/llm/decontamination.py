"""Detect benchmark items in a corpus, even when their numbers, names and units were changed.

Texts are converted to templates in which those tokens become typed placeholders, or slots. Sliding
windows of template tokens are hashed and used as join keys. A match counts only if the slots map
consistently: if "Tom" became "Ana" once, it must be "Ana" throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ganttry.common.scaling import skew_join
from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.workspace import stage
from ganttry.functions.core import column, evaluate_once
from ganttry.llm.arrays import (
    counts_to_offsets,
    mix64,
    factorize,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
    shift_values,
    span_hashes,
    to_list_array,
    window_hashes,
)
from ganttry.llm.decisions import (
    KEY_FIELD,
    document_key,
    filter_by_keys,
    stage_lookup,
    join_decisions,
)
from ganttry.llm.tasks import Columns, iter_chunks, map_partitions, sanitize_text
from ganttry.llm.texts import DIGIT, IDEOGRAPH, MARK, UPPER, TextBatch

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
# Units of length, mass, volume, time, money and others. Plurals ending in -s also match.
MEASUREMENT_UNITS = tuple(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yd yard mi mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms s sec second min minute h hr hour day week month year
    cent dollar euro yen rupee usd eur gbp
    percent degree mph kph watt volt joule calorie acre hectare kb mb gb""".split()
)
# Words that often start an English sentence, where they are capitalised but are not names.
SENTENCE_STARTERS = tuple(
    """the an this that these those there it he she they we you his her their each every all some
    if when while after before then so but and or in on at of for from to with by as
    what which who why where how is are was were do does did can
    find compute calculate solve suppose let given""".split()
)

# The benchmark's windows are recorded in a fixed-size bitmap of 2 ** BITMAP_FILTER_BITS bits.
BITMAP_FILTER_BITS = 26

_PLACEHOLDER_HASHES = mix64(np.arange(4, dtype=np.uint64))
_WINDOW_SCHEMA = f"""
    {KEY_FIELD}, first int, last int, place int, width int, window long, lasts boolean,
    slots array<struct<place: int, type: int, value: long>>"""


class TokenView(NamedTuple):
    """Texts as token groups, where group `i` spans tokens `edges[i]` up to `edges[i + 1]`.

    `symbols` are the hashes compared when matching, `values` are case-insensitive hashes of the
    groups' original tokens, and `bounds` are the offsets of each text in the group arrays.
    """

    symbols: np.ndarray
    values: np.ndarray
    types: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class TemplateMatcher:
    """Converts texts to templates and defines the thresholds for matching a benchmark item.

    Tokens are numbers, runs of letters and single ideographs; case and punctuation are ignored.
    A multi-word name or number, such as "Mary Ann" or "twenty-five", is one slot.
    An item shorter than `window` tokens is a single window, which must match verbatim if it is
    shorter than `min_tokens`. A window with fewer than `min_literals` literal tokens must also
    match verbatim, unless it is part of a matching span that has at least that many.

    Changed slots count only if names map one-to-one and at least `min_consistency` of the slots
    agree, both within each span and across all spans of the document. If spans conflict, as with
    two different copies of an item, the longest counts if it reaches `min_coverage` on its own.

    A document contains an item when at least `min_matched` of the item's tokens match, or a
    `min_coverage` fraction of them. Boilerplate shared by more than `max_sharing` items, such as an
    instruction, does not identify any one item. It is excluded from the join and from the token
    counts, unless the item has no more distinctive text.
    """

    window: int = 8
    min_tokens: int = 5
    min_literals: int = 4
    min_consistency: float = 0.85
    min_matched: int = 13
    min_coverage: float = 0.8
    max_sharing: int = 8
    number_words: Sequence[str] = NUMBER_WORDS
    units: Sequence[str] = MEASUREMENT_UNITS
    openers: Sequence[str] = SENTENCE_STARTERS

    def views(self, strings: pa.Array) -> tuple[TokenView, TokenView]:
        """Tokenize the texts and return their verbatim and template views."""
        texts = TextBatch(strings)
        char_classes = texts.kinds()
        is_digit = char_classes == DIGIT
        is_digit |= (
            texts.among(b".,") & shift_values(is_digit, 1) & shift_values(is_digit, -1)
        )
        is_letter = char_classes >= MARK
        is_ideograph = char_classes == IDEOGRAPH
        split_mask = (
            run_start_mask(is_digit)
            | run_start_mask(is_letter)
            | run_start_mask(is_ideograph)
        )
        spans = texts.cut_before(split_mask | (is_ideograph & texts.character_starts()))
        spans = spans[np.flatnonzero((is_digit | is_letter)[spans.starts])]

        codes, first_indices = factorize(spans.hashes())
        vocab = spans[first_indices]
        words = vocab.strings()
        casefolded = pc.replace_substring(
            pc.utf8_lower(pc.utf8_upper(words)), "ß", "ss"
        )
        is_title = np.asarray(pc.utf8_is_title(words)) & ~np.asarray(
            pc.utf8_is_upper(words)
        )
        types = np.zeros(len(vocab), np.uint8)
        types[is_title & (char_classes[vocab.starts] == UPPER)] = NAME
        types[is_digit[vocab.starts] | _listed(casefolded, self.number_words)] = NUMBER
        is_unit = _listed(
            casefolded, [unit + suffix for unit in self.units for suffix in ("", "s")]
        )

        # A newline precedes each text, so neither lookbehind can match into the previous text.
        gaps = spans.starts - shift_values(spans.starts + spans.lengths, 1)
        prev_byte = texts.data[spans.starts - 1]
        bounds = spans.bounds()
        is_adjacent = (gaps == 1) & ((prev_byte == ord(" ")) | (prev_byte == ord("-")))
        after_comma = (prev_byte == ord(" ")) & (
            texts.data[spans.starts - 2] == ord(",")
        )
        is_adjacent[:1] = False

        types = types[codes]
        is_starter = _listed(casefolded, self.openers)[codes]
        types[is_starter & ~is_adjacent & ~after_comma] = LITERAL
        after_number = shift_values(types == NUMBER, 1)
        after_number[bounds[bounds < len(spans)]] = False
        types[is_unit[codes] & after_number] = UNIT
        continues_slot = (
            is_adjacent & (types != LITERAL) & (types == shift_values(types, 1))
        )
        continues_slot &= ~shift_values(is_starter, 1) & ~is_digit[spans.starts]

        values = TextBatch(casefolded).lines().hashes()[codes]
        edges = np.flatnonzero(np.append(~continues_slot, True))
        group_hashes = span_hashes(values, edges[:-1], edges[1:])
        slot_types = types[edges[:-1]]
        symbols = np.where(
            slot_types == LITERAL, group_hashes, _PLACEHOLDER_HASHES[slot_types]
        )
        return (
            TokenView(values, values, types, np.arange(len(values) + 1), bounds),
            TokenView(
                symbols, group_hashes, slot_types, edges, np.searchsorted(edges, bounds)
            ),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matcher: TemplateMatcher = TemplateMatcher(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return one row for each document and benchmark item that it contains.

    The columns are the document's `key` (see `document_key`), `item_id`, `matched_tokens`,
    `coverage` (the matched fraction of the item) and `changed_slots`. Texts are never truncated.
    Duplicate rows in either input count once, null ids are matched like any other id, and texts
    that are null or have no tokens match nothing. No other columns are read. If either input is
    empty, the result is empty.
    """
    item_key = struct(
        column(item_col).cast("long").alias("id"),
        xxhash64(column(item_text_col)).alias("digest"),
    )
    items = benchmark.select(
        item_key.alias("key"), sanitize_text(item_text_col).alias("text")
    )
    benchmark_windows = stage(_build_benchmark_windows(items, matcher))
    widths = [
        row.width for row in benchmark_windows.select("width").distinct().collect()
    ]
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        sanitize_text(text_col).alias("text"),
    )
    # Deduplicate before the join: a window repeated in a document with the same values adds nothing.
    doc_windows = stage(
        _extract_windows(
            texts,
            matcher,
            widths,
            WorkerCachedValue(
                docs.sparkSession, _build_bitmap_filter(benchmark_windows)
            ),
        )
        .groupBy("key", "window", "width", col("slots.value").alias("values"))
        .agg(F.min("place").alias("place"))
    )
    return _verify_matches(
        skew_join(doc_windows, benchmark_windows, ["window", "width"]), matcher
    )


def flag_contaminated(
    docs: DataFrame,
    matches: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Annotate every row with its results from `find_contamination`.

    `contaminated` is true if the row contains any item, and `n_items` is the number of items.
    `item_id` and `coverage` describe the item with the highest coverage (ties go to the smallest
    id), and `reparameterised` is true if any of that item's slots changed. Clean rows get false, 0,
    null, 0 and false. Existing columns with these names are overwritten; set `prefix` to avoid that.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("lack"), "item_id", "changed_slots")
    )
    summaries = matches.groupBy("key").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    joined, summary_col = join_decisions(
        docs, document_key(id_col, text_col), stage_lookup(summaries)
    )
    summary = col(summary_col)
    output_columns = {
        "contaminated": summary.isNotNull(),
        "n_items": coalesce(summary["n_items"], lit(0)),
        "item_id": summary["best"]["item_id"],
        "coverage": coalesce(-summary["best"]["lack"], lit(0.0)),
        "reparameterised": coalesce(summary["best"]["changed_slots"] > 0, lit(False)),
    }
    return joined.withColumns(
        {prefix + name: value for name, value in output_columns.items()}
    ).drop(summary_col)


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the rows matched by `find_contamination` and return the rest unchanged."""
    keys = stage_lookup(matches.select("key").distinct())
    return filter_by_keys(docs, document_key(id_col, text_col), keys, keep=False)


def _listed(words: pa.Array, word_list: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(words, pa.array(word_list, words.type)))


def _build_benchmark_windows(items: DataFrame, matcher: TemplateMatcher) -> DataFrame:
    """Return each item's distinctive windows and the number of its `tokens` that they cover."""
    column_mapping = {"key": "item", "place": "item_place", "slots": "item_slots"}
    windows = _extract_windows(items.distinct(), matcher, range(1, matcher.window + 1))
    windows = stage(windows.withColumnsRenamed(column_mapping))
    item_counts = windows.groupBy("window").agg(
        F.count_distinct("item.digest").alias("sharing")
    )
    fields = "sharing, first, last, item_place, width, window, item_slots"
    by_item = (
        skew_join(windows, item_counts, ["window"])
        .groupBy("item")
        .agg(
            expr("coalesce(min(sharing) FILTER (WHERE lasts), min(sharing)) AS rarest"),
            expr(f"collect_list(struct({fields})) AS windows"),
        )
    )
    distinctive_sql = f"filter(windows, each -> each.sharing <= greatest(rarest, {matcher.max_sharing:d}))"
    covered_sql = "array_distinct(flatten(transform(windows, each -> sequence(each.first, each.last))))"
    return (
        by_item.selectExpr("item", f"{distinctive_sql} AS windows")
        .withColumn("tokens", evaluate_once(size(expr(covered_sql))))
        .selectExpr("item", "tokens", "inline(windows)")
    )


def _extract_windows(
    texts: DataFrame,
    matcher: TemplateMatcher,
    widths: Sequence[int],
    bitmap_filter: WorkerCachedValue | None = None,
) -> DataFrame:
    """Extract the document windows that pass `bitmap_filter`, or item windows if it is None.

    A window with slots is emitted twice: as a template, and verbatim with no slots. The verbatim
    form still matches when a change of case makes other words look like names. It is the only form
    with `lasts` set to false, as it stops matching when slot values change. A template with too few
    literals is emitted once per expansion from `_expand_windows`. Each window covers the tokens
    from `first` to `last`, inclusive.
    """

    def get_candidate_indices(hashes: np.ndarray) -> np.ndarray:
        if bitmap_filter is None:
            return np.arange(len(hashes))
        bits = (hashes >> (64 - BITMAP_FILTER_BITS)).view(np.int64)
        return np.flatnonzero(
            bitmap_filter.get()[bits >> 3] >> (bits.astype(np.uint8) & 7) & 1
        )

    def extract_from_view(
        keys: pa.Array, view: TokenView, is_template: bool
    ) -> Iterator[Columns]:
        symbols, values, types, edges, bounds = view
        text_lengths = np.diff(bounds)
        literal_offsets = counts_to_offsets(types == LITERAL)
        text_indices = counts_to_parent_indices(text_lengths)
        slot_positions = np.flatnonzero(types * is_template)
        for width in widths:
            if is_template and width < min(matcher.min_tokens, matcher.window):
                continue
            hashes = window_hashes(symbols, width)
            starts = get_candidate_indices(hashes)
            starts = starts[starts + width <= bounds[text_indices[starts] + 1]]
            hashes = hashes[starts]
            if is_template:
                literal_counts = (
                    literal_offsets[starts + width] - literal_offsets[starts]
                )
                is_eligible = (literal_counts < width) & (
                    literal_counts >= matcher.min_literals
                )
                expanded_starts, expanded_hashes = _expand_windows(
                    symbols, literal_offsets, bounds, width, matcher.min_literals
                )
                candidates = get_candidate_indices(expanded_hashes)
                starts = np.concatenate(
                    [starts[is_eligible], expanded_starts[candidates]]
                )
                hashes = np.concatenate(
                    [hashes[is_eligible], expanded_hashes[candidates]]
                )
            if bitmap_filter is None:
                matches_width = (
                    np.minimum(text_lengths, matcher.window)[text_indices[starts]]
                    == width
                )
                starts = starts[matches_width]
                hashes = hashes[matches_width]
            (slot_starts, slot_ends), rows = (
                np.searchsorted(slot_positions, [starts, starts + width]),
                text_indices[starts],
            )
            window_slots = slot_positions[
                concat_ranges(slot_starts, slot_ends - slot_starts)
            ]
            slot_structs = pa.StructArray.from_arrays(
                [
                    window_slots - bounds[text_indices[window_slots]],
                    types[window_slots],
                    values[window_slots].view(np.int64),
                ],
                ["place", "type", "value"],
            )
            yield {
                "key": keys.take(rows),
                "first": edges[starts] - edges[bounds[rows]],
                "last": edges[starts + width] - edges[bounds[rows]] - 1,
                "place": starts - bounds[rows],
                "width": np.full(len(starts), width),
                "window": hashes,
                "lasts": is_template
                | (literal_offsets[starts + width] - literal_offsets[starts] == width),
                "slots": to_list_array(
                    slot_structs, counts_to_offsets(slot_ends - slot_starts)
                ),
            }

    def extract_from_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            for view, is_template in zip(matcher.views(chunk["text"]), (False, True)):
                yield from extract_from_view(chunk["key"], view, is_template)

    return map_partitions(texts, extract_from_partition, _WINDOW_SCHEMA)


def _expand_windows(
    template: np.ndarray,
    literal_offsets: np.ndarray,
    bounds: np.ndarray,
    width: int,
    min_literals: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and hashes of windows with slots and fewer than `min_literals` literals.

    Each window is hashed with enough context to reach `min_literals`, once for every way of
    splitting the missing literals between its left and right sides. This makes it as selective as
    any other window, so sequences of numbers do not all share a join key. `literal_offsets` is the
    number of literals before each position.
    """
    dense_starts = np.flatnonzero(
        literal_offsets[width:] - literal_offsets[:-width] < min(min_literals, width)
    )
    text_indices = np.searchsorted(bounds, dense_starts, "right") - 1
    in_bounds = dense_starts + width <= bounds[text_indices + 1]
    min_first_literal = np.maximum(
        literal_offsets[dense_starts + width] - min_literals,
        literal_offsets[bounds[text_indices]],
    )
    max_first_literal = np.minimum(
        literal_offsets[dense_starts],
        literal_offsets[bounds[text_indices + 1]] - min_literals,
    )
    expansion_counts = (
        np.maximum(max_first_literal - min_first_literal + 1, 0) * in_bounds
    )
    starts = dense_starts.repeat(expansion_counts)
    first_literals = concat_ranges(min_first_literal, expansion_counts)
    literal_positions = np.flatnonzero(np.diff(literal_offsets))
    span_starts = np.minimum(starts, literal_positions[first_literals])
    span_ends = np.maximum(
        starts + width, literal_positions[first_literals + min_literals - 1] + 1
    )
    return starts, mix64(
        span_hashes(template, span_starts, span_ends)
        + (starts - span_starts).view(np.uint64)
    )


def _build_bitmap_filter(benchmark_windows: DataFrame) -> np.ndarray:
    """Build a bitmap of benchmark window hashes to drop nearly all non-matches before the shuffle."""
    bitmap_words = (
        benchmark_windows.select(
            shiftrightunsigned("window", 64 - BITMAP_FILTER_BITS).alias("bit")
        )
        .groupBy(expr("shiftright(bit, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (BITMAP_FILTER_BITS - 6), "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _verify_matches(matches: DataFrame, matcher: TemplateMatcher) -> DataFrame:
    """Check slot consistency within and across aligned spans, then apply the match thresholds."""

    def collect_union(values: Column) -> Column:
        return array_distinct(flatten(collect_set(values)))

    def count_distinct(slots_sql: str, *fields: str) -> Column:
        hashes = transform(
            expr(slots_sql), lambda slot: xxhash64(*map(slot.getField, fields))
        )
        return size(array_distinct(hashes))

    # Names must map one-to-one. Numbers and units need not, as they may be equal by coincidence.
    names_sql = f"filter(slots, slot -> slot.type = {NAME})"
    name_pair_count = count_distinct(names_sql, "old", "new")
    conflict_count = count_distinct("slots", "old", "new") - count_distinct(
        "slots", "old"
    )
    is_consistent = (
        (name_pair_count == count_distinct(names_sql, "old"))
        & (name_pair_count == count_distinct(names_sql, "new"))
        & (
            conflict_count
            <= (1 - matcher.min_consistency) * count_distinct("slots", "place")
        )
    )
    bindings = expr(
        """zip_with(item_slots, values, (old, new) ->
        named_struct('place', old.place, 'type', old.type, 'old', old.value, 'new', new))"""
    )
    # All verbatim matches are grouped into a single span with a null offset.
    offset = expr("if(size(values) > 0, place - item_place, NULL) AS offset")
    spans = matches.groupBy("key", "item", "tokens", offset).agg(
        collect_union(sequence("first", "last")).alias("covered"),
        flatten(collect_list(bindings)).alias("slots"),
    )
    longest_span_sql = """max_by(struct(covered, slots), struct(size(covered), -offset))
        FILTER (WHERE offset IS NOT NULL) AS longest"""
    merged_spans = (
        spans.filter(is_consistent)
        .groupBy("key", "item", "tokens")
        .agg(
            collect_union(col("covered")).alias("covered"),
            flatten(collect_list("slots")).alias("slots"),
            collect_union(when(isnull("offset"), col("covered"))).alias("unchanged"),
            expr(longest_span_sql),
        )
    )

    def build_match_stats(covered: Column, slots_sql: str) -> Column:
        changed_count = count_distinct(
            f"filter({slots_sql}, slot -> slot.old != slot.new)", "place"
        )
        return struct(
            size(covered).alias("matched_tokens"), changed_count.alias("changed_slots")
        )

    fallback_covered = array_union("unchanged", "longest.covered")
    fallback_meets_coverage = (
        size(fallback_covered) / col("tokens") >= matcher.min_coverage
    )
    match_stats = (
        when(is_consistent, build_match_stats(col("covered"), "slots"))
        .when(
            fallback_meets_coverage,
            build_match_stats(fallback_covered, "longest.slots"),
        )
        .otherwise(build_match_stats(col("unchanged"), "slice(slots, 1, 0)"))
    )
    matched_tokens = col("matched_tokens")
    coverage = col("matched_tokens") / col("tokens")
    return (
        merged_spans.select("key", "item", "tokens", inline(array(match_stats)))
        .filter(
            (matched_tokens >= matcher.min_matched) | (coverage >= matcher.min_coverage)
        )
        .select(
            "key",
            col("item.id").alias("item_id"),
            matched_tokens,
            coverage.alias("coverage"),
            "changed_slots",
        )
    )
