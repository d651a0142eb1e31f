"""Remove blocks of lines that already appear in an earlier document, using pairwise alignment.

Each shared line or line shingle (a short run of lines) pairs a document with the first document
that contains it. The number of candidate pairs is therefore linear in the number of lines, however
large a duplicate group is. Pairs with enough overlap are aligned with patience diff, and the common
blocks are removed from the later document. Only hashes are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import discard, stage
from ganttry.functions.core import column
from ganttry.llm.arrays import (
    counts_to_offsets,
    from_lists,
    counts_to_parent_indices,
    span_hashes,
)
from ganttry.llm.decisions import KEY_FIELD, document_key, stage_lookup, join_decisions
from ganttry.llm.tasks import Columns, map_partitions, sanitize_text


def remove_duplicate_blocks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_block_chars: int = 40,
    rare_documents: int | None = None,
    passage_chars: int = 100,
    count_col: str = "n_removed_lines",
) -> DataFrame:
    """Remove from each text the blocks of lines that it shares with an earlier document.

    Texts are split on line feeds, and lines are trimmed before comparison. A document is aligned
    with an earlier one if it is an exact duplicate, or if the earlier one has the first occurrence of

    - shared lines totaling `min_block_chars`, regardless of their document frequency, or
    - a shared run of lines of `min_block_chars` or `passage_chars`, regardless of where its
      individual lines first occur.

    Set `rare_documents` to keep isolated boilerplate lines. `min_block_chars` is then sufficient
    only for lines found in at most that many documents; any other overlap needs `passage_chars`.

    Aligned blocks shorter than `min_block_chars` are kept unless they span the whole text. Short
    coincidental matches are therefore kept, as is the first occurrence of every line.
    A diff preserves line order, so it misses moved or repeated blocks. These are also removed if
    they reach `passage_chars`, so no passage found in an earlier document remains.

    Returns all rows with the updated text (empty for an exact duplicate) and the number of removed
    lines. Documents are ordered by `document_key`, so rows with the same id and text get the same
    result. Null and blank texts are unchanged, texts are not truncated, and empty input produces
    empty output. Other columns are preserved, but an existing `count_col` is overwritten.
    """
    key = document_key(id_col, text_col)
    line_hashes_df = stage(
        _hash_document_lines(
            docs.select(key.alias("key"), sanitize_text(text_col).alias("text"))
        )
    )
    pairs_df = stage(
        _find_candidate_pairs(
            line_hashes_df, min_block_chars, rare_documents, passage_chars
        )
    )
    earlier_df = line_hashes_df.selectExpr("key AS earlier", "hashes AS earlier_hashes")
    paired_hashes_df = skew_join(pairs_df, earlier_df, ["earlier"]).join(
        line_hashes_df, "key"
    )

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            arrow_rows = zip(batch["earlier_hashes"], batch["hashes"], batch["sizes"])
            rows = (
                [field.values.to_numpy().tolist() for field in row]
                for row in arrow_rows
            )
            duplicate_lines = [
                find_duplicate_lines(*row, min_block_chars, passage_chars)
                for row in rows
            ]
            yield {"key": batch["key"], "lines": duplicate_lines}

    aligned_df = map_partitions(
        paired_hashes_df, align_pairs, f"{KEY_FIELD}, lines array<int>"
    )
    passages_df = pairs_df.selectExpr("key", "inline(passages)")
    removals_df = (
        aligned_df.unionByName(
            passages_df.selectExpr("key", "sequence(first, last) AS lines")
        )
        .select("key", explode("lines").alias("line"))
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias("lines"))
    )
    joined_df, removals_col = join_decisions(
        docs, key, stage_lookup(removals_df, 4 * size("lines"))
    )
    discard(line_hashes_df, pairs_df)
    removed_lines = col(removals_col)["lines"]
    updated_columns = {
        text_col: when(removed_lines.isNull(), column(text_col)).otherwise(
            _remove_lines(text_col, removed_lines)
        ),
        count_col: coalesce(array_size(removed_lines), lit(0)).cast("long"),
    }
    return joined_df.withColumns(updated_columns).drop(removals_col)


def find_duplicate_lines(
    earlier: Sequence[int],
    later: Sequence[int],
    sizes: Sequence[int],
    min_block_chars: int,
    passage_chars: int,
) -> list[int]:
    """Return the line indices in `later` of aligned blocks and moved passages long enough to remove."""
    min_chars = min(min_block_chars, sum(sizes))
    aligned_lines = _lines_in_long_blocks(
        patience_diff_matches(earlier, later), sizes, min_chars
    )
    moved_matches = _match_moved_lines(earlier, later, set(aligned_lines))
    return aligned_lines + _lines_in_long_blocks(moved_matches, sizes, passage_chars)


def patience_diff_matches(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the sorted (left, right) index pairs matched by patience diff.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    the lines that are unique on both sides provides anchors, and the gaps between anchors are
    aligned recursively. In a gap without unique lines, each line's n-th occurrence on the left is
    paired with its n-th occurrence on the right.

    The largest gap reuses its parent's line index, so each line is indexed only O(log n) times,
    regardless of nesting depth.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right), None)]
    while gaps:
        i, i_end, j, j_end, index = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        spans = range(i, i_end), range(j, j_end)
        index = index.narrowed(spans) if index else _SharedLines((left, right), spans)
        if anchors := _longest_increasing_subsequence(index.candidates()):
            matches += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            child_gaps = [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in gap_bounds
            ]
            largest_gap = max(
                child_gaps, key=lambda gap: gap[1] - gap[0] + gap[3] - gap[2]
            )
            gaps += [
                (*gap, index if gap is largest_gap else None) for gap in child_gaps
            ]
    return sorted(matches)


def _match_moved_lines(
    left: Sequence[int], right: Sequence[int], taken: set[int]
) -> list[tuple[int, int]]:
    """Match the lines of `right` whose indices are not in `taken`, allowing reordering.

    Each line extends the current block if possible. Otherwise it starts a new block at its first
    occurrence in `left`.
    """
    first_positions = {
        line: position for position, line in reversed(list(enumerate(left)))
    }
    matches, i = [], None
    for j, line in enumerate(right):
        if j in taken:
            i = None
        elif i is not None and i + 1 < len(left) and left[i + 1] == line:
            i += 1
        else:
            i = first_positions.get(line)
        if i is not None:
            matches.append((i, j))
    return matches


def _lines_in_long_blocks(
    matches: Sequence[tuple[int, int]], sizes: Sequence[int], needed: int
) -> list[int]:
    """Return the right-side indices of contiguous runs of matches with at least `needed` characters."""
    positions = []
    indexed_matches = enumerate(matches)
    for _, run in groupby(
        indexed_matches, lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        block = [position for _, (_, position) in run]
        if sum(sizes[position] for position in block) >= needed:
            positions += block
    return positions


class _SharedLines:
    """Index of the positions of lines that occur in both `texts` within their `spans`."""

    def __init__(
        self, texts: tuple[Sequence[int], Sequence[int]], spans: tuple[range, range]
    ):
        self.texts, self.spans = texts, spans
        left, right = (
            set(lines[span.start : span.stop]) for lines, span in zip(texts, spans)
        )
        self.places = {line: (deque(), deque()) for line in left & right}
        for side, (lines, span) in enumerate(zip(texts, spans)):
            for position in span:
                if occurrences := self.places.get(lines[position]):
                    occurrences[side].append(position)
        self.changed = set(self.places)

    def narrowed(self, spans: tuple[range, range]) -> _SharedLines:
        """Narrow the index in place to `spans`, in time linear in the number of lines dropped."""
        for side, (old_span, new_span) in enumerate(zip(self.spans, spans)):
            self._forget(side, range(old_span.start, new_span.start), deque.popleft)
            self._forget(side, range(new_span.stop, old_span.stop), deque.pop)
        self.spans = spans
        return self

    def candidates(self) -> list[tuple[int, int]]:
        """Return the candidate anchor pairs, sorted by position in the first text.

        A line that was unique on the previous call cannot be in the current gap, as it would have
        extended the chosen subsequence. So only lines that have since lost an occurrence are checked.
        """
        changed, self.changed = filter(None, map(self.places.get, self.changed)), set()
        unique = [
            occurrences
            for occurrences in changed
            if len(occurrences[0]) == len(occurrences[1]) == 1
        ]
        return sorted(
            pair
            for occurrences in unique or self.places.values()
            for pair in zip(*occurrences)
        )

    def _forget(self, side: int, places: range, remove: Callable[[deque], int]) -> None:
        for line in self.texts[side][places.start : places.stop]:
            if occurrences := self.places.get(line):
                remove(occurrences[side])
                self.changed.add(line)
                if not occurrences[side]:
                    del self.places[line]


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _hash_document_lines(texts: DataFrame) -> DataFrame:
    """Return one row per document with the `hashes` and `sizes` of its trimmed lines."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r")))
    return (
        texts.select("key", lines.alias("lines"))
        .selectExpr(
            "key",
            "transform(lines, line -> xxhash64(line)) AS hashes",
            "transform(lines, line -> length(line)) AS sizes",
        )
        .distinct()
    )


def _build_line_shingles(
    line_hashes_df: DataFrame, min_lengths: Sequence[int]
) -> DataFrame:
    """Return the shortest runs of lines that reach each of `min_lengths`, starting or ending at each line.

    Together, these shingles cover any block of that length without extending past it. Each row has
    the shingle's hash in `line`, its length in `chars`, and the indices of its `first` and `last`
    lines. Single-line shingles are omitted.
    """

    def generate_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            (hashes, bounds), (sizes, _) = from_lists(batch["hashes"]), from_lists(
                batch["sizes"]
            )
            doc_indices = counts_to_parent_indices(np.diff(bounds))
            char_offsets = counts_to_offsets(sizes)
            nonempty_lines = np.flatnonzero(sizes)
            encoded_spans = []
            for min_length in min_lengths:
                last_lines = (
                    np.searchsorted(
                        char_offsets, char_offsets[nonempty_lines] + min_length
                    )
                    - 1
                )
                valid_forward = (nonempty_lines < last_lines) & (
                    last_lines < bounds[doc_indices[nonempty_lines] + 1]
                )
                first_lines = (
                    np.searchsorted(
                        char_offsets,
                        char_offsets[nonempty_lines + 1] - min_length,
                        "right",
                    )
                    - 1
                )
                valid_backward = (
                    bounds[doc_indices[nonempty_lines]] <= first_lines
                ) & (first_lines < nonempty_lines)
                encoded_spans.append(
                    (nonempty_lines * len(char_offsets) + last_lines)[valid_forward]
                )
                encoded_spans.append(
                    (first_lines * len(char_offsets) + nonempty_lines)[valid_backward]
                )
            first_lines, last_lines = np.divmod(
                np.unique(np.concatenate(encoded_spans)), len(char_offsets)
            )
            yield {
                "key": batch["key"].take(doc_indices[first_lines]),
                "line": span_hashes(
                    hashes.view(np.uint64), first_lines, last_lines + 1
                ),
                "chars": char_offsets[last_lines + 1] - char_offsets[first_lines],
                "first": first_lines - bounds[doc_indices[first_lines]],
                "last": last_lines - bounds[doc_indices[first_lines]],
            }

    return map_partitions(
        line_hashes_df,
        generate_shingles,
        f"{KEY_FIELD}, line long, chars int, first int, last int",
    )


def _find_candidate_pairs(
    line_hashes_df: DataFrame,
    min_block_chars: int,
    rare_documents: int | None,
    passage_chars: int,
) -> DataFrame:
    """Pair each document's `key` with the key of every `earlier` document to align it with.

    `passages` lists the document's shingles of at least `passage_chars` that first occur in that
    earlier document.
    """
    # Treat the full text as an extra line of `passage_chars`, so exact duplicates are always paired.
    full_text_expr = (
        f"named_struct('hashes', ~key.digest, 'sizes', {int(passage_chars)})"
    )
    min_lengths = (
        [min_block_chars, passage_chars] if rare_documents is None else [passage_chars]
    )
    lines_df = (
        line_hashes_df.filter("array_max(sizes) > 0")
        .selectExpr(
            "key", f"inline(array_append(arrays_zip(hashes, sizes), {full_text_expr}))"
        )
        .toDF("key", "line", "chars")
        .filter("chars > 0")
        .distinct()
        .unionByName(
            _build_line_shingles(line_hashes_df, min_lengths), allowMissingColumns=True
        )
    )
    first_occurrences_df = (
        lines_df.groupBy("line")
        .agg(F.min("key").alias("earlier"), count("*").alias("documents"))
        .filter("documents > 1")
    )
    is_rare = (
        lit(True) if rare_documents is None else col("documents") <= rare_documents
    )
    rare_chars = F.sum(when(is_rare, col("chars")))
    has_enough_overlap = (rare_chars >= min_block_chars) | (
        F.sum("chars") >= passage_chars
    )
    is_passage = col("first").isNotNull() & (col("chars") >= passage_chars)
    passages = collect_list(when(is_passage, struct("first", "last")))
    return (
        skew_join(lines_df, first_occurrences_df, ["line"])
        .filter("key != earlier")
        .groupBy("key", "earlier")
        .agg(has_enough_overlap.alias("enough"), passages.alias("passages"))
        .filter("enough")
        .drop("enough")
    )


def _remove_lines(text_col: str, line_indices: Column) -> Column:
    """Remove the lines at the sorted `line_indices`, in time linear in the text length."""
    keep_flag, remove_flag = lit(False), lit(True)
    gaps = zip_with(
        line_indices,
        array_prepend(line_indices, -1),
        lambda index, prev: index - prev - 1,
    )
    mask_segments = transform(
        array_compact(gaps),
        lambda n: array_append(array_repeat(keep_flag, n), remove_flag),
    )
    lines = split(sanitize_text(text_col), "\n")
    removal_mask = flatten(mask_segments)
    remaining_lines = zip_with(
        lines,
        removal_mask,
        lambda line, is_removed: when(is_removed, None).otherwise(line),
    )
    return array_join(remaining_lines, "\n")
