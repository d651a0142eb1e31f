import random
from itertools import combinations, pairwise
from math import inf

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ganttry.llm import decisions, line_dedup
from ganttry.llm.line_dedup import (
    patience_diff_matches,
    remove_duplicate_blocks,
    find_duplicate_lines,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows


def text_of(outline):
    """Expand each letter to a 50-character line; any other character becomes a line as is."""
    return "\n".join(
        generate_text(char, 20).replace(" ", "-")[:50] if char.isalpha() else char
        for char in outline
    )


def run_line_dedup(spark, outlines, **options):
    result_df = remove_duplicate_blocks(
        documents(spark, [text_of(outline) for outline in outlines]), **options
    )
    return [text for _, text in rows(result_df, "doc_id", "text")]


def test_patience_diff_anchors_on_unique_lines():
    assert patience_diff_matches("x}a}b}y", "z}b}w") == [(3, 1), (4, 2), (5, 3)]
    assert patience_diff_matches("abcde", "deabc") == [(0, 2), (1, 3), (2, 4)]
    assert patience_diff_matches("xaay", "zaaw") == [(1, 1), (2, 2)]
    assert patience_diff_matches("aaab", "baaa") == [(3, 0)]


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_is_a_common_subsequence(left, right):
    matches = patience_diff_matches(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))


def reference_patience_diff(left, right):
    """Diff two lists of (position, line), recounting the lines in every gap from scratch."""
    for end, rest in [(0, slice(1, None)), (-1, slice(-1))]:
        if left and right and left[end][1] == right[end][1]:
            return [
                (left[end][0], right[end][0]),
                *reference_patience_diff(left[rest], right[rest]),
            ]
    positions = [
        [
            [pos for pos, side_line in side if side_line == line]
            for side in (left, right)
        ]
        for line in dict(left).values()
    ]
    unique_positions = [
        sides for sides in positions if len(sides[0]) == len(sides[1]) == 1
    ]
    candidates = sorted(
        {pair for sides in unique_positions or positions for pair in zip(*sides)}
    )
    matches = line_dedup._longest_increasing_subsequence(candidates)
    anchors = [(-1, -1), *matches, (inf, inf)] if matches else []
    for gap_start, gap_end in pairwise(anchors):
        sides = zip((left, right), gap_start, gap_end)
        matches += reference_patience_diff(
            *([x for x in side if i < x[0] < j] for side, i, j in sides)
        )
    return matches


def test_patience_diff_with_index_reuse_matches_reference():
    rng = random.Random(0)
    for _ in range(2000):
        lines = range(rng.randint(1, 30))
        texts = [rng.choices(lines, k=rng.randint(0, 60)) for _ in range(2)]
        expected = reference_patience_diff(*(list(enumerate(text)) for text in texts))
        assert patience_diff_matches(*texts) == sorted(expected)


def test_deeply_nested_gaps_are_indexed_once(monkeypatch):
    # Each anchor excludes one of the next line's two occurrences, which only then becomes unique.
    count = 20_000
    indexed_sizes = []
    original_index = line_dedup._SharedLines
    left = [line for n in range(count) for line in (n + 1, n)] + [-1]
    right = [line for n in range(count) for line in (-2, n)] + [-3]

    def index_spy(texts, spans):
        indexed_sizes.extend(map(len, spans))
        return original_index(texts, spans)

    monkeypatch.setattr(line_dedup, "_SharedLines", index_spy)
    assert patience_diff_matches(left, right) == [
        (2 * n + 1, 2 * n + 1) for n in range(count)
    ]
    assert sum(indexed_sizes) < 2 * (len(left) + len(right))


@given(st.permutations(range(9)))
def test_distinct_lines_yield_longest_alignment(permutation):
    lis_lengths = []
    for line in permutation:
        lis_lengths.append(
            1
            + max(
                (n for n, prev in zip(lis_lengths, permutation) if prev < line),
                default=0,
            )
        )
    assert len(patience_diff_matches(range(9), permutation)) == max(lis_lengths)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_aligned_blocks_from_later_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decisions, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [
        ("ab}cd-e", "ab}cd-e"),
        ("fb}cg", "fg"),
        ("ha i-j", "h i-j"),
        ("fkd", "k"),
        ("ab}cd-e", ""),
        ("ll}", "ll}"),
        ("}-", "}-"),
        ("}-", ""),
    ]
    before, after = zip(*cases)
    assert run_line_dedup(spark, before) == [text_of(outline) for outline in after]


def test_keeps_frequent_line_but_removes_frequent_passage(spark):
    before = ["ax", "bx", "cx", "dx", "eyz", "fyz", "gyz", "hyz"]
    after = ["ax", "bx", "cx", "dx", "eyz", "f", "g", "h"]
    assert run_line_dedup(spark, before, rare_documents=3) == [
        text_of(outline) for outline in after
    ]


def test_removes_line_or_short_block_regardless_of_document_frequency(spark):
    line, block_lines = "x" * 70, ["y" * 25, "z" * 25]
    unique_lines = [f"text {i}" for i in range(40)]
    texts = [
        f"{text}\n{shared}"
        for text, shared in zip(unique_lines, [line, "\n".join(block_lines)] * 20)
    ]
    result_df = remove_duplicate_blocks(documents(spark, block_lines + texts))
    assert [
        text for _, text in rows(result_df, "doc_id", "text")
    ] == block_lines + texts[:2] + unique_lines[2:]


def test_removes_moved_or_repeated_passage_but_keeps_moved_line(spark):
    before = ["abcde", "cdefab", "abgab", "cdeha"]
    after = ["abcde", "f", "g", "ha"]
    assert run_line_dedup(spark, before) == [text_of(outline) for outline in after]


def test_removes_passage_whose_lines_first_occur_in_different_documents(spark):
    before = ["ax", "by", "cxyd", "exyf", "xyg"]
    after = ["ax", "by", "cxyd", "ef", "g"]
    assert run_line_dedup(spark, before, rare_documents=1) == [
        text_of(outline) for outline in after
    ]


def test_removes_moved_passage_whose_first_line_also_occurs_elsewhere(spark):
    before = ["xaxybcde", "bcdefxyg", "hbcdeixy", "bcdejkxyl"]
    after = ["xaxybcde", "fg", "hi", "jkl"]
    assert run_line_dedup(spark, before) == [text_of(outline) for outline in after]


def test_removes_every_passage_found_in_an_earlier_document(spark):
    rng = random.Random(0)
    line_pool = [
        char * size for char, size in zip("abcdefgh", [5, 10, 20, 30, 35, 60, 90, 120])
    ]
    texts = [rng.sample(line_pool, rng.randint(1, 6)) for _ in range(150)]
    result_df = remove_duplicate_blocks(
        documents(spark, ["\n".join(lines) for lines in texts])
    )
    seen_blocks = set()
    for lines, (_, text) in zip(texts, rows(result_df, "doc_id", "text"), strict=True):
        blocks = {tuple(lines[i:j]) for i, j in combinations(range(len(lines) + 1), 2)}
        duplicate_lines = {
            line
            for block in blocks & seen_blocks
            if len("".join(block)) >= 100
            for line in block
        }
        new_lines = {line for line in lines if (line,) not in seen_blocks}
        assert new_lines <= set(text.split()) <= set(lines) - duplicate_lines
        seen_blocks |= blocks


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_duplicates_include_only_shared_lines_and_all_shared_passages(earlier, later):
    sizes = [20 * line for line in later]
    duplicates = find_duplicate_lines(
        earlier, later, sizes, min_block_chars=40, passage_chars=100
    )
    shared = {pos for pos, line in enumerate(later) if line in earlier}
    assert len(duplicates) == len(set(duplicates))
    assert {pos for pos in shared if sizes[pos] >= 100} <= set(duplicates) <= shared


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    shared_suffix_df = odd_docs.filter("doc_id = 10").selectExpr(
        "12L AS doc_id", "'new' || text AS text"
    )
    result_df = remove_duplicate_blocks(
        odd_docs.unionByName(shared_suffix_df, allowMissingColumns=True)
    )
    assert result_df.columns == [*odd_docs.columns, "n_removed_lines"]
    expected = [
        (key, "", 1) if key == 9 else (key, text, 0) for key, text, _ in EDGE_CASE_ROWS
    ]
    expected.append((12, "new" + generate_text(0, 40), 4499))
    actual = rows(result_df, "doc_id", "text", "n_removed_lines")
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert rows(remove_duplicate_blocks(no_docs)) == []


def test_deduplicated_texts_match_brute_force(spark):
    # Lines are distinct and consistently ordered, so the diff matches every line two documents share.
    rng = random.Random(5)
    alphabet = [chr(0x400 + i) for i in range(96)]
    outlines = [
        "".join(sorted(rng.sample(alphabet, rng.randint(1, 7)))) for _ in range(40)
    ]
    expected = [
        [
            char
            for char in outline
            if not any(char in earlier for earlier in outlines[:i])
        ]
        for i, outline in enumerate(outlines)
    ]
    assert run_line_dedup(spark, outlines) == list(map(text_of, expected))
