"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ganttry.llm.arrays import mix64
from ganttry.llm.periodic_runs import RunThresholds, collapse_runs
from ganttry.llm.queries import periodic_run_report
from ganttry.llm.square_catching import PeriodicRunDetector
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import get_physical_plan, rows

PHRASE_STRATEGY = st.tuples(
    st.lists(st.integers(1, 3), min_size=1, max_size=7), st.integers(1, 6)
)
SEQUENCE_STRATEGY = st.lists(PHRASE_STRATEGY, max_size=6).map(
    lambda phrases: [word for phrase, repeats in phrases for word in phrase * repeats]
)


def brute_force_runs(words):
    """Return (start, end, smallest period) for every periodic run by trying each period."""
    period_by_span, words = {}, np.array(words)
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(words[period:] == words[:-period], prepend=0, append=0)
        )
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= period].tolist():
            period_by_span.setdefault((start, end + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def hash_words(words):
    return mix64(np.array(words, np.uint64))


@settings(deadline=None, max_examples=60)
@given(SEQUENCE_STRATEGY, st.sampled_from([1, 5, 1000]))
def test_each_run_is_reported_when_its_first_square_completes(words, chunk_size):
    detector = PeriodicRunDetector(len(words))
    expected = brute_force_runs(words)
    squares = sorted(
        (start, start + 2 * period, period) for start, _, period in expected
    )
    for offset in range(0, len(words), chunk_size):
        completed = [
            square for square in squares if offset < square[1] <= offset + chunk_size
        ]
        assert (
            sorted(
                detector.append(
                    hash_words(words[offset : offset + chunk_size])
                ).tolist()
            )
            == completed
        )
    assert detector.runs().tolist() == expected


def fibonacci_word(length):
    previous, current = [1], [1, 2]
    while len(current) < length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "words",
    [
        fibonacci_word(4000),
        [i.bit_count() % 2 for i in range(8192)],
        [1] * 3000 + [2] + [1] * 3000,
        ([1, 2] * 400 + [1]) * 5,
    ],
    ids=["Fibonacci", "Thue-Morse", "one word", "loops within a loop"],
)
def test_highly_repetitive_sequences_match_brute_force(words):
    detector = PeriodicRunDetector(len(words))
    for chunk in np.array_split(hash_words(words), 3):
        detector.append(chunk)
    assert detector.runs().tolist() == brute_force_runs(words)


@settings(deadline=None)
@given(
    st.lists(SEQUENCE_STRATEGY, min_size=1, max_size=4),
    st.integers(2, 4),
    st.integers(0, 9),
)
def test_texts_in_a_batch_are_processed_independently(
    sequences, min_repeats, min_words
):
    texts = [" \n".join(f"wö{word}" for word in words) for words in sequences]
    result = RunThresholds(min_words, min_repeats).examine(pa.array(texts))
    for words, runs, collapsed in zip(
        sequences, *(column.to_pylist() for column in result.values())
    ):
        expected = [
            {"start": start, "length": end - start, "period": period}
            for start, end, period in brute_force_runs(words)
            if end - start >= max(min_words, min_repeats * period)
        ]
        removed = {
            run["start"] + n
            for run in expected
            for n in range(run["period"], run["length"])
        }
        assert runs == expected
        assert collapsed == " ".join(
            f"wö{word}" for n, word in enumerate(words) if n not in removed
        )


def test_very_long_runs_are_detected_in_full(spark):
    passage = " ".join(f"w{i}" for i in range(40_000))
    docs = documents(
        spark, ["so " + "ha " * 300_000, f"intro {f'{passage} ' * 4}w0 end"]
    )
    assert rows(collapse_runs(docs), "doc_id", "runs", "collapsed") == [
        (0, [(1, 300_000, 1)], "so ha"),
        (1, [(1, 160_001, 40_000)], f"intro {passage} end"),
    ]


def test_report_selects_first_run_with_highest_exponent(spark):
    report_df = periodic_run_report(
        documents(spark, ["a b " * 5 + "x y z " * 7 + "q " * 7, "no loop"])
    )
    assert rows(report_df, "n_runs", "start", "length", "period", "exponent_milli") == [
        (0, None, None, None, None),
        (3, 10, 21, 3, 7000),
    ]


def test_handles_edge_case_rows_and_conflicting_column_names(odd_docs, no_docs):
    result_df = collapse_runs(odd_docs.withColumnRenamed("key", "runs"), prefix="my_")
    expected = sorted(
        (" ".join(split_words(text)), [], "key") for _, text, _ in EDGE_CASE_ROWS
    )
    assert rows(result_df, "my_collapsed", "my_runs", "runs") == expected
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and rows(collapse_runs(no_docs)) == []
    )
    with pytest.raises(ValueError, match="twice"):
        RunThresholds(min_repeats=1)
