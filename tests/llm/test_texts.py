import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ganttry.llm import decisions
from ganttry.llm.tasks import iter_chunks, with_text_metrics
from ganttry.llm.texts import TextBatch, classify_char
from ganttry.llm.training import fit_lasso, sample_labelled_texts, sigmoid
from tests.llm.corpus import documents, split_words
from tests.support import make_df, get_physical_plan, rows


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab \né東", max_size=150), min_size=1))
def test_words_and_char_classes_match_reference(strings):
    batch = TextBatch(pa.array(["sliced away", *strings])[1:])
    words = batch.words()
    expected = [split_words(text) for text in strings]
    word_strings = words.strings().to_pylist()
    assert word_strings == sum(expected, [])
    assert np.diff(words.bounds()).tolist() == list(map(len, expected))
    word_hash_pairs = set(zip(word_strings, words.hashes()))
    assert len(word_hash_pairs) == len(set(word_strings)) == len(set(words.hashes()))
    joined = "".join(text + "\n" for text in strings)
    assert batch.kinds().tolist() == [
        classify_char(char) for char in joined for _ in char.encode()
    ]


def test_word_hash_depends_on_every_byte():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(60)
        for suffix_len in range(60)
    ]
    assert len(set(TextBatch(pa.array(words)).words().hashes())) == len(words)


def test_chunks_are_bounded_but_never_split_a_text():
    batch = pa.record_batch({"text": ["a" * 5000, *["b"] * 100]})
    chunks = list(iter_chunks([batch, batch[:0]], 1000))
    assert pa.concat_batches(chunks) == batch
    assert len(chunks[0]) == 1 and max(map(len, chunks)) < 20


def test_invalid_utf8_is_replaced_and_filter_evaluates_udf_once(spark):
    # The bytes are deliberately not UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    metrics_df = with_text_metrics(
        invalid_df, "text", lambda texts: {"seen": texts}, "seen string"
    )
    assert rows(metrics_df, "seen") == [("a\N{REPLACEMENT CHARACTER}b",)]
    assert (
        get_physical_plan(metrics_df.filter("seen != ''")).count("ArrowEvalPython") == 1
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    def has_broadcast_hint(num_rows):
        lookup_df = decisions.stage_lookup(spark.range(num_rows))
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    monkeypatch.setattr(decisions, "MAX_BROADCAST_BYTES", 10 * decisions.ROW_BYTES)
    assert has_broadcast_hint(10) and not has_broadcast_hint(11)


def test_labelled_sample_is_bounded_and_handles_conflicting_or_invalid_labels(spark):
    docs = documents(spark, [str(i) for i in range(200)])
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (1, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = make_df(spark, "doc_id long, mark int", edge_case_labels)
    assert rows(
        sample_labelled_texts(docs, labels_df, "mark", 50, "doc_id", "text")
    ) == [("0", 1), ("1", 0)]
    all_labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS mark")
    assert (
        30
        <= sample_labelled_texts(
            docs, all_labels_df, "mark", 50, "doc_id", "text"
        ).count()
        <= 50
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    x = (rng.random((400, 8)) < 0.4).astype(float)
    y = (rng.random(400) < sigmoid(3 * x[:, 0] - 3 * x[:, 1])).astype(float)
    weights, intercept = fit_lasso(
        (*x.nonzero(), x[x > 0]), 8, y, np.ones(400), penalty=10
    )
    gradient = x.T @ (sigmoid(x @ weights + intercept) - y)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        np.allclose(gradient[:2], [-10, 10], atol=0.01)
        and np.abs(gradient).max() < 10.01
    )
