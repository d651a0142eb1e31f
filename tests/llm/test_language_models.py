import math
import random
import string
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from ganttry.llm import context_tables
from ganttry.llm.context_mixing import (
    _Mixer,
    _compute_text_costs,
    compute_code_lengths,
    score_with_context_mixing,
)
from ganttry.llm.context_tables import count_ngrams, train_context_model
from ganttry.llm.tasks import sanitize_text
from ganttry.llm.unigram import count_words, unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import rows

SMALL_MODEL_ORDERS = {1: 10, 2: 12, 4: 14}
TRAINING_TEXTS = [generate_text(seed) for seed in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(
        documents(spark, TRAINING_TEXTS).coalesce(1), predictors=SMALL_MODEL_ORDERS
    )


def test_unseen_prose_has_fewer_bits_per_byte_than_reversed_or_foreign_text(model):
    texts = [
        generate_text("new"),
        generate_text("new")[::-1],
        generate_text("new", lang="bb"),
    ]
    byte_lengths = [len(text.encode()) for text in texts]
    prose_bpb, reversed_bpb, foreign_bpb = (
        compute_code_lengths(model, pa.array(texts)) / byte_lengths
    )
    assert prose_bpb < 2 and min(reversed_bpb, foreign_bpb) > 2 * prose_bpb


def extract_byte_contexts(text):
    """Return (preceding 8 bytes, bit string) for each byte and the end-of-text marker."""
    data = b"\xff" * 8 + text.encode() + b"\xff"
    return [(data[pos - 8 : pos], f"{data[pos]:08b}") for pos in range(8, len(data))]


def hash_context(history):
    return int.from_bytes(history, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 48


def reference_code_length(train_texts, text, orders=(1, 3)):
    """Compute the code length from exact counts, mixing and calibrating one bit at a time."""
    counts = Counter(
        (history[-order:], bits[:prefix_len])
        for train_text in train_texts
        for history, bits in extract_byte_contexts(train_text)
        for order in orders
        for prefix_len in range(9)
    )
    init_weights = np.array([[0.7, 0.15], [0.7, 0.15], [0.45, 0.7]])
    init_weights = np.column_stack(
        [init_weights / init_weights.sum(1)[:, None], [0.1] * 3]
    )
    weights = np.repeat(init_weights[:, None], 8, axis=1)
    match_table = {}
    gains = np.array([0.0, 0, 1])
    knots = np.array([1, 4, 20])
    nats = 0
    offset = 0
    weight_sq_grads = np.ones_like(weights)
    gain_sq_grads = np.ones(3)
    while batch := extract_byte_contexts(text)[offset:][: min(max(offset, 32), 256)]:
        weight_grads = np.zeros_like(weights)
        gain_grads = np.zeros(3)
        offset = offset + len(batch)
        for (history, bits), bit in product(batch, range(8)):
            gate = sum(counts[history[-order:], ""] >= 64 for order in orders)
            outcomes = bits[: bit + 1], bits[:bit] + "10"[int(bits[bit])]
            log_counts = np.log(
                [
                    [counts[history[-n:], outcome] + 0.1 for n in orders]
                    for outcome in outcomes
                ]
            )
            predicted_bits, run_length = match_table.get(hash_context(history), ("", 0))
            is_hit, is_miss = map(predicted_bits.startswith, outcomes)
            logits = np.append(
                np.round(log_counts[0] - log_counts[1], 1),
                3 * run_length * (is_hit - is_miss),
            )
            clipped_logits = np.clip(weights[gate, bit] @ logits, -knots, knots)
            prob = 1 / (1 + math.exp(-gains @ clipped_logits))
            weight_grads[gate, bit] += (1 - prob) * logits
            gain_grads = gain_grads + (1 - prob) * clipped_logits
            nats = nats - math.log(prob)
        prev_match_table = dict(match_table)
        for history, bits in batch:
            predicted_bits, run_length = prev_match_table.get(
                hash_context(history), ("", 0)
            )
            match_table[hash_context(history)] = bits, (
                min(run_length + 1, 4) if predicted_bits == bits else 1
            )
        weight_sq_grads += weight_grads**2
        gain_sq_grads += gain_grads**2
        weights += 0.06 * weight_grads / np.sqrt(weight_sq_grads)
        gains += 0.03 * gain_grads / np.sqrt(gain_sq_grads)
    return nats / math.log(2)


def test_scores_match_reference_and_preserve_conflicting_column(spark):
    train_texts = ["ka lo mi ka", "lo lo mi"] * 30
    texts = ["", "mi ka lo " * 70, generate_text(1, 20)]
    trained_model = train_context_model(
        documents(spark, train_texts).coalesce(1), predictors={1: 16, 3: 16}
    )
    docs = documents(spark, texts).selectExpr("*", "'own' AS score")
    expected = [
        pytest.approx(-reference_code_length(train_texts, t) * math.log10(2), rel=1e-4)
        for t in texts
    ]
    actual = rows(
        score_with_context_mixing(docs, trained_model, prefix="lm_"),
        "doc_id",
        "lm_score",
        "score",
    )
    assert actual == [(doc_id, score, "own") for doc_id, score in enumerate(expected)]


def test_counts_do_not_depend_on_partitioning(spark, model):
    other_model = train_context_model(
        documents(spark, TRAINING_TEXTS).repartition(5), predictors=SMALL_MODEL_ORDERS
    )
    assert np.array_equal(other_model.evidence, model.evidence)
    assert np.array_equal(other_model.known, model.known)
    assert np.array_equal(other_model.pointers, model.pointers)


def generate_random_text(seed, size=2000):
    """Generate random letters so that the text has many distinct contexts."""
    return "".join(random.Random(seed).choices(string.ascii_letters, k=size))


@pytest.mark.parametrize("width, buffered", [(3, 1 << 20), (8, 100)])
def test_ngram_counts_are_exact(spark, monkeypatch, width, buffered):
    monkeypatch.setattr(context_tables, "_BUFFERED_GRAMS", buffered)
    texts = [None, "", "한", *TRAINING_TEXTS[:5], TRAINING_TEXTS[0]]
    expected = Counter(
        (history + bytes([int(bits, 2)]))[-width:]
        for text in texts
        for history, bits in extract_byte_contexts(text or "")
    )
    actual = rows(count_ngrams(documents(spark, texts), "text", width))
    assert {
        ngram.to_bytes(8, "little", signed=True)[-width:]: n for ngram, n in actual
    } == expected


def test_model_grows_with_corpus_up_to_size_limit(spark, model):
    texts = [generate_random_text(seed) for seed in range(50)]
    large_model = train_context_model(
        documents(spark, texts), predictors=SMALL_MODEL_ORDERS
    )
    assert large_model.layout.hash_bits[-1] > model.layout.hash_bits[-1]
    assert np.count_nonzero(large_model.pointers) < large_model.layout.bounds()[-1] / 3
    max_bytes = large_model.size() // 4
    capped_model = train_context_model(
        documents(spark, texts),
        predictors=SMALL_MODEL_ORDERS,
        max_model_bytes=max_bytes,
    )
    assert capped_model.size() <= max_bytes
    costs = [
        compute_code_lengths(lm, pa.array(texts)).sum()
        for lm in (large_model, capped_model, model)
    ]
    assert costs == sorted(costs)
    with pytest.raises(ValueError, match="so few bytes"):
        train_context_model(documents(spark, ["a"]), max_model_bytes=10)


@pytest.mark.parametrize(
    "text", ["Q" * 20_000, "공정 지연 위험 " * 1000], ids=["letter", "phrase"]
)
def test_repetitive_text_has_low_bits_per_byte(model, text):
    assert compute_code_lengths(model, pa.array([text]))[0] / len(text.encode()) < 0.5


def test_next_byte_probabilities_sum_to_one_with_populated_match_table(model):
    prefix = b"\xff" * 8 + b"kalo mika " * 30
    data = np.frombuffer(
        b"".join(prefix + bytes([byte]) for byte in range(256)), np.uint8
    )
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 256)), 264)
    starts = np.arange(256) * (len(prefix) + 1)
    prefix_costs, full_costs = (
        _compute_text_costs(model, windows, starts, np.full(256, size))
        for size in (300, 301)
    )
    assert np.exp(prefix_costs - full_costs).sum() == pytest.approx(1, abs=1e-3)


def test_score_is_independent_of_other_rows_in_batch(model):
    texts = [
        generate_text(seed, words=seed * 7, lang="ab"[seed % 2] * 2)
        for seed in range(60)
    ]
    unbatched = [compute_code_lengths(model, pa.array([text]))[0] for text in texts]
    assert compute_code_lengths(model, pa.array(texts)) == pytest.approx(
        unbatched, rel=1e-6
    )


def test_text_probabilities_are_normalized(spark):
    trained_model = train_context_model(
        documents(spark, ["", "a", "ab", "ab"] * 500), predictors=SMALL_MODEL_ORDERS
    )
    probs = 2 ** -compute_code_lengths(
        trained_model, pa.array(["", "a", "ab", "b", "aa", "ba", "abb"])
    )
    assert probs[:3] == pytest.approx([0.25, 0.25, 0.5], abs=0.02) and probs.sum() <= 1


def test_mixer_learns_predictor_weights_online():
    logits = np.stack(
        [np.full((1, 32, 8), 20, np.int8), np.full((1, 32, 8), -20, np.int8)]
    )
    mixer = _Mixer(predictors=2, lanes=1)
    valid_mask = np.ones((1, 32), bool)
    unused_weights = mixer.weights[:, :, 1].copy()
    costs = [
        mixer.code(logits, np.full((1, 32), 2, np.uint8), valid_mask)[0]
        for _ in range(40)
    ]
    assert costs == sorted(costs, reverse=True) and costs[-1] < costs[0] / 2
    assert np.array_equal(mixer.weights[:, :, 1], unused_weights)


def test_context_mixing_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    scored_df = score_with_context_mixing(
        odd_docs, train_context_model(odd_docs, predictors=SMALL_MODEL_ORDERS)
    )
    scores = rows(scored_df, "text", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        -math.inf < score < 0 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    empty_model = train_context_model(no_docs, predictors=SMALL_MODEL_ORDERS)
    assert compute_code_lengths(empty_model, pa.array(["", "abc"])) == pytest.approx(
        [8, 32]
    )
    assert rows(score_with_context_mixing(no_docs, empty_model)) == []


@pytest.mark.parametrize("broadcast_words", [0, 300, 10**6])
def test_unigram_scores_match_reference(odd_docs, broadcast_words):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(
        token
        for _, text, lang in EDGE_CASE_ROWS
        if lang == "aa"
        for token in tokenize(text)
    )
    denominator = counts.total() + len(counts) + 1
    word_counts = count_words(odd_docs.filter("lang = 'aa'"))
    scores_df = unigram_scores(odd_docs, word_counts, broadcast_words=broadcast_words)
    keyed_df = odd_docs.select("text", xxhash64(sanitize_text("text")).alias("key"))
    actual = keyed_df.join(scores_df, "key").collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in token_counts)
        )


def test_unigram_scores_with_empty_training_set(spark, no_docs):
    empty_counts = count_words(no_docs)
    assert rows(
        unigram_scores(documents(spark, ["a B"]), empty_counts).drop("key")
    ) == [(3, 0, 0, 0.0)]
    assert rows(unigram_scores(no_docs, empty_counts)) == []
