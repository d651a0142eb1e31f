import math
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ganttry.llm.fertility import (
    ENTROPY_WINDOW_TOKENS,
    evaluate_fertility,
    measure_fertility,
)
from ganttry.llm.rule_ensemble import (
    STATISTICS,
    score_quality,
    train_rule_ensemble,
    with_statistics,
)
from ganttry.llm.vocabularies import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import make_df, get_physical_plan, rows

# Transformations that deliberately corrupt a text.
CORRUPTIONS = [
    lambda text: text.replace(" ", "$$$ "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(text.split()[:2] * 40),
]
LATIN_TO_GREEK = str.maketrans("abdeghiklmnoprstuv", "αβδεγηικλμνοπρστυω")


def make_labelled_texts(seeds):
    positives = [(generate_text(seed, 60 + seed % 50), 1) for seed in seeds]
    return positives + [
        (CORRUPTIONS[n % 3](text), 0) for n, (text, _) in enumerate(positives[::2])
    ]


def labels(spark, targets):
    return make_df(spark, "doc_id long, quality int", enumerate(targets))


@pytest.fixture(scope="module")
def ensemble(spark):
    texts, targets = zip(*make_labelled_texts(range(120)))
    return train_rule_ensemble(documents(spark, texts), labels(spark, targets))


@pytest.fixture(scope="module")
def pieces():
    return Vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))


def test_small_ensemble_separates_unseen_corrupted_text_from_prose(spark, ensemble):
    texts, targets = zip(*make_labelled_texts(range(500, 560)))
    scored_rows = sorted(score_quality(documents(spark, texts), ensemble).collect())
    assert [int(row.score >= 0.7) for row in scored_rows] == list(targets)
    assert 1 <= len(ensemble.weights) <= 8 and " if " in str(ensemble)
    for row in scored_rows:
        logit = ensemble.intercept + sum(
            weight
            for rule, weight in ensemble.weights.items()
            if all((row[name] > threshold) == above for name, above, threshold in rule)
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))


def test_rules_are_native_column_expressions(spark, ensemble):
    stats_df = spark.range(3).selectExpr(
        *(f"double(id) AS {name}" for name in STATISTICS)
    )
    plan = get_physical_plan(stats_df.select(ensemble.probability()))
    assert "CASE WHEN" in plan and "Python" not in plan


def test_computes_statistics_for_short_text(spark):
    stats_df = with_statistics(
        documents(spark, ["Go go go 12\n\nÉté, $\nÉté, $", None])
    )
    assert rows(stats_df, *STATISTICS) == [
        (0,) * len(STATISTICS),
        pytest.approx(
            (
                8,
                18 / 8,
                8 / 3,
                12 / 18,
                3 / 12,
                *[2 / 18] * 3,
                6 / 8,
                5 / 8,
                1 / 8,
                0,
                1 / 3,
            )
        ),
    ]


def reference_statistics(text):
    words, (n_words, n_chars, _, n_dup_lines, n_repeat_words) = split_words(
        text
    ), base_counts(text)
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    category_counts = Counter(unicodedata.category(char)[0] for char in text)
    word_level_counts = (
        sum(len(word.encode()) <= 3 for word in words),
        len(set(words)),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        n_repeat_words,
    )
    return (
        *(n_words, n_chars / n_words, n_words / n_lines),
        *(
            category_counts["L"] / n_chars,
            sum(map(str.isupper, text)) / category_counts["L"],
        ),
        *(category_counts[category] / n_chars for category in "NPS"),
        *(count / n_words for count in word_level_counts),
        n_dup_lines / n_lines,
    )


def test_statistics_match_reference_and_preserve_conflicting_columns(spark, ensemble):
    texts = [
        f"{text}\nÉté 12, 東京!\n \n{text[:30]}\n" * 2
        for text, _ in make_labelled_texts(range(12))
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "'own' AS score", "'own' AS word_count"
    )
    results = (
        sorted(score_quality(docs, ensemble, prefix=prefix).collect())
        for prefix in ("q_", "")
    )
    for row, unprefixed_row in zip(*results):
        actual = [row[f"q_{name}"] for name in STATISTICS]
        assert actual == pytest.approx(reference_statistics(row.text))
        assert (row.score, row.word_count, row.q_score) == (
            "own",
            "own",
            unprefixed_row.score,
        )


def test_ensemble_handles_edge_case_rows_single_class_and_empty_input(
    spark, odd_docs, no_docs, ensemble
):
    scores = rows(score_quality(odd_docs, ensemble), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for (score,) in scores
    )
    single_class_model = train_rule_ensemble(odd_docs, labels(spark, [None, *[1] * 11]))
    assert not single_class_model.weights and single_class_model.intercept > 1
    empty_model = train_rule_ensemble(no_docs, labels(spark, []))
    assert set(rows(score_quality(odd_docs, empty_model), "score")) == {(0.5,)}
    assert rows(score_quality(no_docs, ensemble)) == []


def base_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def entropy(ids):
    return -sum(n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values())


def test_fertility_matches_reference(spark, pieces):
    texts = [
        "a b c a b c d\n \na b\n \na b\na b ",
        "a a a",
        "a a a a",
        "x <y> 😀🦊",
        generate_text(1, 200, "cc"),
    ]
    actual = sorted(measure_fertility(documents(spark, texts), [pieces]).collect())
    assert [row.script for row in actual] == ["LATIN"] * 4 + ["CYRILLIC"]
    for row in actual:
        assert tuple(row)[5:10] == base_counts(row.text)
        ids = pieces.encode(pa.array([row.text]))[0]
        window_ends = [
            *range(ENTROPY_WINDOW_TOKENS, len(ids), ENTROPY_WINDOW_TOKENS),
            len(ids),
        ]
        mean_entropy = np.mean(
            [entropy(ids[:end][-ENTROPY_WINDOW_TOKENS:]) for end in window_ends]
        )
        expected = (
            len(row.text) / len(ids),
            pieces.is_fallback[ids].mean(),
            mean_entropy,
        )
        assert tuple(row.fertility[0])[1:] == pytest.approx(expected)
    assert (
        actual[3].fertility[0].fallback_share
        > 0
        == actual[0].fertility[0].fallback_share
    )


def test_outlier_bounds_use_language_then_fall_back_to_script(spark, pieces):
    baseline_rows = [
        (0, generate_text(seed, 150, lang), lang)
        for lang in ("aa", "cc")
        for seed in range(40)
    ]
    runic_text = " ".join(chr(0x16A0 + n % 70) + chr(0x16A0 + n % 9) for n in range(90))
    case_rows = [
        (1, CORRUPTIONS[1](generate_text("a", 150)), "aa"),
        (2, CORRUPTIONS[1](generate_text("b", 150)), None),
        (3, generate_text("c", 150), "a rare language"),
        (4, runic_text, "aa"),
        (5, runic_text, None),
        (6, generate_text("d", 150).translate(LATIN_TO_GREEK), None),
    ]
    result_df = evaluate_fertility(
        documents(spark, baseline_rows + case_rows[:1] * 60 + case_rows), [pieces]
    )
    actual = rows(result_df, "doc_id", "kept", "outliers")
    expected_kept = {0: True, 1: False, 2: False, 3: True, 4: False, 5: False, 6: True}
    assert {row[:2] for row in actual} == set(expected_kept.items())
    assert all("piece_bpe_32k fallback_share" in row[2] for row in actual[-3:-1])


def test_outliers_match_reference_iqr_bounds(spark, pieces):
    docs_per_lang = {"aa": 40, "bb": 25, "cc": 8}
    texts = [
        (generate_text(n, 40 + 4 * n, lang), lang)
        for lang in docs_per_lang
        for n in range(docs_per_lang[lang])
    ]
    for n, (text, lang) in enumerate(texts[::8]):
        texts.append((CORRUPTIONS[n % 3](text), lang if n % 2 else None))
    docs = documents(spark, [(n, *row) for n, row in enumerate(texts)])
    actual = evaluate_fertility(docs, [pieces]).collect()
    for row in actual:
        peer_groups = [
            [
                peer.fertility[0][1:]
                for peer in actual
                if peer[group_col] == value and not peer.base_failed
            ]
            for group_col, value in (
                ("lang", row.lang or "none"),
                ("script", row.script),
            )
        ]
        low, high = [0.5, 0, 3.5], [8, 0.6, math.inf]
        if eligible_groups := [group for group in peer_groups if len(group) >= 20]:
            q1, median, q3 = np.percentile(
                np.round(eligible_groups[0], 3), [25, 50, 75], axis=0
            )
            low = np.minimum(q1 - 3 * (q3 - q1), median - [0.35, math.inf, 0.5])
            high = np.maximum(q3 + 3 * (q3 - q1), median + [0.35, 0.05, math.inf])
        metrics = np.array(row.fertility[0][1:])
        n_outliers = ((metrics < low) | (metrics > high)).sum()
        assert (len(row.outliers), row.kept) == (
            n_outliers,
            not n_outliers and not row.base_failed,
        )
    assert {row.kept for row in actual if not row.base_failed} == {True, False}


def test_fertility_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, pieces):
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = rows(
        evaluate_fertility(odd_docs, [pieces]), *count_cols, "base_failed", "kept"
    )
    expected_counts = sorted(base_counts(text) for _, text, _ in EDGE_CASE_ROWS)
    assert actual == [
        (*counts, counts[0] < 50, counts[0] >= 50) for counts in expected_counts
    ]
    assert rows(evaluate_fertility(no_docs, [pieces], lang_col=None)) == []
