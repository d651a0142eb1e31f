import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ganttry.llm.arrays import counts_to_offsets
from ganttry.llm.deobfuscation import (
    NGRAM_ORDER,
    SYMBOLS,
    CharacterBatch,
    deobfuscate_texts,
)
from ganttry.llm.toxicity import (
    _features,
    _select_cues,
    cross_validate_toxicity,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, rows

# The insults and their obfuscated spellings are synthetic test data.
INSULTS = ["stupid", "idiot", "loser", "worthless", "fool"]
OBFUSCATIONS = {
    "5tup1d": "stupid",
    "1D10T": "idiot",
    "10ser": "loser",
    "worthle$$": "worthless",
    "st*pid": "stupid",
    "s t u p i d": "stupid",
    "i.d.i.o.t": "idiot",
    "l 0 5 3 r": "loser",
    "stuuuuupiiid": "stupid",
    "stuupid": "stupid",
    "fooooool": "fool",
    "f00000l": "fool",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "s t u p i d l o s e r": "stupid loser",
}


def labels(spark, toxic_flags):
    return make_df(spark, "doc_id long, toxic int", enumerate(toxic_flags))


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{generate_text(n, 30)} {INSULTS[n % 5]} {generate_text(-n, 30)}"
        for n in range(100)
    ]
    texts = toxic_texts + [
        generate_text(n, 60) + " well known, in 2024" * (n % 2) for n in range(100, 400)
    ]
    return train_toxicity_model(
        documents(spark, texts), labels(spark, [1] * 100 + [0] * 300)
    )


def test_restores_obfuscated_words(model):
    restored = model.characters.restore(
        pa.array([f"Kalo {text} mi!" for text in OBFUSCATIONS])
    )
    assert restored.to_pylist() == [
        f"kalo {plain} mi!" for plain in OBFUSCATIONS.values()
    ]


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        generate_text("plain"),
        "well-known, in 2024 at $5.10 or 1 3 3 7!",
        "kalo*** mi!!",
        "東京 😀",
        "",
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == texts


def test_viterbi_finds_minimum_cost_path(model):
    char_model = model.characters
    lattice = char_model.lattice(
        CharacterBatch.of(pa.array(["k4l0 m-1-r-3 tuuu 1|1a", "sh*v0 d1n"]))
    )

    def path_cost(arcs):
        symbols = lattice.symbols[list(arcs)]
        decoded = CharacterBatch(None, symbols[symbols >= 0], None)
        return lattice.costs[list(arcs)].sum() + char_model.costs[decoded.grams()].sum()

    best_arcs = char_model.best_arcs(lattice)
    offsets = counts_to_offsets(lattice.lengths)
    assert len(lattice.lengths) == 6
    for start, end in zip(offsets, offsets[1:]):
        paths = product(*(range(*lattice.bounds[i : i + 2]) for i in range(start, end)))
        assert path_cost(best_arcs[start:end]) == pytest.approx(
            min(map(path_cost, paths)), rel=1e-6
        )


def reference_deobfuscate(char_model, text):
    """Run Viterbi decoding over the full text, keeping the lowest-cost path per n-gram context."""
    characters = CharacterBatch.of(pa.array([text]))
    lattice = char_model.lattice(characters)
    arcs_by_position = [
        [(code, symbol, 0)]
        for code, symbol in zip(characters.codes, characters.symbols)
    ]
    arcs = list(zip(lattice.codes, lattice.symbols, lattice.costs))
    for position, start, end in zip(lattice.places, lattice.bounds, lattice.bounds[1:]):
        arcs_by_position[position] = arcs[start:end]
    best = {0: (0.0, "")}
    for candidates in arcs_by_position:
        previous, best = best, {}
        for (context, (cost, decoded)), (code, symbol, arc_cost) in product(
            previous.items(), candidates
        ):
            if symbol >= 0:
                ngram = context * SYMBOLS + symbol
                context = ngram % SYMBOLS ** (NGRAM_ORDER - 1) if symbol else 0
                cost = cost + float(char_model.costs[ngram])
                decoded = decoded + chr(code)
            best[context] = min(
                best.get(context, (math.inf,)), (cost + arc_cost, decoded)
            )
    return min(best.values())[1][:-1]


def test_restored_texts_and_scores_match_python_reference(model):
    spaced_texts = [
        " ".join(f"{generate_text(n, 90)} {INSULTS[n]}".replace(" ", ""))
        for n in range(5)
    ]
    texts = [
        *spaced_texts,
        *(f"{generate_text(text, 9)} {text}, {text} fools" for text in OBFUSCATIONS),
    ]
    expected = [reference_deobfuscate(model.characters, text) for text in texts]
    assert min(map(len, spaced_texts)) > 900
    assert model.characters.restore(pa.array(texts)).to_pylist() == expected
    weights = dict(zip(model.cues, model.weights))
    for text, score in zip(expected, model.predict(pa.array(texts))["score"]):
        feature_counts = Counter(
            feature
            for word in re.findall(r"\w+", text)
            for feature in _features(pa.array([word]))[1]
        )
        weighted_sum = sum(
            weights.get(feature, 0) * math.log2(1 + count)
            for feature, count in feature_counts.items()
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - weighted_sum))
        )


def test_feature_selection_keeps_all_qualifying_features(spark):
    words = " ".join(map("".join, product("abcdefghijklmno", repeat=3)))
    sample_df = make_df(
        spark, "label int, text string", [(1, words)] * 3 + [(0, "fine")] * 30
    )
    assert len(_select_cues(sample_df)[0]) == 15**3


def test_obfuscated_and_plain_insults_score_equally_in_long_texts(model):
    def predict_scores(texts):
        return model.predict(
            pa.array([f"{generate_text('new', 5000)} {text}" for text in texts])
        )["score"]

    assert np.array_equal(
        predict_scores(OBFUSCATIONS), predict_scores(OBFUSCATIONS.values())
    )
    assert (
        predict_scores(OBFUSCATIONS).min()
        > 0.5
        > 10 * predict_scores(["", "k4l0"]).max()
    )


def test_handles_edge_case_rows(spark, model, odd_docs):
    scores = rows(score_toxicity(odd_docs, model), "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.5 for (score,) in scores
    )
    prefixed_df = score_toxicity(odd_docs, model, prefix="toxicity_")
    assert rows(prefixed_df, "toxicity_score", "score") == [
        (*row, "score") for row in scores
    ]
    restored_df = deobfuscate_texts(
        odd_docs.filter("doc_id IN (1, 2, 4)"), model.characters
    )
    assert rows(restored_df, "restored") == [("",), ("",), ("one",)]
    assert not len(
        train_toxicity_model(odd_docs, labels(spark, [None, *[0] * 11])).cues
    )


def test_handles_empty_input(spark, no_docs):
    empty_model = train_toxicity_model(no_docs, labels(spark, []))
    assert empty_model.predict(pa.array(["4ny th1ng", ""]))["score"].tolist() == [
        0.5,
        0.5,
    ]
    assert rows(score_toxicity(no_docs, empty_model)) == []


def test_cross_validation_scores_each_text_once_without_label_leakage(spark):
    toxic_texts = [f"{generate_text(n, 20)} {INSULTS[n % 2]}" for n in range(40)]
    # These synthetic duplicates differ only in case. They must count once and not leak across folds.
    duplicates = [
        f"{word} " * 30 for word in ("zzzzzz", "Zzzzzz", "ZZzzzz", "ZZZzzz", "ZZZZzz")
    ]
    docs_df = documents(
        spark, toxic_texts + duplicates + [generate_text(n, 20) for n in range(40, 160)]
    )
    cv_params = {"toxic_weights": [1.0], "penalties": [1e6, 4.0], "folds": 2}
    metrics_df = cross_validate_toxicity(
        docs_df, labels(spark, [1] * 45 + [0] * 120), **cv_params
    )
    best, worst = metrics_df.collect()
    assert (best.penalty, best.found, best.missed, best.false_alarms) == (4, 40, 1, 0)
    assert best.f1 == pytest.approx(80 / 81) and (worst.found, worst.missed) == (0, 41)


def test_cross_validation_handles_empty_input(spark, no_docs):
    cv_params = {"toxic_weights": [1.0], "penalties": [4.0], "folds": 2}
    metrics_df = cross_validate_toxicity(no_docs, labels(spark, []), **cv_params)
    assert rows(metrics_df) == [(1, 4, 0, 0, 0, None, None)]
