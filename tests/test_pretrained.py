import numpy as np
import pytest

from ganttry.jobs.risk_search import store_vectors_by_language
from ganttry.models.pretrained import onnx_model_loader
from ganttry.operators.embedding import PretrainedEncoder
from ganttry.sources.tables import load
from tests.brute_force import Tables
from tests.brute_force.similarity import TEXT_COLUMNS, lookup_word_vectors
from tests.brute_force.words import tokenize
from tests.stand_in_encoder import write_stub_model
from tests.support import rows


def test_onnx_embeddings_are_mean_pooled_over_all_tokens(spark, sample_folder, output):
    write_stub_model(spark, load(spark, sample_folder, "lexicon"), f"{output}/model")
    encoders = dict.fromkeys(
        ["en", "ko"], PretrainedEncoder(onnx_model_loader(spark, f"{output}/model"))
    )
    risks_df = load(spark, sample_folder, "risks")
    release = store_vectors_by_language(
        risks_df, "risk_id", TEXT_COLUMNS, encoders, f"{output}/vectors"
    )
    tables = Tables(sample_folder)
    texts = {
        (risk["risk_id"], name): risk[name]
        for risk in tables["risks"]
        for name in TEXT_COLUMNS
    }
    result = rows(release.table("vectors"))
    assert [row[:2] for row in result] == sorted(
        key for key in texts if texts[key] is not None
    )
    assert {row[2] for row in result} == {"en", "ko"}
    assert max(len(tokenize(text or "")) for text in texts.values()) > 128
    for *key, _, vector in result:
        text = texts[tuple(key)]
        vector_sum = sum(lookup_word_vectors(tables, text), np.zeros(len(vector)))
        assert vector == pytest.approx(
            vector_sum / max(len(tokenize(text)), 1), abs=1e-5
        )
