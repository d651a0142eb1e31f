"""Test the built-in corpus queries against the sample tables."""

import hashlib
import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ganttry.llm import queries, queries_sql
from ganttry.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import lower_ascii, split_words
from tests.llm.test_byte_bpe import library
from tests.llm.test_quality import base_counts


@pytest.fixture(scope="module")
def result_of(spark, sample_folder):
    """Look up a query's result joined to the documents and labels. Three queries run at a time."""
    docs = pd.read_parquet(f"{sample_folder}/documents.parquet").rename(
        columns={"text": "original"}
    )
    docs = docs.merge(pd.read_parquet(f"{sample_folder}/labels.parquet"), how="left")
    docs["draw"] = [zlib.crc32(str(doc_id).encode()) for doc_id in docs.doc_id]

    def run_query(query):
        result = query(spark, sample_folder).toArrow().to_pandas()
        assert set(result.doc_id) == set(docs.doc_id)
        return result.merge(docs, on="doc_id").sort_values("doc_id")

    pool = ThreadPoolExecutor(3)
    futures = {query: pool.submit(run_query, query) for query in queries.ALL_QUERIES}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    result_of, sample_folder
):
    items = pd.read_parquet(f"{sample_folder}/benchmark.parquet").text.str.casefold()
    result = result_of(queries.benchmark_leaks)
    expected = [
        any(item in text for item in items) for text in result.original.str.casefold()
    ]
    assert any(expected) and result.contaminated.tolist() == expected


def test_context_mixing_compresses_held_out_prose_better_than_deflate(result_of):
    result = result_of(queries.context_mixing_scores)
    assert result.held_out.equals(result.draw % 7 == 2)
    doc_tokens = result.original.map(
        lambda text: [*split_words(lower_ascii(text)), None]
    )
    counts = Counter(
        token for tokens in doc_tokens[~result.held_out] for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    expected = [
        sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        for tokens in doc_tokens
    ]
    assert result.base_score.tolist() == pytest.approx(expected)
    held_out_prose = result[result.held_out & (result.quality == 1)]
    prose_bytes = "".join(held_out_prose.original).encode()
    assert -held_out_prose.score.sum() / math.log10(2) < 0.75 * 8 * len(
        zlib.compress(prose_bytes, 9)
    )


def test_packed_files_match_tokenizer_output(result_of):
    result = result_of(queries.packed_token_ids)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_VOCABULARY))
    encodings = tokenizer.encode_batch_fast(
        result.original.tolist(), add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    assert result.ids_crc32.tolist() == list(map(zlib.crc32, ids))
    assert result.n_tokens.tolist() == list(map(len, ids))
    assert result.start.equals(result.n_tokens.cumsum() - result.n_tokens)


def test_identifies_language_of_held_out_documents(result_of):
    result = result_of(queries.document_languages)
    assert result.held_out.equals(result.draw % 5 == 0)
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_predicts_held_out_labels(result_of, query, label, folds, fold):
    result = result_of(query)
    assert (
        result.held_out.equals(result.draw % folds == fold)
        and result.score.between(0, 1).all()
    )
    test_set = result[result.held_out].dropna(subset=label)
    is_correct = test_set.predicted == test_set[label]
    assert (
        is_correct.mean() >= 0.97
        and is_correct.groupby(test_set[label]).mean().min() >= 0.8
    )


def test_near_duplicates_match_sql_reference(result_of, sample_folder):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = conn.sql(queries_sql.NEAR_DUPLICATES_SQL).order("doc_id").df()
    assert np.array_equal(
        result_of(queries.near_duplicates)[expected.columns], expected
    )


def test_fertility_filter_keeps_prose_and_rejects_low_quality_text(result_of):
    result = result_of(queries.fertility_verdicts)
    counts = result[
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ]
    assert np.array_equal(counts, list(map(base_counts, result.original)))
    keep_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rate[1] >= 0.99
        and keep_rate[0] <= 0.1
        and not result.kept[result.base_failed].any()
    )


def test_sampled_segmentations_are_distinct_and_round_trip(result_of):
    result = result_of(queries.sampled_segmentations)
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert (
        model.decode([ids.tolist() for ids in result.ids]) == result.original.tolist()
    )
    assert (
        not result.assign(ids=result.ids.map(bytes)).duplicated(["doc_id", "ids"]).any()
    )


def test_line_dedup_empties_duplicate_documents_but_preserves_every_distinct_line(
    result_of,
):
    result = result_of(queries.deduplicated_lines)
    before, after = (result[column].str.split("\n") for column in ("original", "text"))
    assert set(after.explode()) - {""} == set(before.explode()) - {""}
    assert set(result.text[result.original.duplicated()]) == {""}
    passages = after.map(set).explode().loc[lambda lines: lines.str.count(" ") >= 50]
    assert not passages.duplicated().any()


def test_byte_bpe_ids_match_reference_library_and_round_trip(result_of):
    result = result_of(queries.byte_bpe_round_trip)
    ids = [np.array(library().encode_ordinary(text), "<u4") for text in result.original]
    assert result.n_tokens.tolist() == list(map(len, ids))
    for name, values in {
        "ids": ids,
        "decoded": result.original.str.encode("utf-8"),
    }.items():
        assert result[f"{name}_sha256"].tolist() == [
            hashlib.sha256(v).hexdigest() for v in values
        ]
