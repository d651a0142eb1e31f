import corpus_pipeline
from ganttry.common.workspace import stage
from ganttry.llm.piece_lattice import PieceVocabulary
from ganttry.llm.piece_sampling import decode_pieces
from ganttry.llm.queries import PIECE_MODEL
from ganttry.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, rows

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 20)
CLEAN_DOCS = [
    (100 + n, generate_text(f"clean {n}", 60, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 10)
]
DIRTY_DOCS = [
    (20, f"{generate_text(20)}\n{PASSAGE}", "aa"),
    (21, f"{PASSAGE}\n{generate_text(21)}", "aa"),
    (22, f"{CLEAN_DOCS[0][1]} ending", "aa"),
    (23, f"{generate_text(23)} {QUESTION} {generate_text(24)}", "aa"),
]


def write_benchmark(spark, data_dir):
    items = make_df(spark, "item_id long, text string", [(1, QUESTION)])
    items.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_removes_expected_rows(spark, output):
    write_benchmark(spark, output)
    docs = stage(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + DIRTY_DOCS + CLEAN_DOCS)
        )
    )
    removed_ids = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        filtered_docs = stage(transform(spark, docs, output))
        assert filtered_docs.schema == docs.schema
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in rows(
                    docs.select("doc_id").exceptAll(filtered_docs.select("doc_id"))
                )
            ]
        )
        docs = filtered_docs
    assert removed_ids == [[None, 1, 2, 3, 5], [9], [7, 100], [23]]
    assert rows(docs.filter("doc_id = 21"), "text", "n_chars", "key") == [
        (generate_text(21), len(generate_text(21)), "key")
    ]
    encoded = corpus_pipeline.encode_pieces(spark, docs, output).filter("sample_no = 1")
    decoded = decode_pieces(
        encoded, PieceVocabulary.load(resolve_tokenizer_path(PIECE_MODEL))
    )
    assert rows(decoded, "doc_id", "text") == rows(docs, "doc_id", "text")


def test_handles_empty_corpus(spark, no_docs, output):
    write_benchmark(spark, output)
    no_docs.write.parquet(f"{output}/documents.parquet")
    result = corpus_pipeline.run(spark, output)
    assert "ids" in result.columns and rows(result) == []
