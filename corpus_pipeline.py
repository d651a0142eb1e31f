"""Corpus pipeline from raw documents to sampled token ids: filter, deduplicate, decontaminate, encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. All but the last
preserve the schema of `docs`, including any extra columns. Every stage processes texts without
truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ganttry.common.workspace import discard, stage
from ganttry.llm.decontamination import drop_contaminated, find_contamination
from ganttry.llm.jaccard_join import drop_near_duplicates
from ganttry.llm.language_id import filter_by_language, train_language_model
from ganttry.llm.line_dedup import remove_duplicate_blocks
from ganttry.llm.piece_lattice import PieceVocabulary
from ganttry.llm.piece_sampling import sample_segmentations
from ganttry.llm.queries import PIECE_MODEL, load_documents
from ganttry.llm.tasks import temp_column_name
from ganttry.llm.vocabularies import resolve_tokenizer_path
from ganttry.sources.tables import load_raw_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one of the corpus's labelled languages.

    Texts that are null, empty or have no letters are dropped. If no row has both a language label
    and a letter, all rows are kept. Duplicate rows count once in training and are kept or dropped
    together.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks that appear in earlier documents, and drop documents left blank as a result.

    Texts that were already null or blank are kept. Documents are ordered by id, nulls last, with
    ties broken by text hash, so duplicate rows do not remove each other's blocks.
    """
    removed_count_col = temp_column_name()
    is_modified = col(removed_count_col) > 0
    cleaned_df = remove_duplicate_blocks(docs, count_col=removed_count_col).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.drop(removed_count_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Duplicate rows are reduced to one copy. Null and empty texts are never clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_contamination(docs, load_raw_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of every document.

    A null or empty text yields one row without token ids. Duplicate rows yield identical samples.
    """
    return sample_segmentations(
        docs, PieceVocabulary.load(resolve_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = load_documents(spark, sf_dir)
    staged_dfs = []
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
        discard(*staged_dfs)
        staged_dfs = [docs]
    return docs
