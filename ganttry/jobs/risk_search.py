"""Jobs that embed a register's text columns and run similarity search over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from ganttry.common.scaling import spread
from ganttry.functions.core import column
from ganttry.operators.cleaning import require_columns
from ganttry.operators.embedding import LexiconEncoder, TextEncoder, stack_texts
from ganttry.operators.similarity import SentenceSearch
from ganttry.operators.vector_index import PROBES, VectorIndex
from ganttry.operators.words import split_sentences
from ganttry.sources.csv import read_table_or_csv
from ganttry.sources.releases import Release, publish_release

# A DataFrame of (query_id, query_text), or query strings that are assigned ids starting from 0.
Queries = DataFrame | Sequence[str]

_IS_MOSTLY_KOREAN_SQL = (
    r"regexp_count(text, r'\p{IsHangul}+') > regexp_count(text, r'[A-Za-z]+')"
)


def split_register_sentences(
    register: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Split `text_col` into (id_col, sent_no, sentence) rows, partitioned across the cluster."""
    require_columns(register, [id_col, text_col], "register")
    texts = register.select(column(id_col), column(text_col))
    return split_sentences(spread(texts, id_col), text_col, [id_col])


def store_text_vectors(
    register: DataFrame,
    id_col: str,
    text_cols: Sequence[str],
    encoder: LexiconEncoder,
    output_dir: str,
) -> Release:
    """Publish `vectors` (id_col, text_column, known_tokens, text_vector) for each non-null text."""
    texts = stack_texts(spread(register, id_col), id_col, text_cols)
    vectors = encoder.encode(texts, "text", "text_vector", "known_tokens").drop("text")
    return publish_release(register.sparkSession, output_dir, {"vectors": vectors})


def store_vectors_by_language(
    register: DataFrame,
    id_col: str,
    text_cols: Sequence[str],
    encoders: Mapping[str, TextEncoder],
    output_dir: str,
) -> Release:
    """Publish `vectors` (id_col, text_column, lang, text_vector) for each non-null text.

    `encoders` must have an entry for 'en', 'ko' or both. If both are given, texts with more Hangul
    than Latin words use the Korean encoder. Only vectors with the same `lang` are comparable.
    """
    if not encoders or set(encoders) - {"en", "ko"}:
        raise ValueError("encoders must be given for 'en', 'ko' or both")
    detected_lang = expr(f"if({_IS_MOSTLY_KOREAN_SQL}, 'ko', 'en')")
    lang = detected_lang if len(encoders) > 1 else lit(next(iter(encoders)))
    texts = stack_texts(spread(register, id_col), id_col, text_cols).withColumn(
        "lang", lang
    )
    encoded_dfs = [
        encoder.encode(
            texts.filter(col("lang") == lang_code), "text", "text_vector"
        ).drop("text")
        for lang_code, encoder in encoders.items()
    ]
    return publish_release(
        register.sparkSession,
        output_dir,
        {"vectors": reduce(DataFrame.union, encoded_dfs)},
    )


def find_similar_risks(
    spark: SparkSession,
    register: DataFrame | str,
    text_col: str,
    queries: Queries,
    encoder: TextEncoder,
    metric: str = "cosine",
    count: int = 1,
    id_col: str = "risk_id",
) -> DataFrame:
    """Return the `count` most similar risks per query, each with its best-matching sentence.

    `register` is a DataFrame or a CSV path.
    """
    sentences = split_register_sentences(
        read_table_or_csv(spark, register, id_col), id_col, text_col
    )
    search = SentenceSearch(_to_query_df(spark, queries), encoder, metric)
    matches = search.best(sentences.toDF("id", "sent_no", "sentence"), "id", count)
    return matches.select(
        "query_id",
        "place",
        col("id").alias(id_col),
        "sent_no",
        "sentence",
        search.measure,
    )


def build_sentence_index(
    register: DataFrame,
    id_col: str,
    text_col: str,
    encoder: TextEncoder,
    index_dir: str,
) -> None:
    """Index every sentence that has a non-zero vector, and save the index to `index_dir`."""
    sentences = split_register_sentences(register, id_col, text_col).toDF(
        "item", "part", "sentence"
    )
    VectorIndex.build(encoder.encode(sentences, "sentence", "vector")).save(index_dir)


def search_sentence_index(
    spark: SparkSession,
    index_dir: str,
    queries: Queries,
    encoder: TextEncoder,
    count: int = 10,
    num_probes: int = PROBES,
    id_col: str = "risk_id",
) -> DataFrame:
    """Search a saved index and return (query_id, place, id_col, sent_no, distance).

    Increasing `num_probes` improves recall.
    """
    query_vectors = encoder.encode(_to_query_df(spark, queries), "query_text", "vector")
    matches = VectorIndex.load(spark, index_dir).search(
        query_vectors, count, num_probes
    )
    return matches.select(
        "query_id",
        "place",
        col("item").alias(id_col),
        col("part").alias("sent_no"),
        "distance",
    )


def _to_query_df(spark: SparkSession, queries: Queries) -> DataFrame:
    if isinstance(queries, DataFrame):
        return queries
    texts = [queries] if isinstance(queries, str) else queries
    return spark.createDataFrame(
        list(enumerate(texts)), "query_id bigint, query_text string"
    )
