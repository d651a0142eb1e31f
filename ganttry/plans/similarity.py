"""Text embedding and similarity search queries over risks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.scaling import spread
from ganttry.common.workspace import new_scratch_path
from ganttry.jobs import risk_search
from ganttry.jobs.risk_models import RISK_FEATURES
from ganttry.operators.similarity import SentenceSearch
from ganttry.operators.vector_index import nearest_neighbours
from ganttry.plans.inputs import read_as_stream, load_lexicon_encoder
from ganttry.sources.tables import load
from ganttry.streaming.risks import best_matches, track_best_matches

TEXT = "risk_description"


def _search_similar_risks(
    spark: SparkSession, folder: str, metric: str, count: int
) -> DataFrame:
    risks_df = load(spark, folder, "risks")
    queries_df = load(spark, folder, "risk_queries")
    encoder = load_lexicon_encoder(spark, folder)
    return risk_search.find_similar_risks(
        spark, risks_df, TEXT, queries_df, encoder, metric, count
    )


def _load_risk_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return risk_search.split_register_sentences(
        load(spark, folder, "risks"), "risk_id", TEXT
    )


def _build_sentence_search(
    spark: SparkSession, folder: str, metric: str
) -> SentenceSearch:
    queries_df = load(spark, folder, "risk_queries")
    encoder = load_lexicon_encoder(spark, folder)
    return SentenceSearch(queries_df, encoder, metric)


def risk_text_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the three text columns of each risk and return the stored vectors."""
    release = risk_search.store_text_vectors(
        load(spark, folder, "risks"),
        "risk_id",
        RISK_FEATURES.texts,
        load_lexicon_encoder(spark, folder),
        new_scratch_path(spark, "text-vectors"),
    )
    return release.table("vectors")


def similar_risk_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sentence with the smallest cosine distance to each query."""
    return _search_similar_risks(spark, folder, "cosine", 1).drop("place")


def similar_risk_dot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sentence with the largest positive dot product with each query."""
    return _search_similar_risks(spark, folder, "dot", 1).drop("place")


def similar_risks_top_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most similar risks for each query, with their ratings."""
    ratings_df = load(spark, folder, "risks").select("risk_id", "risk_rating")
    matches_df = _search_similar_risks(spark, folder, "cosine", 10).join(
        ratings_df, "risk_id"
    )
    return matches_df.select(
        "query_id", "place", "risk_id", "sent_no", "distance", "risk_rating"
    )


def sentence_distance_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-sentence cosine distances for each risk and query."""
    return _build_sentence_search(spark, folder, "cosine").score_lists(
        _load_risk_sentences(spark, folder), "risk_id"
    )


def sentence_dot_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-sentence dot products for each risk and query; overlong sentences score -999."""
    return _build_sentence_search(spark, folder, "dot").score_lists(
        _load_risk_sentences(spark, folder), "risk_id"
    )


def related_risk_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sentences within a cosine distance of 0.15 of each query, with no top-k limit."""
    return _build_sentence_search(spark, folder, "cosine").scores(
        _load_risk_sentences(spark, folder), limit=0.15
    )


def similar_risks_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save a sentence index, then return ten approximate nearest risks per query."""
    risks_df = load(spark, folder, "risks")
    queries_df = load(spark, folder, "risk_queries")
    encoder = load_lexicon_encoder(spark, folder)
    index_path = new_scratch_path(spark, "sentence-index")
    risk_search.build_sentence_index(risks_df, "risk_id", TEXT, encoder, index_path)
    return risk_search.search_sentence_index(
        spark, index_path, queries_df, encoder, count=10
    )


def risk_nearest_neighbour(spark: SparkSession, folder: str) -> DataFrame:
    """Return a nearest neighbour for each risk, as a candidate for deduplication."""
    risks_df = spread(
        load(spark, folder, "risks").selectExpr("risk_id AS item", TEXT), "item"
    )
    vectors_df = load_lexicon_encoder(spark, folder).encode(risks_df, TEXT, "vector")
    return nearest_neighbours(vectors_df).toDF("risk_id", "neighbour_id", "distance")


def similar_risk_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process all risks as a stream and return the final best match for each query."""
    risks_stream = read_as_stream(spark, folder, "risks")
    queries_df = load(spark, folder, "risk_queries")
    output_path = new_scratch_path(spark, "best-matches")
    track_best_matches(
        risks_stream, queries_df, load_lexicon_encoder(spark, folder), output_path
    ).awaitTermination()
    matches_df = best_matches(spark, output_path)
    return matches_df.select("query_id", "risk_id", "sent_no", "distance", "compared")
