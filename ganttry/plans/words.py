"""Word frequency and co-occurrence graph queries over the risk descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ganttry.common.ranking import top_n_per_group
from ganttry.common.scaling import spread
from ganttry.common.workspace import new_scratch_path
from ganttry.jobs.risk_search import split_register_sentences
from ganttry.jobs.word_graphs import build_word_graph, compute_word_graph_layout
from ganttry.operators import graph_search, sketches, word_graph, words
from ganttry.operators.cleaning import ALL_AREAS
from ganttry.plans.inputs import read_as_stream, load_stop_words
from ganttry.sources.releases import Release
from ganttry.sources.tables import load
from ganttry.streaming.risks import track_word_pairs, read_word_pair_totals

TEXT = "risk_description"


def _load_word_pairs(spark: SparkSession, folder: str, *by: str) -> DataFrame:
    risks_df = spread(
        load(spark, folder, "risks").dropna(subset=[TEXT, *by]), "risk_id"
    )
    return words.text_pairs(
        risks_df, TEXT, ["risk_id", *by], load_stop_words(spark, folder)
    )


def _edges(spark: SparkSession, folder: str, *by: str) -> DataFrame:
    return word_graph.summed_edges(_load_word_pairs(spark, folder, *by), by)


def _build_pruned_graph(
    spark: SparkSession, folder: str, area: str = ALL_AREAS
) -> Release:
    risks_df = load(spark, folder, "risks")
    output_path = new_scratch_path(spark, "word-graph")
    return build_word_graph(
        risks_df, "risk_id", TEXT, output_path, load_stop_words(spark, folder), area
    )


def risk_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Split each description into numbered sentences."""
    return words.split_sentences(load(spark, folder, "risks"), TEXT, ["risk_id"])


def risk_content_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content words of each sentence that has at least two."""
    sentences_df = split_register_sentences(
        load(spark, folder, "risks"), "risk_id", TEXT
    )
    return words.sentence_words(sentences_df, load_stop_words(spark, folder))


def risk_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences and distinct risks for each content word."""
    vocabulary_df = words.vocabulary(risk_content_words(spark, folder), "risk_id")
    return vocabulary_df.toDF("word", "occurrences", "risk_count", "first_risk_id")


def word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ordered word pairs that co-occur within two positions of each other."""
    return words.count_pairs(_load_word_pairs(spark, folder))


def word_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted edges of the word graph after pruning low-degree nodes."""
    return _build_pruned_graph(spark, folder).table("edges")


def word_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes of the pruned graph, with the values used for plot colour and size."""
    return _build_pruned_graph(spark, folder).table("nodes")


def word_graph_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 2D layout coordinates for each node of the pruned graph."""
    release = compute_word_graph_layout(
        _build_pruned_graph(spark, folder), new_scratch_path(spark, "layout")
    )
    return release.table("nodes").drop("full_degree")


def word_graph_of_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute `word_graph_edges` using only the risks in the North area."""
    return _build_pruned_graph(spark, folder, "North").table("edges")


def word_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words of the unpruned graph by degree."""
    return word_graph.rank_nodes_by_degree(
        word_graph.node_degrees(_edges(spark, folder))
    )


def word_graph_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's pruned word graph edges, with weights summed over both directions."""
    return word_graph.prune_graph(
        _edges(spark, folder, "regions"), by=["regions"]
    ).edges


def region_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 words by degree in each region."""
    degrees_df = word_graph.node_degrees(_edges(spark, folder, "regions"), ["regions"])
    top_words_df = top_n_per_group(
        degrees_df, ["regions"], [desc("degree"), "word"], 20
    )
    return top_words_df.select("regions", "place", "word", "degree")


def word_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of the word graph."""
    return graph_search.connected_components(_edges(spark, folder))


def word_graph_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words in the k-core (k=10), found by pruning until convergence."""
    return graph_search.degree_core(_edges(spark, folder))


def word_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest-path distance, in hops, from 'delay' to each word."""
    return graph_search.hops_from(_edges(spark, folder), "delay")


def word_degrees_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate node degrees, to help choose a degree threshold before building the graph."""
    return sketches.estimate_degrees(_load_word_pairs(spark, folder))


def frequent_word_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts for pairs with a relative frequency of at least 1 in 2,000."""
    return sketches.frequent_pairs(_load_word_pairs(spark, folder), one_in=2000)


def word_pair_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Process all risks as a stream and return the final count of each undirected pair."""
    risks_stream = read_as_stream(spark, folder, "risks")
    output_path = new_scratch_path(spark, "word-pairs")
    track_word_pairs(
        risks_stream, output_path, load_stop_words(spark, folder)
    ).awaitTermination()
    return read_word_pair_totals(spark, output_path)
