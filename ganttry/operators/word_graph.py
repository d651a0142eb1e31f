"""Undirected word co-occurrence graphs, represented as edge and node DataFrames.

Functions that accept `by` treat each group of those columns as a separate graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ganttry.common.ranking import add_row_numbers
from ganttry.common.scaling import skew_join
from ganttry.common.workspace import stage
from ganttry.operators.words import with_undirected_pair

MIN_DEGREE = 10
NODE_SIZE_PER_DEGREE = 10
EDGE_WIDTH_PER_WEIGHT = 2


class Graph(NamedTuple):
    """A graph with nodes keyed by `word` and edges between `src` and `dst`."""

    nodes: DataFrame
    edges: DataFrame


def summed_edges(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (src, dst, weight) edges, weighted by the pair's count across both directions."""
    return (
        with_undirected_pair(pairs)
        .groupBy(*by, "src", "dst")
        .agg(expr("count(*) AS weight"))
    )


def last_seen_edges(
    pairs: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (src, dst, weight) edges, weighted by the pair's count in its last-seen direction.

    `order` lists the columns that sort the texts. For example, (a, b), (a, b), (b, a) has weight 1.
    """
    sort_key = ", ".join([*order, "sent_no", "pair_no"])
    weight_expr = f"""
        if(max(struct({sort_key}, forward)).forward, count_if(forward), count_if(NOT forward))"""
    return (
        with_undirected_pair(pairs)
        .selectExpr("*", "first_word = src AS forward")
        .groupBy(*by, "src", "dst")
        .agg(expr(f"{weight_expr} AS weight"))
    )


def node_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (word, degree) for each node. Self-loops count twice."""
    endpoints = edges.selectExpr(*by, "explode(array(src, dst)) AS word")
    return endpoints.groupBy(*by, "word").agg(expr("count(*) AS degree"))


def rank_nodes_by_degree(nodes: DataFrame) -> DataFrame:
    """Add `place`, a 1-based global row number ordered by ascending degree and then word."""
    return add_row_numbers(nodes, ["degree", "word"], "place")


def induced_edges(
    edges: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with both endpoints in `nodes`."""
    filtered = edges
    for endpoint in ("src", "dst"):
        filtered = skew_join(
            filtered,
            nodes.selectExpr(*by, f"word AS {endpoint}"),
            [*by, endpoint],
            "left_semi",
        )
    return filtered.selectExpr(*edges.columns)


def prune_graph(
    edges: DataFrame, min_degree: int = MIN_DEGREE, by: Sequence[str] = ()
) -> Graph:
    """Remove nodes below `min_degree` and their edges in one pass. Degrees are not recomputed."""
    edges = stage(edges)
    nodes = stage(node_degrees(edges, by).filter(f"degree >= {int(min_degree)}"))
    return Graph(nodes, induced_edges(edges, nodes, by))


def with_drawing_attributes(pruned_graph: Graph, by: Sequence[str] = ()) -> Graph:
    """Add `full_degree`, `kept_degree` (for colour) and `node_size` to nodes, and `width` to edges.

    Nodes left isolated by pruning are retained with a `kept_degree` of 0.
    """
    remaining_degrees = node_degrees(pruned_graph.edges, by).withColumnRenamed(
        "degree", "kept"
    )
    nodes = pruned_graph.nodes.join(
        remaining_degrees, [*by, "word"], "left"
    ).selectExpr(
        *by,
        "word",
        "degree AS full_degree",
        "nvl(kept, 0) AS kept_degree",
        f"nvl(kept, 0) * {NODE_SIZE_PER_DEGREE} AS node_size",
    )
    return Graph(
        nodes,
        pruned_graph.edges.selectExpr(
            "*", f"weight * {EDGE_WIDTH_PER_WEIGHT} AS width"
        ),
    )
