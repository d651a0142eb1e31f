from itertools import product

import pytest

from ganttry.operators.graph_layout import compute_layout
from ganttry.operators.word_graph import Graph
from tests.brute_force.words import compute_layout_stress
from tests.support import collect_dicts, make_df, rows


def make_graph(spark, words, edges, partitions=1):
    nodes_df = make_df(spark, "word string", [[word] for word in words])
    edges_df = make_df(spark, "src string, dst string, weight long", edges)
    return Graph(nodes_df, edges_df.repartition(partitions))


def test_disconnected_graph_layout_with_few_pivots_is_accurate_and_partition_independent(
    spark,
):
    grid_edges = [(f"{x}{y}", f"{x + 1}{y}") for x, y in product(range(3), range(4))]
    edges = [
        (src[::step], dst[::step], 2) for src, dst in grid_edges for step in (1, -1)
    ]
    edges += [("a", "b", 3), ("b", "c", 4), ("a", "c", 50), ("loop", "loop", 1)]
    words = sorted({"alone", *(word for edge in edges for word in edge[:2])})
    graph = make_graph(spark, words, edges)
    layout_df = compute_layout(graph, pivots=8)
    assert (
        compute_layout_stress(collect_dicts(layout_df), collect_dicts(graph.edges))
        < 0.04
    )
    points = {word: complex(x, y) for word, x, y in rows(layout_df)}
    assert len(set(points.values())) == len(words)
    ratio = abs(points["a"] - points["c"]) / abs(points["a"] - points["b"])
    assert ratio == pytest.approx(7 / 3, rel=0.01)
    assert rows(compute_layout(make_graph(spark, words, edges, 3), pivots=8)) == rows(
        layout_df
    )


@pytest.mark.parametrize("words", [[], ["only"]])
def test_handles_graph_without_edges(spark, words):
    assert rows(compute_layout(make_graph(spark, words, []))) == [
        (word, 0, 0) for word in words
    ]
