import random
from collections import Counter

import pytest

from ganttry.jobs.word_graphs import build_word_graph
from ganttry.operators import graph_search, sketches, word_graph, words
from tests.brute_force import words as brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    get_physical_plan,
    rows,
)


@pytest.fixture(scope="module")
def register(spark):
    records = [
        (1, "North", "<p>Crane delay must impact budget.</p>"),
        (2, "North", "Crane delay. Delay crane."),
        (3, "South", "The 2 cost-overrun risk risk."),
        (4, "South", "Flood about flood."),
        (5, "South", None),
    ]
    return make_df(spark, "id long, regions string, text string", records)


@pytest.fixture(scope="module")
def tangle():
    """Return the edge list of an undirected test graph.

    The graph has a dense cluster extended by a strip of triangles and a long path, a
    disconnected path, and an isolated node with a self-loop.
    """
    rng = random.Random(0)
    edges = [(f"n{rng.randrange(12)}", f"n{rng.randrange(12)}") for _ in range(60)]
    edges += [(f"n{n}", f"n{n + step}") for n in range(10, 18) for step in (1, 2)]
    edges += [(f"n{n}", f"n{n + 1}") for n in range(19, 25)]
    edges += [(f"m{n}", f"m{n + 1}") for n in range(20)] + [("loop", "loop")]
    return sorted({tuple(sorted(edge)) for edge in edges})


@pytest.mark.parametrize(("weight", "crane_delay"), [("last", 1), ("sum", 3)])
def test_edge_weights(register, output, weight, crane_delay):
    graph = build_word_graph(
        register, "id", "text", output, min_degree=0, weight=weight
    )
    assert rows(graph.table("edges"), "src", "dst", "weight") == [
        ("budget", "delay", 1),
        ("costoverrun", "risk", 2),
        ("crane", "delay", crane_delay),
        ("crane", "impact", 1),
        ("delay", "impact", 1),
        ("flood", "flood", 1),
    ]


def test_node_is_retained_when_its_neighbours_are_pruned(register, output):
    graph = build_word_graph(register, "id", "text", output, area="North", min_degree=3)
    assert rows(graph.table("nodes")) == [("delay", 3, 0, 0)]
    assert rows(graph.table("edges")) == []


def test_text_pairs_respect_window_size_and_min_sentence_length(spark):
    texts_df = make_df(spark, "id long, text string", [(1, "a b c d e. x y z. p q")])
    rules = words.WordRules(min_word_length=0, min_sentence_length=3, window=3)
    pairs_df = words.text_pairs(texts_df, "text", ["id"], [], rules)
    sorted_pairs = rows(pairs_df, "sent_no", "pair_no", "first_word", "second_word")
    assert [
        a + b for _, _, a, b in sorted_pairs
    ] == "ab ac ad bc bd be xy xz yz".split()


def test_text_pairs_plan_has_no_python_udf_or_shuffle(register):
    plan = get_physical_plan(words.text_pairs(register, "text", ["id"]))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_stop_word_anti_join_matches_inlined_filter(spark, register):
    stop_words_df = make_df(spark, "word string", [("about",), ("crane",)])
    sentences_df = words.split_sentences(register, "text", ["id"])
    joined_df = words.sentence_words(sentences_df, stop_words_df, max_inlined=1)
    assert "LeftAnti" in get_physical_plan(joined_df)
    assert rows(joined_df) == rows(words.sentence_words(sentences_df, stop_words_df))


def test_self_loop_adds_two_to_node_degree(spark):
    edges_df = make_df(spark, "src string, dst string", [("a", "a"), ("a", "b")])
    ranked_df = word_graph.rank_nodes_by_degree(word_graph.node_degrees(edges_df))
    assert rows(ranked_df) == [("a", 3, 2), ("b", 1, 1)]


@pytest.mark.parametrize("max_task_edges", [0, 1000])
@pytest.mark.parametrize(
    ("search", "expected", "arguments"),
    [
        (graph_search.connected_components, brute_force.components_of, ()),
        (graph_search.degree_core, brute_force.core_of, (3,)),
        (graph_search.hops_from, brute_force.hops_of, ("n0",)),
    ],
)
def test_graph_searches_match_brute_force(
    spark, tangle, search, expected, arguments, max_task_edges
):
    edges_df = make_df(spark, "src string, dst string", tangle)
    result_df = search(edges_df, *arguments, max_task_edges=max_task_edges)
    assert_same_rows(collect_dicts(result_df), list(expected(tangle, *arguments)))


def test_graph_searches_return_no_rows_for_empty_graph(spark):
    edges_df = make_df(spark, "src string, dst string", [])
    assert rows(graph_search.connected_components(edges_df)) == []
    assert rows(graph_search.degree_core(edges_df)) == []
    assert rows(graph_search.hops_from(edges_df, "absent")) == []


def test_frequent_pairs_error_bounds_hold_when_sketch_capacity_is_exceeded(spark):
    rng = random.Random(0)
    pairs = [("a", f"w{int(rng.paretovariate(0.4))}") for _ in range(60_000)]
    pairs_df = make_df(
        spark, "first_word string, second_word string", pairs
    ).repartition(2)
    estimates = dict(
        rows(sketches.frequent_pairs(pairs_df, one_in=50), "dst", "count_estimate")
    )
    exact_counts = Counter(word for _, word in pairs)
    assert {word for word, count in exact_counts.items() if count >= 1200} <= set(
        estimates
    )
    assert all(
        600 <= estimates[word] < exact_counts[word] < estimates[word] + 600
        for word in estimates
    )
