"""Components, cores and distances in an undirected graph of distinct (src, dst) edges.

Each is a loop of joins without a limit on its length. Every pass is written to the shared folder,
so losing an executor costs at most that pass. A long thin tail would take many more passes over
almost no data, so once the unresolved edges number at most `max_task_edges`, one task finishes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import discard, stage, stage_and_count
from ganttry.operators.word_graph import MIN_DEGREE, induced_edges, node_degrees

MAX_TASK_EDGES = 50_000
LEVELS_PER_TRIM = 8

AdjacencyMap = dict[str | None, set[str]]


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """(word, component, component_size). A component is named after its first word or number.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into whichever
    of itself and its neighbours hashes lowest. That shrinks any graph by a constant factor on
    average, so even one long chain takes only logarithmically many passes.
    """
    edges = stage(edges.select("src", "dst"))
    merges = []
    for step in count():
        choices = _to_bidirectional_edges(edges).selectExpr(
            "src AS word", "explode(array(src, dst)) AS choice"
        )
        leader = expr(f"min(struct(xxhash64({step}, choice), choice)).choice AS leader")
        merges.append(stage(choices.groupBy("word").agg(leader)))
        moved = _replace_with_leaders(
            _replace_with_leaders(edges, "src", merges[-1]), "dst", merges[-1]
        ).where("src != dst")
        ordered = moved.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        earlier, (edges, left) = edges, stage_and_count(ordered.distinct())
        discard(earlier)
        if left <= max_task_edges:
            break
    node_type = edges.schema["src"].dataType.simpleString()
    leaders = _solve_in_single_task(
        _to_bidirectional_edges(edges),
        _local_connected_components,
        f"word {node_type}, leader {node_type}",
    )
    for merge in reversed(merges):
        leaders = stage(_replace_with_leaders(merge, "leader", leaders))
    names = leaders.groupBy("leader").agg(
        expr("min(word) AS component"), expr("count(*) AS component_size")
    )
    return skew_join(leaders, names, ["leader"]).drop("leader")


def degree_core(
    edges: DataFrame, min_degree: int = MIN_DEGREE, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """(word, core_degree) in the largest subgraph whose words all have at least `min_degree`."""
    edges, left = stage_and_count(edges.select("src", "dst"))
    while True:
        before = left
        strong = node_degrees(edges).where(f"degree >= {int(min_degree)}")
        earlier, (edges, left) = edges, stage_and_count(induced_edges(edges, strong))
        discard(earlier)
        if left == before:
            return node_degrees(edges).toDF("word", "core_degree")
        if left <= max_task_edges:
            peel = partial(_local_k_core, min_degree=min_degree)
            return _solve_in_single_task(
                _to_bidirectional_edges(edges), peel, "word string, core_degree bigint"
            )


def hops_from(
    edges: DataFrame, start: str, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """(word, hops, via) for the words connected to `start`, by breadth-first search.

    `via` is the first of a word's neighbours that are one hop closer.
    """
    arcs = _to_bidirectional_edges(stage(edges.select("src", "dst")))
    origin = arcs.where(col("src") == start).limit(1)
    level, found = stage_and_count(
        origin.selectExpr("src AS word", "0 AS hops", "string(NULL) AS via")
    )
    earlier, reached = level, [level]
    for hops in count(1):
        if hops % LEVELS_PER_TRIM == 0:
            reached = [stage(reduce(DataFrame.union, reached))]
            known = reached[0].selectExpr("word AS dst")
            arcs, left = stage_and_count(skew_join(arcs, known, ["dst"], "left_anti"))
            if left + found <= 2 * max_task_edges:
                seeded = arcs.unionByName(
                    level.selectExpr("string(NULL) AS src", "word AS dst")
                )
                search = partial(_local_bfs, first=hops)
                reached.append(
                    _solve_in_single_task(
                        seeded, search, "word string, hops int, via string"
                    )
                )
                break
        # In an undirected graph, a level's neighbours are new or lie in the last two levels.
        neighbours = (
            skew_join(arcs, level.selectExpr("word AS src"), ["src"], "left_semi")
            .groupBy(expr("dst AS word"))
            .agg(expr(f"{hops} AS hops"), expr("min(src) AS via"))
        )
        fresh = neighbours.join(earlier.union(level), "word", "left_anti")
        earlier, (level, found) = level, stage_and_count(fresh)
        if not found:
            break
        reached.append(level)
    return reduce(DataFrame.union, reached)


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Every edge in both directions."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def _replace_with_leaders(frame: DataFrame, name: str, leaders: DataFrame) -> DataFrame:
    """Replace the words in column `name` by their leaders, where they have one."""
    renaming = leaders.selectExpr(f"word AS {name}", "leader AS _leader")
    joined = skew_join(frame, renaming, [name], "left")
    return joined.withColumn(name, coalesce("_leader", name)).drop("_leader")


def _solve_in_single_task(
    arcs: DataFrame, solve: Callable[[AdjacencyMap], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `solve` to `arcs`, which the caller has counted and found few."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours: AdjacencyMap = defaultdict(set)
        for batch in batches:
            for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
                neighbours[src].add(dst)
        if rows := list(solve(neighbours)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return arcs.coalesce(1).mapInArrow(finish, fields)


def _local_connected_components(neighbours: AdjacencyMap) -> Iterable[tuple]:
    leaders: dict[str, str] = {}
    for leader in neighbours:
        pending = [leader]
        while pending:
            word = pending.pop()
            if word not in leaders:
                leaders[word] = leader
                pending.extend(neighbours[word])
    return leaders.items()


def _local_k_core(neighbours: AdjacencyMap, min_degree: int) -> Iterable[tuple]:
    degrees = {
        word: len(others) + (word in others) for word, others in neighbours.items()
    }
    weak = [word for word, degree in degrees.items() if degree < min_degree]
    while weak:
        word = weak.pop()
        del degrees[word]
        for other in neighbours[word] & degrees.keys():
            degrees[other] -= 1
            if degrees[other] == min_degree - 1:
                weak.append(other)
    return degrees.items()


def _local_bfs(neighbours: AdjacencyMap, first: int) -> Iterable[tuple]:
    """Continue a search whose last level is listed under None."""
    found: dict[str, tuple] = {}
    level = neighbours[None]
    for hops in count(first):
        # Later entries win, which leaves each word with its first neighbour.
        steps = (
            (word, via)
            for via in sorted(level, reverse=True)
            for word in neighbours[via]
        )
        level = {word: (word, hops, via) for word, via in steps if word not in found}
        if not level:
            return found.values()
        found.update(level)
