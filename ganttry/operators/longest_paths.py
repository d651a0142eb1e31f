"""Longest paths in task networks, including networks too large for a single Spark task.

A large network is first contracted (after Miller and Reif, 1985). Each iteration removes an
independent set of low-degree tasks and links their predecessors directly to their successors. A
chain loses a third of its tasks per iteration, regardless of row order. The remaining core is
scheduled by partition, then the removed tasks get their times from their neighbours, in reverse
order of removal.

During contraction, a network is a single edge list of links `(file_id, source, target, gap)`. A
null source is the file's virtual start node and a null target is its virtual end node. Every task
is linked to both.
"""

from __future__ import annotations

from functools import reduce
from graphlib import CycleError, TopologicalSorter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when, xxhash64

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import discard, stage, stage_and_count

# Only tasks with at most this many links to other tasks are contracted, to bound the links added.
MAX_BYPASSED_LINKS = 8

_TASK = ["file_id", "task_id"]
_LINK = ["file_id", "source", "target"]
_PART_SCHEMA = (
    "file_id bigint, part bigint, task_id bigint, least double, length double"
)


def longest_paths(tasks: DataFrame, gaps: DataFrame, max_rows: int) -> DataFrame:
    """Compute the longest path to each task (`start`) and from it to the end (`tail`).

    `tasks` has one row per `file_id` and `task_id`, with its `hours` and its `part`, a partition
    that fits in one Spark task. `gaps` holds the minimum hours between the starts of a `source` and
    a `target`. Where possible, networks are contracted to at most `max_rows` tasks and links.
    Tasks in a cycle get nulls, and the other times in their file are then invalid. The result is
    a staged table.
    """
    links, link_count = stage_and_count(
        _deduplicate_links(
            gaps.select(*_LINK, "gap")
            .union(tasks.selectExpr("file_id", "NULL", "task_id", "0D"))
            .union(tasks.selectExpr("file_id", "task_id", "NULL", "hours"))
        )
    )
    layers = []
    # Enough iterations to contract any chain. A network needing more only shrinks at its periphery.
    for seed in range(2 * link_count.bit_length()):
        if _sizes(links).filter(col("size") > max_rows).isEmpty():
            break
        layer, layer_size = _find_independent_set(links, seed)
        if not layer_size:
            discard(layer)
            break
        layers.append(layer)
        prev_links = links
        links = stage(_bypass(links, layer))
        discard(prev_links)
    times = _schedule_core(tasks, links, max_rows)
    discard(links)
    for layer in reversed(layers):
        prev_times = times
        times = stage(times.unionByName(_schedule_contracted_layer(layer, times)))
        discard(prev_times, layer)
    return times


def topological_link_order(
    nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return link indices in topological order of their sources. Raise `CycleError` on a cycle."""
    sorter = TopologicalSorter(dict.fromkeys(range(nodes), ()))
    for source, target in zip(sources.tolist(), targets.tolist()):
        sorter.add(target, source)
    return np.argsort(np.argsort(list(sorter.static_order()))[sources])


def longest_paths_in_order(
    lower_bounds: np.ndarray, sources: np.ndarray, targets: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the longest path length to each node. Links must be in topological order."""
    lengths = lower_bounds.tolist()
    for source, target, gap in zip(sources.tolist(), targets.tolist(), gaps.tolist()):
        lengths[target] = max(lengths[target], lengths[source] + gap)
    return np.array(lengths, float)


def _deduplicate_links(links: DataFrame) -> DataFrame:
    """Keep the largest gap per source and target. A null gap is a tombstone that drops the link."""
    max_gap = expr("if(count(gap) = count(*), max(gap), NULL) AS gap")
    return links.groupBy(*_LINK).agg(max_gap).filter("gap IS NOT NULL")


def _sizes(links: DataFrame) -> DataFrame:
    """Return the combined number of tasks and task-to-task links in each file."""
    return links.groupBy("file_id").agg(F.count("target").alias("size"))


def _find_independent_set(links: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return an independent set of low-degree tasks, with their `ins` and `outs`, and its size.

    Each candidate is hashed with `seed` and excluded if a neighbouring candidate has a lower hash.
    """
    unpivot_expr = "stack(2, target, source, true, source, target, false) AS (task_id, other, is_in)"
    endpoints = links.selectExpr("file_id", unpivot_expr, "gap").filter(
        "task_id IS NOT NULL"
    )
    degrees = stage(endpoints.groupBy(*_TASK).agg(F.count("other").alias("links")))
    low_degree_tasks = degrees.filter(col("links") <= MAX_BYPASSED_LINKS).select(*_TASK)
    candidates = stage(
        skew_join(endpoints, low_degree_tasks, _TASK, "left_semi", degrees)
        .groupBy(*_TASK)
        .agg(
            expr("collect_list(if(is_in, struct(other, gap), NULL)) AS ins"),
            expr("collect_list(if(is_in, NULL, struct(other, gap))) AS outs"),
        )
        .filter("NOT exists(ins, link -> link.other <=> task_id)")
    )
    task_rank, neighbour_rank = (
        array(xxhash64(lit(seed), name), name) for name in ("task_id", "other")
    )
    excluded = (
        candidates.selectExpr(*_TASK, "explode(concat(ins.other, outs.other)) AS other")
        .filter(col("other").isNotNull() & (task_rank < neighbour_rank))
        .selectExpr("file_id", "other AS task_id")
        .distinct()
    )
    layer_and_size = stage_and_count(candidates.join(excluded, _TASK, "left_anti"))
    discard(degrees, candidates)
    return layer_and_size


def _bypass(links: DataFrame, layer: DataFrame) -> DataFrame:
    """Replace the links of each task in `layer` with shortcuts from predecessors to successors."""
    shortcuts = (
        layer.selectExpr("file_id", "explode(ins) AS before", "outs")
        .selectExpr("file_id", "before", "explode(outs) AS after")
        .filter("before.other IS NOT NULL OR after.other IS NOT NULL")
        .selectExpr("file_id", "before.other", "after.other", "before.gap + after.gap")
    )
    return _deduplicate_links(
        links.union(shortcuts)
        .union(layer.selectExpr("file_id", "explode(ins.other)", "task_id", "NULL"))
        .union(layer.selectExpr("file_id", "task_id", "explode(outs.other)", "NULL"))
    )


def _schedule_contracted_layer(layer: DataFrame, times: DataFrame) -> DataFrame:
    """Compute the times of contracted tasks from the `times` of their former neighbours."""
    endpoints = layer.selectExpr(
        *_TASK, "stack(2, true, ins, false, outs) AS (is_in, links)"
    )
    endpoints = endpoints.selectExpr(*_TASK, "is_in", "inline(links)")
    neighbour_times = times.withColumnRenamed("task_id", "other")
    task_links = skew_join(
        endpoints.filter("other IS NOT NULL"), neighbour_times, ["file_id", "other"]
    )
    virtual_links = endpoints.filter("other IS NULL").selectExpr(
        "*", "0D AS start", "0D AS tail"
    )
    return (
        task_links.unionByName(virtual_links)
        .groupBy(*_TASK)
        .agg(
            expr("max(if(is_in, start + gap, NULL)) AS start"),
            expr("max(if(is_in, NULL, tail + gap)) AS tail"),
        )
    )


def _schedule_core(tasks: DataFrame, links: DataFrame, max_rows: int) -> DataFrame:
    """Compute times for the uncontracted tasks. A file within `max_rows` uses one partition."""
    sizes = stage(_sizes(links))
    start_links = links.filter("source IS NULL").selectExpr(
        "file_id", "target AS task_id", "gap AS start"
    )
    tails = links.filter("target IS NULL").selectExpr(
        "file_id", "source AS task_id", "gap AS tail"
    )
    core_tasks = start_links.join(tails, _TASK).join(
        tasks.select(*_TASK, "part"), _TASK
    )
    partition_id = when(col("size") > max_rows, col("part")).otherwise(0)
    nodes, node_count = stage_and_count(
        skew_join(core_tasks, sizes, ["file_id"]).withColumn("part", partition_id)
    )
    links = links.dropna()
    for endpoint in ("source", "target"):
        partitions = nodes.selectExpr(
            "file_id", f"task_id AS {endpoint}", f"part AS {endpoint}_part"
        )
        links = skew_join(links, partitions, ["file_id", endpoint])
    link_part_expr = "if(source_part = target_part, source_part, NULL) AS link_part"
    forward_links = stage(links.selectExpr(*_LINK, "gap", link_part_expr))
    backward_links = forward_links.toDF(
        "file_id", "target", "source", "gap", "link_part"
    )
    starts = _longest_paths_by_partition(
        nodes.withColumnRenamed("start", "least"), forward_links, node_count
    )
    tails = _longest_paths_by_partition(
        nodes.withColumnRenamed("tail", "least"), backward_links, node_count
    )
    times = stage(
        nodes.select(*_TASK)
        .join(_settled(starts).toDF(*_TASK, "start"), _TASK, "left")
        .join(_settled(tails).toDF(*_TASK, "tail"), _TASK, "left")
    )
    discard(sizes, nodes, forward_links, *starts, *tails)
    return times


def _longest_paths_by_partition(
    nodes: DataFrame, links: DataFrame, count: int
) -> list[DataFrame]:
    """Return one DataFrame per pass, together holding the longest path `length` of `count` tasks.

    Each pass settles every task that does not depend on an unsettled task in another partition, and
    carries only the rest forward. Each partition boundary along a path costs one pass. A pass that
    settles nothing indicates a cycle.
    """
    nodes = nodes.selectExpr(
        "file_id", "part", "task_id", "least", "double(NULL) AS length"
    )
    passes, to_discard = [], []
    while True:
        source_lengths = nodes.selectExpr("file_id", "task_id AS source", "length")
        joined_links = stage(skew_join(links, source_lengths, ["file_id", "source"]))
        discard(*to_discard)
        to_discard = [joined_links]
        links = joined_links.filter("length IS NULL").drop("length")
        candidate_lengths = joined_links.groupBy(
            "file_id", col("target").alias("task_id")
        ).agg(
            expr("max(length + gap) AS offer"),
            expr("bool_or(length IS NULL AND link_part IS NULL) AS waits"),
        )
        grouped_nodes = (
            nodes.filter("length IS NULL")
            .join(candidate_lengths, _TASK, "left")
            .groupBy("file_id", "part")
        )
        local_links = links.filter("link_part IS NOT NULL").withColumnRenamed(
            "file_id", "link_file_id"
        )
        cogrouped = grouped_nodes.cogroup(
            local_links.groupBy("link_file_id", "link_part")
        )
        nodes, settled_count = stage_and_count(
            cogrouped.applyInArrow(_relax_partition, _PART_SCHEMA), "length"
        )
        passes.append(nodes)
        count -= settled_count
        if not settled_count or not count:
            discard(*to_discard)
            return passes


def _settled(passes: list[DataFrame]) -> DataFrame:
    combined = reduce(DataFrame.union, passes)
    return combined.filter("length IS NOT NULL").select(*_TASK, "length")


def _relax_partition(nodes: pa.Table, links: pa.Table) -> pa.Table:
    """Compute the longest path lengths within one partition.

    A task blocked on another partition gets an infinite length, which propagates to all its
    successors and is returned as null.
    """
    task_ids = nodes["task_id"].combine_chunks()
    sources, targets = (
        pc.index_in(links[endpoint], task_ids).to_numpy()
        for endpoint in ("source", "target")
    )
    lower_bounds = pc.max_element_wise(nodes["least"], nodes["offer"])
    lengths = pc.if_else(
        nodes["waits"].fill_null(False), np.inf, lower_bounds
    ).to_numpy()
    try:
        order = topological_link_order(len(task_ids), sources, targets)
    except CycleError:
        lengths = np.full(len(task_ids), np.inf)
    else:
        gaps = links["gap"].to_numpy()
        lengths = longest_paths_in_order(
            lengths, sources[order], targets[order], gaps[order]
        )
    result = nodes.select(["file_id", "part", "task_id"]).append_column(
        "least", lower_bounds
    )
    return result.append_column("length", pa.array(lengths, mask=lengths == np.inf))
