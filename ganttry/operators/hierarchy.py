"""Work breakdown trees given by parent pointers: paths, loops and roll-ups.

Trees are told apart by a `scope` column, such as the project. All are resolved by pointer doubling,
in a number of steps that is logarithmic in their depth. Nearly all are small, and those are doubled
in arrays, many per task, after one shuffle. For a tree with more than `max_walked_nodes` rows, each
step is a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import discard, stage, stage_and_count

MAX_LOCAL_TREE_NODES = 50_000
ANCESTORS_PER_BATCH = 1 << 20

_ANCESTOR_FIELDS = "wbs_id bigint, parent_wbs_id bigint, ancestors array<bigint>"
_LOOP_FIELDS = "wbs_id bigint, loop_id bigint, loop_size int, steps_to_loop int"


def wbs_parents(
    wbs: DataFrame, scope: str = "project", order: str = "row_id"
) -> DataFrame:
    """One parent per node. Of rows that repeat an id, the first by `order` counts, even if null."""
    return (
        wbs.where("wbs_id IS NOT NULL")
        .groupBy(scope, "wbs_id")
        .agg(min_by("parent_wbs_id", order).alias("parent_wbs_id"))
    )


def wbs_ancestors(
    wbs: DataFrame,
    scope: str = "project",
    order: str = "row_id",
    max_walked_nodes: int = MAX_LOCAL_TREE_NODES,
) -> DataFrame:
    """(scope, wbs_id, parent_wbs_id, ancestors) for every node.

    `ancestors` lists ids, topmost first. It leaves out the node and includes a top parent that has
    no row. It is null on and below a loop.
    """
    small, large = _split_by_size(wbs, scope, order, max_walked_nodes)
    nodes = _map_tree_batches(small, _list_ancestors, _ANCESTOR_FIELDS)
    if large is None:
        return nodes
    trail = "array_compact(array(parent_wbs_id)) AS trail"
    start = large.selectExpr("*", "parent_wbs_id AS above", trail)
    climbed = _jump_to_roots(start, scope, "coalesce(upper_trail || trail, trail)")
    ancestors = "if(above IS NULL, trail, NULL) AS ancestors"
    return nodes.unionByName(
        climbed.selectExpr(scope, "wbs_id", "parent_wbs_id", ancestors)
    )


def wbs_paths(
    wbs: DataFrame,
    scope: str = "project",
    order: str = "row_id",
    max_walked_nodes: int = MAX_LOCAL_TREE_NODES,
) -> DataFrame:
    """`wbs_ancestors`, with the ancestors joined by dots as `path` and counted as `depth`."""
    return wbs_ancestors(wbs, scope, order, max_walked_nodes).selectExpr(
        "* EXCEPT (ancestors)",
        "array_join(cast(ancestors AS array<string>), '.') AS path",
        "array_size(ancestors) AS depth",
    )


def wbs_cycles(
    wbs: DataFrame,
    scope: str = "project",
    order: str = "row_id",
    max_walked_nodes: int = MAX_LOCAL_TREE_NODES,
) -> DataFrame:
    """(scope, wbs_id, loop_id, loop_size, steps_to_loop) for every node on or below a loop.

    A loop is named after its smallest id. Nodes on it are 0 steps away.
    """
    small, large = _split_by_size(wbs, scope, order, max_walked_nodes)
    cycles = _map_tree_batches(small, _list_cycles, _LOOP_FIELDS)
    return (
        cycles
        if large is None
        else cycles.unionByName(_cycles_by_doubling(large, scope))
    )


def wbs_rollup(tasks: DataFrame, wbs: DataFrame, scope: str = "project") -> DataFrame:
    """Task count, hours, dates, float and progress of each node with everything below it.

    Tasks are summed per node first, so only one row per node climbs to its ancestors. Progress is
    weighted by planned hours.
    """
    own = tasks.groupBy(scope, "wbs_id").agg(
        expr("count(*) AS task_count"),
        expr("sum(target_drtn_hr_cnt) AS total_hours"),
        expr("min(early_start_date) AS early_start"),
        expr("max(early_end_date) AS early_finish"),
        expr("min(total_float_hr_cnt) AS min_float_hours"),
        expr("sum(phys_complete_pct * target_drtn_hr_cnt) AS earned"),
        expr(
            "sum(target_drtn_hr_cnt) FILTER (WHERE phys_complete_pct IS NOT NULL) AS weight"
        ),
    )
    rooted = wbs_ancestors(wbs, scope).where("ancestors IS NOT NULL")
    nodes = rooted.join(own, [scope, "wbs_id"], "left")
    shares = nodes.selectExpr(
        scope,
        *own.columns[2:],
        "posexplode(array(wbs_id) || if(task_count IS NULL, array(), ancestors))"
        " AS (position, wbs_id)",
    )
    totals = shares.groupBy(scope, "wbs_id").agg(
        expr("coalesce(sum(task_count), 0) AS task_count"),
        expr("sum(total_hours) AS total_hours"),
        expr("min(early_start) AS early_start"),
        expr("max(early_finish) AS early_finish"),
        expr("min(min_float_hours) AS min_float_hours"),
        expr("try_divide(sum(earned), sum(weight)) AS percent_complete"),
        expr("bool_or(position = 0) AS has_row"),
    )
    return totals.where("has_row").drop("has_row")


def _split_by_size(
    wbs: DataFrame, scope: str, order: str, max_nodes: int
) -> tuple[DataFrame, DataFrame | None]:
    """The `wbs_parents` of the small trees, tree after tree, and of the large ones if any exist."""
    rows = wbs.where("wbs_id IS NOT NULL").selectExpr(
        scope,
        "bigint(wbs_id) AS wbs_id",
        "bigint(parent_wbs_id) AS parent_wbs_id",
        order,
    )
    oversized = rows.groupBy(scope).count().where(f"count > {max_nodes}").select(scope)
    large = None
    if not oversized.isEmpty():
        oversized = stage(oversized)
        large = wbs_parents(
            skew_join(rows, oversized, [scope], "left_semi"), scope, order
        )
        rows = skew_join(rows, oversized, [scope], "left_anti")
    return (
        wbs_parents(rows.repartition(scope), scope, order).sortWithinPartitions(scope),
        large,
    )


def _map_tree_batches(
    parents: DataFrame, walk: Callable[[pa.RecordBatch], Iterator[list]], fields: str
) -> DataFrame:
    """Apply `walk` to batches of whole trees."""
    schema = StructType([parents.schema[0], *StructType.fromDDL(fields)])
    arrow_schema = to_arrow_schema(schema)

    def whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in filter(len, batches):
            nodes = pa.concat_batches([*unfinished, batch])
            last_tree = _tree_indices(nodes).argmax()
            yield nodes[:last_tree]
            unfinished = [nodes[last_tree:]]
        yield from unfinished

    def walk_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in filter(len, whole_trees(batches)):
            for columns in walk(nodes):
                yield pa.record_batch(columns, schema=arrow_schema)

    return parents.mapInArrow(walk_each, schema)


def _tree_indices(nodes: pa.RecordBatch) -> np.ndarray:
    return nodes[0].dictionary_encode("encode").indices.to_numpy()


def _parent_indices(nodes: pa.RecordBatch) -> np.ndarray:
    """The row of each node's parent. A node whose parent has no row points at itself."""
    trees = _tree_indices(nodes)
    parents = nodes["parent_wbs_id"]
    known = pd.MultiIndex.from_arrays([trees, nodes["wbs_id"].to_numpy()])
    found = known.get_indexer(
        pd.MultiIndex.from_arrays([trees, parents.fill_null(0).to_numpy()])
    )
    return np.where(
        (found >= 0) & np.asarray(parents.is_valid()), found, np.arange(len(nodes))
    )


def _build_jump_table(above: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Where 1, 2, 4, ... steps lead from each row, and how many it takes to reach a top."""
    jumps = [above]
    steps = (above != np.arange(len(above))).astype(np.int64)
    while len(jumps) <= len(above).bit_length() and steps[above].any():
        steps, above = steps + steps[above], above[above]
        jumps.append(above)
    return jumps, steps


def _reaches_root(nodes: pa.RecordBatch, jumps: list[np.ndarray]) -> np.ndarray:
    is_own_parent = np.asarray(
        pc.equal(nodes["wbs_id"], nodes["parent_wbs_id"]).fill_null(False)
    )
    return ((jumps[0] == np.arange(len(nodes))) & ~is_own_parent)[jumps[-1]]


def _list_ancestors(nodes: pa.RecordBatch) -> Iterator[list]:
    jumps, steps = _build_jump_table(_parent_indices(nodes))
    parents = nodes["parent_wbs_id"]
    rooted = _reaches_root(nodes, jumps)
    depths = (steps + np.asarray(parents.is_valid())[jumps[-1]]) * rooted
    cuts = np.flatnonzero(np.diff(depths.cumsum() // ANCESTORS_PER_BATCH)) + 1
    for rows in np.split(np.arange(len(nodes)), cuts):
        ends = depths[rows].cumsum()
        # Each ancestor is the parent of the row that lies so many steps above the node.
        climbs = ends.repeat(depths[rows]) - np.arange(ends[-1]) - 1
        reached = rows.repeat(depths[rows])
        for bit, jump in enumerate(jumps[: int(depths[rows].max()).bit_length()]):
            reached = np.where(climbs >> bit & 1, jump[reached], reached)
        offsets = pa.array(np.append(0, ends), pa.int32())
        looped = pa.array(~rooted[rows])
        ancestors = pa.ListArray.from_arrays(
            offsets, parents.take(reached), mask=looped
        )
        yield [*nodes.take(rows).columns, ancestors]


def _list_cycles(nodes: pa.RecordBatch) -> Iterator[list]:
    above = _parent_indices(nodes)
    ids = nodes["wbs_id"].to_numpy()
    jumps, _ = _build_jump_table(above)
    endless = np.flatnonzero(~_reaches_root(nodes, jumps))
    # The longest jump lands on a loop, and every node of a loop is landed on.
    landings = jumps[-1][endless]
    smallest = np.arange(len(nodes))
    for jump in jumps:
        smallest = np.where(
            ids[smallest[jump]] < ids[smallest], smallest[jump], smallest
        )
    on_loop = np.unique(landings)
    loops = smallest[landings]
    above[on_loop] = on_loop
    sizes = np.bincount(smallest[on_loop])[loops]
    steps = _build_jump_table(above)[1][endless]
    yield [*nodes.take(endless).columns[:2], ids[loops], sizes, steps]


def _pointer_jump(nodes: DataFrame, scope: str, joined_trail: str) -> DataFrame:
    """Point every node at its ancestor's ancestor, doubling the stretch that its `trail` covers."""
    uppers = nodes.selectExpr(
        scope, "wbs_id AS above", "above AS upper_above", "trail AS upper_trail"
    )
    moved = skew_join(
        nodes.where("above IS NOT NULL"), uppers, [scope, "above"], "left"
    )
    moved = moved.withColumns(
        {"above": col("upper_above"), "trail": expr(joined_trail)}
    )
    return nodes.where("above IS NULL").unionByName(moved.select(*nodes.columns))


def _jump_to_roots(nodes: DataFrame, scope: str, joined_trail: str) -> DataFrame:
    """Jump until every chain that has an end has reached it. Other nodes keep a non-null `above`.

    While any finite chain is unfinished, each jump finishes at least its topmost unfinished node,
    so a jump that finishes none leaves only nodes on and below loops.
    """
    before, (nodes, unfinished) = None, stage_and_count(nodes, "above")
    while unfinished not in (0, before):
        earlier, before = nodes, unfinished
        nodes, unfinished = stage_and_count(
            _pointer_jump(earlier, scope, joined_trail), "above"
        )
        discard(earlier)
    return nodes


def _cycles_by_doubling(parents: DataFrame, scope: str) -> DataFrame:
    smallest = "least(trail, upper_trail)"
    start = parents.selectExpr("*", "parent_wbs_id AS above", "wbs_id AS trail")
    endless = _jump_to_roots(start, scope, smallest).where("above IS NOT NULL")
    # Once a jump is as long as there are nodes, it lands on a loop, every node of a loop is landed
    # on, and the trail of such a node is the smallest id of its whole loop.
    largest_tree = endless.groupBy(scope).count().agg(F.max("count")).first()[0] or 0
    for _ in range(largest_tree.bit_length()):
        endless = stage(_pointer_jump(endless, scope, smallest))
    landings = endless.selectExpr(scope, "above AS wbs_id").distinct()
    on_loop = stage(
        endless.join(landings, [scope, "wbs_id"]).selectExpr(
            scope, "wbs_id", "trail AS loop_id"
        )
    )
    opened = endless.join(on_loop, [scope, "wbs_id"], "left").selectExpr(
        scope,
        "wbs_id",
        "if(loop_id IS NULL, parent_wbs_id, NULL) AS above",
        "struct(loop_id, if(loop_id IS NULL, 1, 0) AS steps_to_loop) AS trail",
    )
    added_steps = """struct(
        upper_trail.loop_id, trail.steps_to_loop + upper_trail.steps_to_loop AS steps_to_loop)"""
    reached = _jump_to_roots(opened, scope, added_steps).select(
        scope, "wbs_id", "trail.*"
    )
    sizes = on_loop.groupBy(scope, "loop_id").agg(expr("int(count(*)) AS loop_size"))
    return skew_join(reached, sizes, [scope, "loop_id"])
