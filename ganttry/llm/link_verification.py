"""Verify the candidate matches from `partition_index` without materialising all pairs.

Sets are grouped by their cluster representative (`home`). Those similar to it form the core group:
they are connected through the representative and need no pairwise comparison, regardless of group
size. Any other match makes a set probe the matched set's entire group, core or non-core. Probe sets
are compared with group members in tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import stage
from ganttry.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from ganttry.llm.universe_partition import Partitioning, ShingleSets

# Target weight of each side of a tile. A set's weight is its shingle count plus `_SET_WEIGHT`.
TILE_WEIGHT = 500_000
_SET_WEIGHT = 400

_MAX_DENSE_COLUMNS = 1024
_PAIR_BATCH_SIZE = 1 << 20


def build_verified_edges(
    sets_df: DataFrame,
    plans_df: DataFrame,
    partitioning: Partitioning,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return enough edges (`src`, `dst`) to preserve the similarity graph's connected components."""
    shingles_df = sets_df.select("set", "shingles")
    representatives_df = sets_df.selectExpr(
        "set AS home", "size AS home_size", "shingles AS home_shingles"
    )
    overlap = size(array_intersect("shingles", "home_shingles")).cast("long")
    is_core = partitioning.similar(overlap, col("size"), col("home_size"))
    joined_df = skew_join(
        plans_df.select("set", "size", "home").join(shingles_df, "set"),
        representatives_df,
        ["home"],
    )
    group = struct("home", is_core.alias("core")).alias("group")
    members_df = stage(joined_df.select("set", "size", group))

    def explode_list_keys(col_name: str) -> DataFrame:
        list_keys_df = plans_df.select("set", col_name).join(members_df, "set")
        return list_keys_df.select(
            "set", "size", "group", explode(col_name).alias("list")
        )

    postings_df = stage(
        explode_list_keys("posted").selectExpr("list", "group AS found").distinct()
    )
    probes_df = stage(
        skew_join(explode_list_keys("looks_up"), postings_df, ["list"])
        .filter("found != group OR NOT group.core")
        .selectExpr("set", "size", "found AS group")
        .distinct()
    )

    def verify(tile):
        return _verify_tile(tile, partitioning)

    tiles_df = _build_tiles(probes_df, members_df, tile_weight).join(shingles_df, "set")
    return (
        tiles_df.groupBy("group", "row", "column")
        .applyInArrow(verify, "src long, dst long")
        .union(members_df.filter("group.core").select("set", "group.home"))
        .filter("src != dst")
    )


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the exact intersection size for every pair of left and right sets.

    Frequent shingles are counted by dense matrix multiplication, and the rest by enumerating pairs.
    """
    unique_shingles, codes = np.unique(
        np.concatenate([left.shingles, right.shingles]), return_inverse=True
    )
    sides = [
        (counts_to_parent_indices(left.sizes()), codes[: len(left.shingles)]),
        (counts_to_parent_indices(right.sizes()), codes[len(left.shingles) :]),
    ]
    left_counts, right_counts = (
        np.bincount(side_codes, minlength=len(unique_shingles))
        for _, side_codes in sides
    )
    overlaps = np.zeros((len(left.sizes()), len(right.sizes())), np.int64)
    is_frequent = left_counts * right_counts > overlaps.size // 512
    columns = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    for start in range(0, np.count_nonzero(is_frequent), _MAX_DENSE_COLUMNS):
        factors = [
            np.zeros((num_rows, _MAX_DENSE_COLUMNS), np.float32)
            for num_rows in overlaps.shape
        ]
        for factor, (set_indices, side_codes) in zip(factors, sides):
            in_block = np.flatnonzero(
                columns[side_codes] // _MAX_DENSE_COLUMNS == start // _MAX_DENSE_COLUMNS
            )
            factor[set_indices[in_block], columns[side_codes[in_block]] - start] = 1
        overlaps += (factors[0] @ factors[1].T).astype(np.int64)

    (left_indices, left_codes), (right_indices, right_codes) = sides
    postings = right_indices[np.argsort(right_codes)]
    posting_offsets = counts_to_offsets(right_counts)
    match_counts = (right_counts * ~is_frequent)[left_codes]
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(match_counts) // _PAIR_BATCH_SIZE)
    )
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        matches = postings[
            concat_ranges(posting_offsets[left_codes[batch]], match_counts[batch])
        ]
        np.add.at(
            overlaps.ravel(),
            left_indices[batch].repeat(match_counts[batch]) * overlaps.shape[1]
            + matches,
            1,
        )
    return overlaps


def find_spanning_edges(adjacency: np.ndarray) -> list[tuple[int, int]]:
    """Return the (row, column) edges of a spanning forest of a bipartite adjacency matrix."""
    unvisited = [adjacency.any(1), adjacency.any(0)]
    edges = []
    for root in np.flatnonzero(unvisited[0]):
        stack = [(0, root)] if unvisited[0][root] else []
        unvisited[0][root] = False
        while stack:
            side, node = stack.pop()
            neighbours = np.flatnonzero(
                (adjacency[:, node] if side else adjacency[node]) & unvisited[1 - side]
            )
            unvisited[1 - side][neighbours] = False
            stack += [(1 - side, neighbour) for neighbour in neighbours]
            edges += [
                (neighbour, node) if side else (node, neighbour)
                for neighbour in neighbours
            ]
    return edges


def _build_tiles(
    probes_df: DataFrame, members_df: DataFrame, tile_weight: int
) -> DataFrame:
    """Hash each group's probes into tile rows and members into columns, replicating sets per tile."""

    def count_buckets(side_df: DataFrame, output_col: str) -> DataFrame:
        num_buckets = ceil(F.sum(col("size") + _SET_WEIGHT) / tile_weight)
        return side_df.groupBy("group").agg(
            least(num_buckets, count("*")).alias(output_col)
        )

    def hash_bucket(count_col: str) -> Column:
        return pmod(xxhash64("set"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def assign_tiles(side_df: DataFrame, row: Column, column: Column) -> DataFrame:
        tiled_df = skew_join(side_df, shapes_df, ["group"]).select(
            "set", "group", row, column
        )
        return tiled_df.toDF("set", "group", "row", "column").withColumn(
            "visits", lit(side_df is probes_df)
        )

    shapes_df = stage(
        count_buckets(probes_df, "rows").join(
            count_buckets(members_df, "columns"), "group"
        )
    )
    probe_tiles_df = assign_tiles(
        probes_df, hash_bucket("rows"), explode_buckets("columns")
    )
    return probe_tiles_df.union(
        assign_tiles(members_df, explode_buckets("rows"), hash_bucket("columns"))
    )


def _verify_tile(tile: pa.Table, partitioning: Partitioning) -> pa.Table:
    probes, members = sides = tile.filter(tile["visits"]), tile.filter(
        pc.invert(tile["visits"])
    )
    left, right = (
        ShingleSets.from_lists(side["shingles"].combine_chunks()) for side in sides
    )
    overlaps = intersection_sizes(left, right)
    edges = find_spanning_edges(
        partitioning.similar(overlaps, left.sizes()[:, None], right.sizes())
    )
    rows, columns = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"src": probes["set"].take(rows), "dst": members["set"].take(columns)}
    )
