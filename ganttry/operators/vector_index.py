"""Approximate cosine search with a hierarchical k-means tree (Muja and Lowe, 2009).

Vectors are partitioned into cells by nearest centroid, and oversized cells are split recursively.
Each query probes its closest branches and is compared only with the vectors in those cells, so
searching n vectors for n queries costs about O(n log n). Centroids are sent to every task only for
the root and for levels of up to `MAX_SHARED_VALUES` values. Larger levels and the indexed vectors
remain distributed.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from ganttry.common.ranking import top_n_per_group
from ganttry.common.scaling import collect_if_small, skew_join
from ganttry.common.sharing import WorkerCachedValue
from ganttry.common.storage import Location
from ganttry.common.workspace import checkpoint, stage, stage_and_count
from ganttry.functions.core import evaluate_once
from ganttry.functions.vectors import from_matrix, is_nonzero, to_matrix, normalize_rows
from ganttry.operators.similarity import top_k_columns, cosine_distances, factorize
from ganttry.operators.tiles import cogroup_by_cell
from ganttry.sources.releases import get_latest_release, publish_release

CELL_VECTORS = 512
FANOUT = 512
PROBES = 32
WIDENING = 8
CROWDING = 8
SAMPLES_PER_CENTROID = 32
KMEANS_STEPS = 8
MAX_LISTED_CELLS = 1000
MAX_SHARED_VALUES = 1 << 21

# Sized so that a normal-sized cell and its queries fit in one tile and neither side is replicated.
TILE_QUERIES = 16_384
TILE_MEMBERS = 8192
COMPARED_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """An index over (item, part, vector) rows, such as a text id, a sent_no and an embedding.

    `routers` holds one DataFrame of (cell, child, vector) centroids for each level below the root.
    """

    root: np.ndarray
    routers: list[DataFrame]
    members: DataFrame
    cell_count: int

    @classmethod
    def build(
        cls, vectors: DataFrame, cell_vectors: int = CELL_VECTORS, fanout: int = FANOUT
    ) -> "VectorIndex":
        """Build an index of all non-zero vectors. Sampling is used only to fit the centroids.

        Cell sizes count distinct vectors, because duplicates cannot be split across cells.
        """
        cell_size = approx_count_distinct(xxhash64("vector")).alias("size")
        members = checkpoint(_filter_nonzero_vectors(vectors, "item", "part"))
        root_size = members.agg(cell_size).first()[0]
        max_size = CROWDING * cell_vectors
        root_level = _fit_cell_centroids(
            members.withColumn("size", lit(root_size)), cell_vectors, fanout
        )
        root = to_matrix(root_level.toArrow().sort_by("child")["vector"])
        members = checkpoint(_route_from_root(members, root, 1))
        routers = []
        leaf_members = []
        cell_count = len(root)
        # Cap the depth at that of a balanced tree plus one. Cells that remain oversized are
        # searched in tiles.
        for _ in range(
            math.ceil(math.log(root_size / cell_vectors, fanout))
            if root_size > max_size
            else 0
        ):
            cell_sizes = members.groupBy("cell").agg(cell_size)
            oversized, oversized_count = stage_and_count(
                cell_sizes.filter(f"size > {max_size}")
            )
            if not oversized_count:
                break
            leaf_members.append(skew_join(members, oversized, ["cell"], "left_anti"))
            members = skew_join(members, oversized, ["cell"])
            level, centroid_count = stage_and_count(
                _fit_cell_centroids(members, cell_vectors, fanout)
            )
            members = stage(_descend(members.drop("size"), level, 1, root.shape[1]))
            routers.append(level)
            cell_count += centroid_count
        members = reduce(DataFrame.unionByName, leaf_members, members)
        return cls(root, routers, members.drop("affinity"), cell_count)

    def save(self, folder: str) -> None:
        """Publish the index, sorted by cell so that small searches can skip most of the data."""
        spark = self.members.sparkSession
        tree = {
            "root": self.root.tolist(),
            "levels": len(self.routers),
            "cells": self.cell_count,
        }
        parts = {f"level_{depth}": level for depth, level in enumerate(self.routers)}
        parts["members"] = self.members.orderBy("cell", "item")
        parts["tree.json"] = lambda path: Location(spark, path).write(
            json.dumps(tree).encode()
        )
        publish_release(spark, folder, parts)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load the latest index saved in `folder`."""
        release = get_latest_release(spark, folder)
        tree = json.loads(Location(spark, release.part_path("tree.json")).read())
        routers = [release.table(f"level_{depth}") for depth in range(tree["levels"])]
        return cls(
            np.array(tree["root"]), routers, release.table("members"), tree["cells"]
        )

    def search(self, queries: DataFrame, count: int, probes: int = PROBES) -> DataFrame:
        """Find the `count` approximate nearest items for each (query_id, vector) row.

        Returns (query_id, item, part, distance, place). Distances are exact, but a closer item may
        lie outside the `probes` cells searched. Queries with fewer than `count` results are retried
        with more probes, until they have enough or every cell has been searched.
        """
        queries = _filter_nonzero_vectors(queries, "query_id")
        completed_results = []
        while True:
            routes = checkpoint(self._routes(queries, probes))
            matches = self._nearest(routes, count)
            if probes >= self.cell_count:
                break
            matches = stage(matches)
            incomplete = routes.join(
                matches.filter(f"place = {count}"), "query_id", "left_anti"
            )
            if incomplete.isEmpty():
                break
            queries = stage(
                _filter_nonzero_vectors(
                    incomplete.dropDuplicates(["query_id"]), "query_id"
                )
            )
            completed_results.append(matches.join(queries, "query_id", "left_anti"))
            probes *= WIDENING
        return reduce(DataFrame.unionByName, completed_results, matches)

    def _routes(self, queries: DataFrame, probes: int) -> DataFrame:
        """Route each query to its `probes` closest cells. Vectors are dropped while ranking."""
        if not self.routers:
            return _route_from_root(queries, self.root, probes)
        # Query ids may be duplicated or null, so add a surrogate join key.
        queries = checkpoint(queries.withColumn("_row", monotonically_increasing_id()))
        routes = _route_from_root(queries, self.root, probes)
        for level in self.routers:
            # Downcasting is safe because centroids are compared in single precision.
            float_routes = routes.withColumn(
                "vector", col("vector").cast("array<float>")
            )
            branches = _descend(float_routes, level, probes, self.root.shape[1]).drop(
                "vector"
            )
            closest = top_n_per_group(
                branches, ["query_id"], [desc("affinity"), "cell"], probes
            )
            routes = closest.drop("place").join(
                queries.select("_row", "vector"), "_row"
            )
        return routes.drop("_row")

    def _nearest(self, routes: DataFrame, count: int) -> DataFrame:
        members = self.members
        if self.cell_count > MAX_LISTED_CELLS:
            probed_cells = collect_if_small(
                routes.select("cell").distinct(), MAX_LISTED_CELLS
            )
            if probed_cells is not None:
                members = members.filter(
                    col("cell").isin(probed_cells["cell"].to_pylist())
                )
        fields = [
            routes.schema["query_id"],
            members.schema["item"],
            members.schema["part"],
        ]
        schema = StructType(fields).add("distance", "double")
        inputs = (routes.drop("affinity"), members)
        compare = partial(_compare, count)
        matches = cogroup_by_cell(
            *inputs, compare, schema, True, TILE_QUERIES, TILE_MEMBERS
        )
        order_by = ["distance", "item", "part"]
        best_per_item = top_n_per_group(
            matches.repartition("query_id"), ["query_id", "item"], order_by, 1
        )
        return top_n_per_group(
            best_per_item.drop("place"), ["query_id"], order_by, count
        )


def nearest_neighbours(
    vectors: DataFrame, probes: int = 4, **index_options: int
) -> DataFrame:
    """Find an approximate nearest neighbour for each (item, vector) row with a non-zero vector.

    Returns (item, neighbour, distance). Items with identical vectors are matched to each other and
    deduplicated before indexing, so duplicates add no comparisons.
    """
    items = stage(_filter_nonzero_vectors(vectors, "item").drop("cell"))
    item_bounds = F.min("item").alias("first"), F.max("item").alias("last")
    groups = stage(
        items.groupBy("vector").agg(*item_bounds, F.count("*").alias("size"))
    )
    duplicate_groups = groups.filter("first != last")
    group_sizes = groups.select("vector", "size")
    exact_matches = skew_join(
        items, duplicate_groups, ["vector"], key_counts=group_sizes
    ).selectExpr("item", "if(item = first, last, first) AS neighbour", "0D AS distance")
    distinct_vectors = groups.selectExpr("first AS item", "0 AS part", "vector")
    singletons = groups.filter("first = last").selectExpr("first AS query_id", "vector")
    matches = VectorIndex.build(distinct_vectors, **index_options).search(
        singletons, 2, probes
    )
    neighbours = top_n_per_group(
        matches.filter("item != query_id"), ["query_id"], ["place"], 1
    )
    return exact_matches.union(neighbours.select("query_id", "item", "distance"))


def _filter_nonzero_vectors(df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the rows with a non-zero vector and assign them to the root cell."""
    rows = df.select(
        *key_cols, evaluate_once(col("vector")).alias("vector"), lit("").alias("cell")
    )
    return rows.filter(is_nonzero("vector"))


def _fit_cell_centroids(
    members: DataFrame, cell_vectors: int, fanout: int
) -> DataFrame:
    """Fit the child centroids of each cell on a bounded sample of its `size` vectors."""
    hashed = members.selectExpr(
        "cell",
        "vector",
        f"least({fanout}, ceil(size / {cell_vectors})) AS children",
        "xxhash64(cell, vector) AS draw",
        "size",
    )
    sample = hashed.filter(
        f"pmod(draw, size) < children * {SAMPLES_PER_CENTROID}"
    ).distinct()
    schema = "cell string, child int, vector array<double>"
    return sample.groupBy("cell").applyInArrow(_kmeans, schema)


def _kmeans(sample: pa.Table) -> pa.Table:
    """Run spherical k-means on one cell's sample."""
    points = normalize_rows(to_matrix(sample.sort_by("draw")["vector"])).astype(
        np.float32
    )
    centroids = points[: sample["children"][0].as_py()]
    for _ in range(KMEANS_STEPS):
        # Start from a small fraction of each centroid so that empty clusters keep their position.
        sums = centroids * 1e-3
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalize_rows(sums)
    return pa.table(
        {
            "cell": pa.repeat(sample["cell"][0], len(centroids)),
            "child": np.arange(len(centroids), dtype=np.int32),
            "vector": from_matrix(centroids.astype(np.float64)),
        }
    )


def _route_to_child_cells(
    rows: pa.Table, centroids: np.ndarray, probes: int
) -> pa.Table:
    """Replicate each row to the `probes` child cells with the closest centroids."""
    costs = (
        to_matrix(rows["vector"]).astype(np.float32) @ -centroids.astype(np.float32).T
    )
    row_indices, child_ids, top_costs = top_k_columns(
        costs, min(probes, len(centroids))
    )
    routed = rows.take(row_indices)
    cell = pc.binary_join_element_wise(
        routed["cell"], pa.array(child_ids).cast(pa.string()), "/"
    )
    updated_cols = {"cell": cell, "affinity": -top_costs.astype(np.float64)}
    return pa.table(
        {name: updated_cols.get(name, routed[name]) for name in routed.column_names}
    )


def _route_from_root(rows: DataFrame, root: np.ndarray, probes: int) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(root):
                yield from _route_to_child_cells(
                    pa.table(batch), root, probes
                ).to_batches()

    rows = rows.withColumn("affinity", lit(0.0))
    return rows.mapInArrow(route_batches, rows.schema.toNullable())


def _descend(rows: DataFrame, level: DataFrame, probes: int, width: int) -> DataFrame:
    """Route rows to their child cells, if any. Small levels are sent to tasks to skip a shuffle."""

    def route_cell(cell_rows: pa.Table, centroids: pa.Table) -> pa.Table:
        if not centroids.num_rows:
            return cell_rows
        return _route_to_child_cells(
            cell_rows, to_matrix(centroids.sort_by("child")["vector"]), probes
        )

    collected_level = collect_if_small(level, MAX_SHARED_VALUES // width)
    if collected_level is None:
        return cogroup_by_cell(
            checkpoint(rows), level, route_cell, rows.schema, split_right=False
        )
    cached_centroids = WorkerCachedValue(
        rows.sparkSession, dict(_group_by_cell(collected_level))
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = cached_centroids.get()
        for batch in filter(len, batches):
            routed = (
                (
                    route_cell(group, centroids[cell]).cast(group.schema)
                    if cell in centroids
                    else group
                )
                for cell, group in _group_by_cell(pa.table(batch))
            )
            yield from pa.concat_tables(routed).combine_chunks().to_batches()

    return rows.mapInArrow(route_batches, rows.schema.toNullable())


def _group_by_cell(rows: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    codes = factorize(rows["cell"])
    order = np.argsort(codes, kind="stable")
    for indices in filter(
        len, np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)
    ):
        yield rows["cell"][indices[0]].as_py(), rows.take(indices)


def _compare(count: int, queries: pa.Table, members: pa.Table) -> pa.Table | None:
    if not members.num_rows:
        return None
    members = members.sort_by([("item", "ascending"), ("part", "ascending")])
    vectors = to_matrix(members["vector"])
    item_codes = factorize(members["item"])

    def find_nearest(query_chunk: pa.Table) -> pa.Table:
        distances = cosine_distances(to_matrix(query_chunk["vector"]), vectors)
        rows, columns, top_distances = top_k_columns(distances, count, item_codes)
        matches = members.select(["item", "part"]).take(columns)
        return pa.table(
            [query_chunk["query_id"].take(rows), *matches.columns, top_distances],
            names=["query_id", "item", "part", "distance"],
        )

    chunk_size = max(1, COMPARED_AT_ONCE // len(members))
    chunks = (
        queries.slice(offset, chunk_size)
        for offset in range(0, len(queries), chunk_size)
    )
    return pa.concat_tables(map(find_nearest, chunks))
