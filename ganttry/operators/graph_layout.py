"""Compute a 2D word graph layout in which distances approximate shortest-path lengths.

The layout minimises stress (Kamada and Kawai, 1989), which is a sum over all pairs of words. To
avoid the all-pairs computation, a bounded number of random `pivots` is sampled from each connected
component. Shortest paths to the pivots are computed with iterative joins, the pivots are laid out
relative to each other, and every other word is positioned to minimise its stress against them. In
a small component, every word is a pivot.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    expr,
    greatest,
    lit,
    pmod,
    sin,
    xxhash64,
)

from ganttry.common.ranking import top_n_per_group
from ganttry.common.scaling import skew_join
from ganttry.common.workspace import discard, stage, stage_and_count
from ganttry.functions.vectors import from_matrix, to_matrix
from ganttry.operators.graph_search import connected_components
from ganttry.operators.word_graph import Graph

PIVOTS = 512
PIVOT_STEPS, WORD_STEPS = 200, 30
BLOCK_WORDS = 20_000

_ARCS_PER_CHUNK = 10_000
_WORDS_PER_CHUNK = 256


def compute_layout(graph: Graph, pivots: int = PIVOTS) -> DataFrame:
    """Return the graph's nodes with `x` and `y` coordinates.

    An edge's `weight` is its length and must be positive. Both coordinates are centred on 0 and
    scaled to a maximum absolute value of 1, unless there is only one word. Smaller components and
    isolated words are placed around the larger components. The layout is deterministic.
    """
    edges_df = graph.edges.filter("src != dst").select("src", "dst", "weight")
    components_df, node_count = stage_and_count(
        connected_components(edges_df.select("src", "dst"))
    )
    distances_df = pivot_distances(
        edges_df, components_df.select("word", "component"), node_count, pivots
    )
    pivot_points_df = (
        distances_df.filter("array_min(distances) = 0")
        .groupBy("component")
        .applyInArrow(_lay_out_pivots, "component string, points binary")
    )
    word_points_df = skew_join(
        distances_df, stage(pivot_points_df), ["component"]
    ).mapInArrow(
        _place_words, "word string, component string, x double, y double, reach double"
    )
    points_df = stage(
        graph.nodes.join(word_points_df, "word", "left").fillna(
            0.0, ["x", "y", "reach"]
        )
    )
    discard(components_df, distances_df)

    # Centre the component with the largest radius; the smaller a component, the larger its offset.
    max_reach = points_df.agg(F.max("reach")).first()[0] or 1.0
    angle = F.hash(coalesce("component", "word"))
    radius = 1.2 * (max_reach - col("reach"))
    offsets = {"x": radius * cos(angle), "y": radius * sin(angle)}
    shifted_df = points_df.withColumns(
        {axis: col(axis) + offset for axis, offset in offsets.items()}
    )
    return _normalise_coordinates(shifted_df.drop("component", "reach"))


def pivot_distances(
    edges_df: DataFrame, components_df: DataFrame, node_count: int, pivots: int
) -> DataFrame:
    """Compute the shortest-path distances from each word to the pivots of its component.

    Returns (word, component, distances) for each of the `node_count` words in `components_df`.

    Runs Bellman-Ford for all pivots at once, until convergence. In each iteration, a word sends
    its distances once to each block that contains its neighbours, rather than along every edge.
    """
    pivots_df = top_n_per_group(
        components_df, ["component"], [xxhash64("word"), "word"], pivots
    )
    init_expr = f"transform(sequence(1, {pivots:d}), n -> if(n = place, 0F, float('inf'))) AS distances"
    ranked_df = components_df.join(pivots_df.drop("component"), "word", "left")
    state_df = stage(ranked_df.selectExpr("word", init_expr))
    previous_digest = None

    undirected_df = edges_df.union(edges_df.select("dst", "src", "weight"))
    num_blocks = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(node_count / BLOCK_WORDS),
    )
    adjacency_df = stage(
        undirected_df.union(components_df.selectExpr("word", "word", "0"))
        .groupBy(
            col("src").alias("word"),
            pmod(F.hash("dst"), lit(num_blocks)).alias("block"),
        )
        .agg(expr("collect_list(struct(dst, float(weight) AS weight)) AS arcs"))
    )
    while True:
        messages_df = adjacency_df.join(state_df, "word").repartitionById(
            num_blocks, "block"
        )
        observation = Observation()
        relaxed_df = messages_df.mapInArrow(
            _relax, "word string, distances array<float>"
        )
        digest = expr("nvl(bit_xor(xxhash64(word, distances)), 0) AS digest")
        previous_df = state_df
        state_df = stage(relaxed_df.observe(observation, digest))
        discard(previous_df)
        if observation.get["digest"] == previous_digest:
            break
        previous_digest = observation.get["digest"]
    distances_df = stage(components_df.join(state_df, "word"))
    discard(adjacency_df, state_df)
    return distances_df


def _relax(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relax the incoming edges of each word in a block, keeping the minimum distance per pivot."""
    min_distances: dict[str, np.ndarray] = {}
    for batch in batches:
        src_distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
        src_idx = np.repeat(np.arange(len(batch)), batch["arcs"].value_lengths())
        targets, weights = batch["arcs"].flatten().flatten()
        encoded_targets = targets.dictionary_encode()
        weights = weights.to_numpy()
        order = np.argsort(encoded_targets.indices)
        split_idx = np.cumsum(np.bincount(encoded_targets.indices))
        for word, incoming in zip(
            encoded_targets.dictionary.to_pylist(), np.split(order, split_idx)
        ):
            for offset in range(0, len(incoming), _ARCS_PER_CHUNK):
                arc_idx = incoming[offset : offset + _ARCS_PER_CHUNK]
                candidates = (
                    src_distances[src_idx[arc_idx]] + weights[arc_idx, None]
                ).min(axis=0)
                min_distances[word] = np.minimum(
                    min_distances.get(word, candidates), candidates
                )
    if min_distances:
        distances = from_matrix(np.array(list(min_distances.values())))
        yield pa.record_batch({"word": list(min_distances), "distances": distances})


def _lay_out_pivots(group: pa.Table) -> pa.Table:
    """Lay out a component's pivots with classical MDS followed by stress majorisation.

    See Gansner et al., 2004. Points are represented as complex numbers.
    """
    distances = to_matrix(group["distances"])[:, : len(group)]
    distances = distances[np.argsort(distances.argmin(axis=1))]
    centring = np.eye(len(group)) - 1 / len(group)
    inv_distances = _safe_reciprocal(distances)
    eigenvalues, eigenvectors = np.linalg.eigh(
        -0.5 * centring @ distances**2 @ centring
    )
    points = eigenvectors[:, -2:] * np.sqrt(np.maximum(eigenvalues[-2:], 0)) @ [1j, 1]
    # Add a small jitter to separate coincident points.
    points += 1e-3 * np.exp(1j * np.arange(len(group)))
    inv_laplacian = np.linalg.inv(
        np.diag((inv_distances**2).sum(axis=1))
        - inv_distances**2
        + (inv_distances**2).mean()
    )
    for _ in range(PIVOT_STEPS):
        coefficients = inv_distances * _safe_reciprocal(
            np.abs(points[:, None] - points)
        )
        points = inv_laplacian @ (
            coefficients.sum(axis=1) * points - coefficients @ points
        )
    return pa.table({"component": group["component"][:1], "points": [points.tobytes()]})


def _place_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_size = _WORDS_PER_CHUNK
    for chunk in (
        batch.slice(i, chunk_size)
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    ):
        component_ids = chunk["component"].dictionary_encode().indices.to_numpy()
        for words in (
            chunk.filter(component_ids == component_id)
            for component_id in range(component_ids.max() + 1)
        ):
            pivot_points = np.frombuffer(words["points"][0].as_py(), complex)
            points = _minimise_stress(
                to_matrix(words["distances"])[:, : len(pivot_points)], pivot_points
            )
            layout_cols = (
                points.real,
                points.imag,
                np.full(len(words), np.abs(pivot_points).max()),
            )
            names = ["word", "component", "x", "y", "reach"]
            yield pa.record_batch(
                [words["word"], words["component"], *layout_cols], names
            )


def _minimise_stress(distances: np.ndarray, pivot_points: np.ndarray) -> np.ndarray:
    """Initialise each word at its lowest-stress pivot, then iteratively refine its position.

    Pivots keep their positions.
    """
    inv_distances = _safe_reciprocal(distances)
    pairwise_distances = np.abs(pivot_points[:, None] - pivot_points)
    points = pivot_points[
        (
            inv_distances**2 @ pairwise_distances**2
            - 2 * inv_distances @ pairwise_distances
        )
        .round(6)
        .argmin(axis=1)
    ]
    weighted_sum = inv_distances**2 @ pivot_points
    total_weight = (inv_distances**2).sum(axis=1)
    for _ in range(WORD_STEPS):
        offsets = points[:, None] - pivot_points
        points = (
            weighted_sum
            + (inv_distances * _safe_reciprocal(np.abs(offsets)) * offsets).sum(axis=1)
        ) / total_weight
    return np.where(
        distances.min(axis=1) == 0, pivot_points[distances.argmin(axis=1)], points
    )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros_like(values), where=values > 0)


def _normalise_coordinates(points_df: DataFrame) -> DataFrame:
    # Average as decimals so the mean does not depend on summation order.
    means = points_df.selectExpr(
        *(f"double(avg({axis}::decimal(34, 15)))" for axis in "xy")
    ).first()
    centred_cols = {axis: col(axis) - lit(mean) for axis, mean in zip("xy", means)}
    extent = (
        points_df.agg(F.max(greatest(*map(F.abs, centred_cols.values())))).first()[0]
        or 0.0
    )
    scale = 1 / extent if extent > 1e-9 else 0.0
    return points_df.withColumns(
        {axis: F.round(value * scale, 9) for axis, value in centred_cols.items()}
    )
