"""Per-group ridge regression, with all groups fitted in the same two shuffles."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, when
from pyspark.sql.pandas.types import from_arrow_schema

from ganttry.common.scaling import skew_join
from ganttry.functions.vectors import dot, to_matrix
from ganttry.operators.embedding import TextEncoder

SLICE_ROWS = 5000

_SLICE_STATS_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "categories": pa.list_(pa.string()),
        "category_sums": pa.list_(pa.float64()),
        "products": pa.list_(pa.float64()),
    }
)
_MODEL_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "row_count": pa.int64(),
        "rmse": pa.float64(),
        "weight_norm": pa.float64(),
        "categories": pa.list_(pa.string()),
        "category_weights": pa.list_(pa.float64()),
        "text_weights": pa.list_(pa.float64()),
    }
)


def fit_ridge_per_group(
    rows: DataFrame,
    encoder: TextEncoder,
    alpha: float = 1.0,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Fit one model per group of (key, group, category, text, label) rows, with its training RMSE.

    Each model has one weight per category in its group, one per text embedding dimension, and no
    intercept. Large groups are salted into slices of about `slice_rows` rows, so their aggregation
    is spread across tasks.
    """
    slice_counts = rows.groupBy("group").agg(
        expr(f"ceil(count(*) / {slice_rows}) AS slices")
    )
    salted = skew_join(
        rows, slice_counts.where("slices > 1"), ["group"], "left"
    ).selectExpr(
        "`group`",
        "pmod(xxhash64(key), nvl(slices, 1)) AS slice",
        "category",
        "text",
        "label",
    )
    encoded = encoder.encode(salted, "text", "vector").drop("text")
    stats = encoded.groupBy("group", "slice").applyInArrow(
        _compute_slice_stats, from_arrow_schema(_SLICE_STATS_SCHEMA)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_stats = (row for batch in batches for row in zip(*batch.columns))
        for group, group_stats in groupby(slice_stats, lambda row: row[0].as_py()):
            yield pa.RecordBatch.from_pylist(
                [{"group": group, **_solve_ridge(group_stats, alpha)}], _MODEL_SCHEMA
            )

    sorted_stats = stats.repartition("group").sortWithinPartitions("group")
    return sorted_stats.mapInArrow(fit_partition, from_arrow_schema(_MODEL_SCHEMA))


def score_per_group(
    rows: DataFrame, models: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Add a `score` to each (group, category, text) row using its group's model.

    The score is null if the group has no model or either input is missing. An unknown category
    contributes zero.
    """
    encoded = encoder.encode(rows, "text", "vector")
    weights = models.select("group", "categories", "category_weights", "text_weights")
    category_weight = expr(
        "nvl(get(category_weights, int(array_position(categories, category)) - 1), 0)"
    )
    score = when(isnotnull("category"), category_weight + dot("vector", "text_weights"))
    joined = skew_join(encoded, weights, ["group"], "left")
    return joined.select(*rows.columns, score.alias("score"))


def _compute_slice_stats(rows: pa.Table) -> pa.Table:
    """Compute the Gram matrix Z'Z and per-category column sums of Z = [1, vector, label]."""
    augmented = np.column_stack(
        [np.ones(rows.num_rows), to_matrix(rows["vector"]), rows["label"]]
    )
    categories = rows["category"].combine_chunks().dictionary_encode()
    category_sums = np.zeros((len(categories.dictionary), augmented.shape[1]))
    np.add.at(category_sums, categories.indices.to_numpy(), augmented)
    values = [
        categories.dictionary.to_pylist(),
        category_sums.ravel(),
        (augmented.T @ augmented).ravel(),
    ]
    return pa.table(
        [rows["group"][:1], *([value] for value in values)], schema=_SLICE_STATS_SCHEMA
    )


def _solve_ridge(slice_stats: Iterator[tuple], alpha: float) -> dict:
    gram, sums_by_category = 0, defaultdict(int)
    for _, names, sums, slice_gram in slice_stats:
        gram = gram + np.asarray(slice_gram.values)
        for name, row in zip(
            names.as_py(), np.asarray(sums.values).reshape(len(names), -1)
        ):
            sums_by_category[name] = sums_by_category[name] + row
    categories = sorted(sums_by_category)
    sums = np.array([sums_by_category[name] for name in categories])
    gram = gram.reshape(sums.shape[1], -1)[1:, 1:]
    counts, sums = sums[:, 0], sums[:, 1:]
    # One-hot columns are mutually exclusive, so their weights can be eliminated with a Schur
    # complement. The remaining system has the embedding's dimension regardless of category count.
    regularised_means = sums / (counts + alpha)[:, None]
    schur = gram - sums.T @ regularised_means
    normal_matrix = schur[:-1, :-1] + alpha * np.eye(len(schur) - 1)
    text_weights = np.linalg.solve(normal_matrix, schur[:-1, -1])
    residual_coefs = np.append(-text_weights, 1)
    category_weights = regularised_means @ residual_coefs
    squared_error = (
        residual_coefs @ gram @ residual_coefs
        - 2 * category_weights @ sums @ residual_coefs
        + counts @ category_weights**2
    )
    return {
        "row_count": int(counts.sum()),
        "rmse": np.sqrt(max(squared_error, 0) / counts.sum()),
        "weight_norm": np.linalg.norm(np.append(category_weights, text_weights)),
        "categories": categories,
        "category_weights": category_weights,
        "text_weights": text_weights,
    }
