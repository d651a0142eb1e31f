"""Bounded sampling of labelled rows and sparse logistic regression, shared by the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count_distinct, expr, lit, pmod, xxhash64

from ganttry.common.scaling import collect_if_small
from ganttry.functions.core import column
from ganttry.llm.tasks import sanitize_text


def sample_per_label(
    df: DataFrame, sample_hash: Column, max_rows: int, balanced: bool
) -> DataFrame:
    """Sample approximately `max_rows` rows with a non-null `label`, selected by `sample_hash`.

    If `balanced`, all labels get the same quota; otherwise label proportions are preserved. Rows
    with the same hash count once and are sampled together, so apply `sample_distinct_rows`
    afterwards to enforce the limit.
    """
    df = df.filter("label IS NOT NULL")
    counts_df = df.groupBy("label").agg(count_distinct(sample_hash).alias("count"))
    counts = collect_if_small(counts_df, max_rows)
    if counts is None:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every label.")
    if not counts.num_rows:
        return df
    if not balanced:
        return df.filter(
            pmod(sample_hash, lit(sum(counts["count"].to_pylist()))) < max_rows
        )
    with_counts = df.join(broadcast(df.sparkSession.createDataFrame(counts)), "label")
    return with_counts.filter(
        pmod(sample_hash, "count") < max_rows // counts.num_rows
    ).drop("count")


def sample_distinct_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Up to `max_rows` distinct rows, in an order that depends only on their values."""
    return df.distinct().orderBy(xxhash64(lit("order"), *df.columns)).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_rows` labelled ids and return their documents' `text` and 0/1 `label`.

    Null ids and labels are dropped. Conflicting labels are resolved by majority vote, 1 on a tie.
    """
    id_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    sampled = sample_per_label(
        id_labels.dropna(), xxhash64("id"), max_rows, balanced=False
    )
    majority_labels = sampled.groupBy("id").agg(expr("int(avg(label) >= 0.5) AS label"))
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    return texts.join(
        broadcast(sample_distinct_rows(majority_labels, max_rows)), "id"
    ).drop("id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_lasso(
    coo_matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_features: int,
    positives: np.ndarray,
    totals: np.ndarray,
    penalty: float,
    l2_penalty: float = 0.0,
    signed: bool = True,
    max_iter: int = 2000,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with an L1 `penalty` on the summed loss; return (weights, intercept).

    `coo_matrix` holds the row indices, column indices and values of a non-negative sparse matrix.
    Row `i` represents `totals[i]` examples, of which `positives[i]` have label 1. A pseudocount of
    0.5 per label keeps the fit finite with a single class or no data. If `signed` is false, weights
    are constrained to be non-negative. The solver is accelerated proximal gradient descent (FISTA;
    Beck and Teboulle, 2009).
    """
    n_rows = len(totals) + 1
    positives = np.append(positives, 0.5)
    totals = np.append(totals, 1.0)
    rows = np.concatenate([coo_matrix[0], np.arange(n_rows)])
    columns = np.concatenate([coo_matrix[1], np.full(n_rows, n_features)])
    values = np.concatenate([coo_matrix[2], np.ones(n_rows)])
    is_penalized = np.arange(n_features + 1) < n_features
    # These row sums bound the curvature along each weight, giving a safe per-coordinate step size.
    scaled_row_sums = totals * np.bincount(rows, values, n_rows) / 4
    step_sizes = 1 / (
        np.bincount(columns, values * scaled_row_sums[rows], n_features + 1)
        + l2_penalty
        + 1e-9
    )
    lower_bounds = np.where(is_penalized & (not signed), 0, -np.inf)
    weights = lookahead = np.zeros(n_features + 1)
    for iteration in range(max_iter):
        residuals = (
            totals * sigmoid(np.bincount(rows, values * lookahead[columns], n_rows))
            - positives
        )
        gradient = (
            np.bincount(columns, values * residuals[rows], n_features + 1)
            + l2_penalty * lookahead * is_penalized
        )
        updated = lookahead - step_sizes * gradient
        soft_thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalty * is_penalized, 0
        )
        prev_weights = weights
        weights = np.maximum(soft_thresholded, lower_bounds)
        if np.abs(weights - lookahead).max() < 1e-7:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights[:n_features], float(weights[n_features])
