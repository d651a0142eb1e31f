"""Test whitening against a NumPy reference, using synthetic vectors."""

import numpy as np
import pytest

from ganttry.common.workspace import stage
from ganttry.llm import whitening
from ganttry.llm.queries import whitening_report
from ganttry.llm.whitening import fit_whitening, compute_moments, whiten
from tests.support import make_df, rows

NAN, INFINITY = float("nan"), float("inf")


def make_embeddings(spark, vectors, element_type="double"):
    df = make_df(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(vectors)
    )
    return stage(df.repartition(3))


@pytest.fixture(scope="module")
def points():
    """Return correlated points whose mean is about a million times larger than their spread."""
    rng = np.random.default_rng(0)
    return 1e6 + rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5))


@pytest.mark.parametrize("block_values, panel_blocks", [(1 << 17, 100), (35, 15)])
def test_projection_matches_numpy_svd(
    spark, points, monkeypatch, block_values, panel_blocks
):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(whitening, "PANEL_BLOCKS", panel_blocks)
    df = make_embeddings(spark, points)
    model = fit_whitening(df, components=3)
    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    assert model.moments.covariance == pytest.approx(
        np.cov(points.T, bias=True), rel=1e-12
    )
    assert model.explained == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:3]
    )
    whitened_df = whiten(df, model)
    actual = np.array([vector for _, vector in rows(whitened_df)])
    expected = left_vectors[:, :3] * np.sqrt(200)
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-8
    )
    assert (
        compute_moments(whitened_df).identity_error
        < 1e-10
        < model.moments.identity_error
    )


def test_drops_invalid_rows_and_preserves_other_columns(spark):
    valid_vectors = [[0.0, 1, 7], [2.0, 1, 7], [2.0, 1, 7], [0.0, 1, 7]]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2],
        [NAN, 0, 0],
        [0.0, -INFINITY, 0],
        [1.0, 2],
    ]
    extra_columns = ["block", "rows", "cells", "part", "vector", "`a.b c`"]
    df = make_embeddings(spark, valid_vectors + invalid_vectors, "float").selectExpr(
        "*", "int(NULL) AS row", *(f"array(vec_id) AS {name}" for name in extra_columns)
    )
    model = fit_whitening(df)
    assert (model.moments.count, model.explained.tolist()) == (4, [1])
    whitened_df = whiten(df, model)
    assert whitened_df.columns == df.columns
    assert rows(whitened_df) == [
        (n, [x], None, *[[n]] * 6) for n, x in enumerate([-1, 1, 1, -1])
    ]
    assert rows(whiten(df.select("embedding"), model)) == [([-1],)] * 2 + [([1],)] * 2
    assert rows(whiten(df.limit(0), model)) == []


def test_whitens_components_with_equal_variance(spark):
    report_df = whitening_report(
        make_embeddings(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]], "long")
    )
    assert rows(report_df.select("n", "deviation", "explained").distinct()) == [
        (4, 16, 0.5)
    ]
    assert report_df.count() == 8 and report_df.first().identity_error < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 3e9]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = make_embeddings(spark, vectors)
    model = fit_whitening(df)
    assert rows(whiten(df, model)) == [(n, []) for n in range(model.moments.count)]
    assert (
        rows(whitening_report(df.withColumn("embedding", df[1].cast("array<long>"))))
        == []
    )
