"""Test the regression forest against a brute-force split search. All data is synthetic."""

import numpy as np
import pytest

from ganttry.common.workspace import stage
from ganttry.jobs.risk_models import TrainingPlan, fit_on_all_rows, forest_importances
from ganttry.models import forest as forests
from ganttry.models.features import FeatureColumns, FeatureEncoder
from ganttry.models.forest import fit_forest
from ganttry.models.model import Model
from ganttry.models.trees import LEAF, bootstrap_weights, tree_hashes
from ganttry.operators.embedding import HashingEncoder
from tests.support import make_df, rows
from tests.test_models import predicted, training_set

SLOT_COUNTS = (6, 3)
TREES, DEPTH = 10, 4


@pytest.fixture(scope="module")
def data(spark):
    """Build a training set in which a third of the rows are duplicates.

    It has two categorical features with unknown values, two numeric features and one constant.
    """
    rng = np.random.default_rng(0)
    x = np.c_[
        rng.integers(-1, SLOT_COUNTS, (200, 2)), rng.normal(size=(200, 2)), [1] * 200
    ]
    y = (
        1e6
        + 3 * (x[:, 0] == 2)
        - 2 * (x[:, 1] == 0)
        + x[:, 2] ** 2
        + rng.normal(size=200) / 4
    )
    indices = [*range(200), *[0] * 100]
    return training_set(spark, x[indices], y[indices], slot_counts=SLOT_COUNTS)


@pytest.fixture(scope="module")
def forest(data):
    return fit_forest(data, TREES, DEPTH, bins=8)


def test_splits_are_optimal_and_predictions_average_leaf_means(spark, data, forest):
    row_seeds, x, y = map(np.array, zip(*data.rows.collect()))
    right_masks = [
        x[:, n] == slot for n, count in enumerate(SLOT_COUNTS) for slot in range(count)
    ]
    right_masks += [
        x[:, 2 + n] > edge for n, edges in enumerate(forest.edges) for edge in edges
    ]
    hashes = tree_hashes(0, np.arange(TREES))
    expected = np.zeros(len(y))
    bootstraps = bootstrap_weights(
        row_seeds.view(np.uint64), np.ones_like(row_seeds), hashes
    ).T

    def compute_sse(weights):
        return weights.any() and weights @ (y - np.average(y, weights=weights)) ** 2

    def check_subtree(node_id, node_mask, bootstrap):
        node = forest.nodes[node_id]
        weights = bootstrap * node_mask
        gains = [
            compute_sse(weights)
            - compute_sse(weights * mask)
            - compute_sse(weights * ~mask)
            for mask in right_masks
        ]
        assert forest.weights[node_id] == weights.sum()
        if node["feature"] == LEAF:
            assert node["depth"] == DEPTH or max(gains) < 1e-9
            expected[node_mask] += np.average(y, weights=weights) / TREES
            return 1
        split = (
            node["feature"]
            + max(node["feature"] - sum(SLOT_COUNTS), 0) * 6
            + node["cut"]
        )
        assert [gains[split], forest.gains[node_id]] == pytest.approx(
            [max(gains)] * 2, abs=1e-5
        )
        children = enumerate(
            [node_mask & ~right_masks[split], node_mask & right_masks[split]],
            node["child"],
        )
        return 1 + sum(
            check_subtree(child, mask, bootstrap) for child, mask in children
        )

    tree_sizes = [
        check_subtree(tree, np.ones(len(y), bool), bootstrap)
        for tree, bootstrap in enumerate(bootstraps)
    ]
    assert sum(tree_sizes) == len(forest.nodes) > 20 * TREES
    assert predicted(spark, forest, x, SLOT_COUNTS) == pytest.approx(
        expected, rel=0, abs=1e-7
    )


def test_forest_is_independent_of_shard_and_block_size(data, forest, monkeypatch):
    monkeypatch.setattr(forests, "HISTOGRAM_CELLS", 50)
    monkeypatch.setattr(forests, "_BLOCK_CUTS", 7)
    sharded_forest = fit_forest(data, TREES, DEPTH, bins=8, shard_cells=400)
    for name in ("nodes", "weights", "means", "gains"):
        assert np.array_equal(getattr(sharded_forest, name), getattr(forest, name))


def test_constant_labels_produce_no_splits_and_infinite_labels_raise(spark):
    model = fit_forest(
        training_set(spark, [[0.0], [1.0]], [0.1, 0.1], slot_counts=[2]), 50, 3
    )
    assert (
        len(model.nodes) == 50 and 0 in model.weights and not len(model.importances())
    )
    assert model.evaluate(np.array([[1.0], [-1.0]])).tolist() == [0.1, 0.1]
    with pytest.raises(ValueError, match="finite labels"):
        fit_forest(training_set(spark, [[0.0], [1.0]], [0.1, np.inf]), 1, 1)


def test_forest_too_large_to_broadcast_raises_instead_of_truncating(data, monkeypatch):
    monkeypatch.setattr(forests, "MAX_NODES", 3 * TREES)
    with pytest.raises(ValueError, match="use max_depth=1"):
        fit_forest(data, TREES, DEPTH)


def test_finds_predictive_categories_in_high_cardinality_feature(
    spark, output, fetched_rows
):
    register_df = stage(
        spark.range(150_000, numPartitions=2)
        .selectExpr(
            "id", "if(id < 100000, id, 77777 + id % 2) AS asset", "sin(id) AS share"
        )
        .selectExpr(
            "*",
            "CASE asset WHEN 77777 THEN 9D WHEN 77778 THEN 2D ELSE 1D END AS rating",
        )
    )
    config = TrainingPlan(FeatureColumns(["asset"], numbers=["share"]), "rating", "id")
    encoder = FeatureEncoder.fit(register_df, config.features, HashingEncoder())
    train_set = config.training_set(stage(encoder.transform(register_df)), encoder)
    Model(encoder, fit_forest(train_set, trees=8, max_depth=5)).save(spark, output)
    loaded = Model.load(spark, output)
    assert loaded.features.slot_counts == (100_000,) and max(fetched_rows) < 20_000
    assert loaded.transform(register_df, "score").filter("score != rating").isEmpty()
    split_counts = rows(
        forest_importances(spark, loaded), "column_name", "category", "splits"
    )
    assert split_counts == [("asset", "77777", 8), ("asset", "77778", 8)]


def test_importances_cover_text_and_numeric_columns_and_require_forest(spark):
    records = [
        (n, "same", ["flood", "crane"][n % 2], n % 3, 10 * (n % 2) + n % 3)
        for n in range(60)
    ]
    register_df = make_df(
        spark, "id long, note string, cause string, cost double, rating double", records
    )
    config = TrainingPlan(
        FeatureColumns(texts=["note", "cause"], numbers=["cost"]), "rating", "id"
    )

    def compute_importances(df, method="RF"):
        return forest_importances(
            spark, fit_on_all_rows(df, HashingEncoder(16), method, config)
        )

    shares = dict(rows(compute_importances(register_df), "column_name", "share"))
    assert shares == pytest.approx({"cause": 75 / 77, "cost": 2 / 77}, abs=0.005)
    assert rows(compute_importances(register_df.limit(0))) == []
    with pytest.raises(ValueError, match="not a forest"):
        compute_importances(register_df.limit(0), "KR")
