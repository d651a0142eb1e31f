"""Tests for models with high-cardinality categorical features. All registers are synthetic."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import expr

from ganttry.common.workspace import stage
from ganttry.jobs.risk_models import TrainingPlan, category_effects
from ganttry.models import linear, model, slots, wide
from ganttry.models.features import (
    FeatureColumns,
    FeatureEncoder,
    dense_features,
    sparse_features,
)
from ganttry.models.kernel import gaussian_kernel
from ganttry.models.model import REGRESSORS, Model
from ganttry.models.neural import Network
from ganttry.models.sparse import SparseRows
from ganttry.models.training import TrainingSet
from ganttry.operators.embedding import HashingEncoder
from tests.brute_force.risk_models import partial_least_squares, solve_ridge
from tests.support import make_df, get_physical_plan, rows
from tests.test_models import training_set

SLOT_COUNTS = (12, 4, 7)
NUM_CATEGORY_VALUES = 100_000


def one_hot_encode(x, slot_counts=SLOT_COUNTS):
    blocks = [
        x[:, [col_idx]] == np.arange(count) for col_idx, count in enumerate(slot_counts)
    ]
    return np.hstack([*blocks, x[:, len(slot_counts) :]])


def generate_samples(seed, num_rows, lowest_slot=0):
    """Generate a rank-deficient feature matrix.

    The second categorical column is derived from the first. One numeric column is a multiple
    of another, and one is constant.
    """
    rng = np.random.default_rng(seed)
    town, kind = rng.integers(lowest_slot, [12, 7], (num_rows, 2)).T
    size, cost = rng.normal([0, 5000], [1, 300], (num_rows, 2)).T
    return np.column_stack(
        [town, town // 3, kind, size, cost + 200 * size, 2 * size, 0 * size + 3]
    )


def minimum_norm(x, y, new_x):
    scale = np.where(x.std(axis=0) > 1e-9, x.std(axis=0), np.inf)
    weights = np.linalg.lstsq((x - x.mean(axis=0)) / scale, y - y.mean(), rcond=1e-9)[0]
    return (new_x - x.mean(axis=0)) / scale @ weights + y.mean()


def test_sparse_row_operations_match_dense_matrix():
    x = generate_samples(0, 30, lowest_slot=-1)
    other_x = generate_samples(1, 5, lowest_slot=-1)
    sparse = SparseRows.of(x, SLOT_COUNTS)
    dense = one_hot_encode(x)
    weights, factors = np.random.default_rng(2).normal(size=(2, 30, 3))
    total = np.ones((sparse.width, 3))
    sparse.add_transposed(total, factors)
    assert total == pytest.approx(1 + dense.T @ factors)
    assert sparse @ weights[:27] == pytest.approx(dense @ weights[:27])
    assert sparse.cross_products() == pytest.approx(dense.T @ dense)
    expected_kernel = np.exp(
        -1e-5 * ((dense[:, None] - one_hot_encode(other_x)) ** 2).sum(axis=2)
    )
    assert gaussian_kernel(
        sparse, SparseRows.of(other_x, SLOT_COUNTS), 1e-5
    ) == pytest.approx(expected_kernel)
    network = Network(np.array([27, 3, 1]), weights.ravel()[:88], is_classifier=False)
    gradients = [network.gradient(matrix, factors[:, :1]) for matrix in (sparse, dense)]
    assert gradients[0] == pytest.approx(gradients[1])


def test_sparse_block_memory_scales_with_stored_values_not_one_hot_width():
    x = np.column_stack([np.arange(10_000) * 10, np.ones(10_000)])
    weights = np.ones(NUM_CATEGORY_VALUES + 1)
    tracemalloc.start()
    block = SparseRows.of(x, [NUM_CATEGORY_VALUES])
    block.add_transposed(weights, block @ weights)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * x.nbytes


@pytest.mark.parametrize("head_slots", [0, 512])
@pytest.mark.parametrize(
    "method, solve",
    [
        ("KR", lambda x, y, new_x: new_x @ solve_ridge(x, y)),
        ("LR", minimum_norm),
        ("PLS", partial_least_squares),
    ],
)
def test_solvers_match_dense_reference_with_and_without_head_slots(
    spark, monkeypatch, method, solve, head_slots
):
    monkeypatch.setattr(linear, "MAX_HEAD_SLOTS", head_slots)
    x = generate_samples(0, 300)
    new_x = generate_samples(1, 50, lowest_slot=-1)
    new_x[:, 5] += 1
    y = x[:, 0] % 5 + x[:, 3] + np.random.default_rng(2).normal(size=300)
    fitted = REGRESSORS[method](training_set(spark, x, y, slot_counts=SLOT_COUNTS))
    expected = solve(one_hot_encode(x), y, one_hot_encode(new_x))
    assert fitted.evaluate(SparseRows.of(new_x, SLOT_COUNTS)) == pytest.approx(
        expected, abs=1e-6
    )
    assert fitted.converged and fitted.passes <= (2 if head_slots else 40)


@pytest.mark.parametrize("method", ["KR", "LR"])
def test_solver_warns_when_not_converged_within_max_passes(spark, monkeypatch, method):
    monkeypatch.setattr(linear, "MAX_HEAD_SLOTS", 0)
    data = training_set(
        spark,
        generate_samples(0, 99),
        generate_samples(1, 99)[:, 3],
        slot_counts=SLOT_COUNTS,
    )
    with pytest.warns(RuntimeWarning, match="after 2 passes"):
        assert not REGRESSORS[method](data, max_passes=2).converged


@pytest.mark.parametrize("method, categories", [("KR", 3), ("LR", 3), ("LR", 1)])
def test_distributed_solver_avoids_collecting_a_vector_per_pass(
    spark, monkeypatch, method, categories
):
    x = np.delete(
        generate_samples(0, 300, lowest_slot=-1), range(categories, 3), axis=1
    )
    y = x[:, 0] % 5 + x[:, -2] + np.random.default_rng(2).normal(size=300)
    data = training_set(spark, x, y, slot_counts=SLOT_COUNTS[:categories])
    expected = REGRESSORS[method](data)
    total_calls = []
    original_total = TrainingSet.total
    monkeypatch.setattr(
        TrainingSet,
        "total",
        lambda *args: total_calls.append(1) or original_total(*args),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(linear, "MAX_HEAD_SLOTS", 0)
    monkeypatch.setattr(linear, "MAX_DRIVER_SLOTS", 0)
    monkeypatch.setattr(wide, "PASSES_PER_CHECKPOINT", 4)
    fitted = REGRESSORS[method](data)
    assert fitted.converged and len(total_calls) == 2 < fitted.passes
    assert fitted.weights == pytest.approx(expected.weights, abs=1e-7)
    assert fitted.intercept == pytest.approx(expected.intercept, abs=1e-7)


def test_ridge_collects_one_vector_per_pass_across_partitions(spark, fetched_rows):
    x = np.column_stack([np.arange(90) * 300.0, np.sin(np.arange(90))])
    data = training_set(spark, x, x[:, 0] % 7, slot_counts=[30_000]).shuffled(8)
    fitted = REGRESSORS["KR"](data)
    # The driver collects the feature width, then the nine head-block cross products from each
    # partition, then the aggregated vectors.
    assert fitted.converged and fetched_rows == [1, 8] + [1] * (fitted.passes + 2)


@pytest.mark.parametrize("max_listed", [0, 2, 100])
def test_slots_use_code_point_order_whether_inlined_or_joined(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(slots, "MAX_LISTED_VALUES", max_listed)
    schema = "z string, `a.b` int, blank string"
    columns = FeatureColumns(["z", "a.b", "blank"])
    train_df = make_df(
        spark, schema, [("😀", 10), ("Ｚ", 9), ("", 9), (None, None), ("😀", 10)]
    )
    feature_encoder = FeatureEncoder.fit(train_df, columns, HashingEncoder())
    assert feature_encoder.slot_counts == (3, 2, 0)
    assert rows(feature_encoder.slot_positions(), "position", "category", "slot") == [
        (0, "", 0),
        (1, "Ｚ", 1),
        (2, "😀", 2),
        (3, "10", 0),
        (4, "9", 1),
    ]
    test_df = make_df(spark, schema, [("Ｚ", 9, "x"), ("new", 10, ""), (None, 9, "")])
    encoded_df = feature_encoder.transform(test_df)
    vector_cols = dense_features(feature_encoder.slot_counts), sparse_features(
        feature_encoder.slot_counts
    )
    assert rows(encoded_df, "unseen_count", *vector_cols) == [
        (None, None, (None, None, None)),
        (1, [0, 1, 0, 0, 1], (5, [1, 4], [1, 1])),
        (2, [0, 0, 0, 1, 0], (5, [3], [1])),
    ]


@pytest.fixture(scope="module")
def wide_register(spark):
    """Return two rows for each of 100,000 assets, with a rating that sums three effects."""
    features_df = spark.range(2 * NUM_CATEGORY_VALUES, numPartitions=2).selectExpr(
        "id", "id div 2 AS asset", "pmod(hash(id), 5) AS kind", "sin(id) AS share"
    )
    return stage(features_df.withColumn("rating", expr("asset % 7 + kind + 2 * share")))


@pytest.mark.parametrize("method", ["KR", "LR", "PLS"])
def test_high_cardinality_categories_are_not_collected_to_driver(
    spark, wide_register, output, fetched_rows, method
):
    config = TrainingPlan(
        FeatureColumns(["asset", "kind"], numbers=["share"]), "rating", "id"
    )
    feature_encoder = FeatureEncoder.fit(
        wide_register, config.features, HashingEncoder()
    )
    data = config.training_set(
        stage(feature_encoder.transform(wide_register)), feature_encoder
    )
    Model(feature_encoder, REGRESSORS[method](data)).save(spark, output)
    loaded_model = Model.load(spark, output)
    scored_df = stage(loaded_model.transform(wide_register, "score"))
    assert (
        loaded_model.features.slot_counts == (NUM_CATEGORY_VALUES, 5)
        and loaded_model.predictor.converged
    )
    assert max(fetched_rows) <= slots.MAX_LISTED_VALUES + 1

    residuals_df = scored_df.groupBy(expr("string(asset) AS category")).agg(
        expr("sum(rating - score) AS total"),
        expr("avg(pow(rating - score, 2)) AS squared"),
    )
    effects_df = (
        category_effects(loaded_model)
        .filter("column_name = 'asset'")
        .join(residuals_df, "category")
    )
    max_gradient, rmse = effects_df.selectExpr(
        "max(abs(total - effect))", "sqrt(avg(squared))"
    ).first()
    # At the ridge optimum, each category's weight equals the sum of its rows' residuals.
    assert {"KR": max_gradient < 1e-6, "LR": rmse < 1e-6, "PLS": rmse < 0.5}[method]


@pytest.mark.parametrize("method", ["LR", "MLP"])
def test_weights_too_large_to_broadcast_are_joined(spark, monkeypatch, method):
    schema = "id long, town int, kind int, size double"
    register_df = make_df(spark, schema, [(n, n % 12, n % 7, n / 9) for n in range(60)])
    config = TrainingPlan(
        FeatureColumns(["town", "kind"], numbers=["size"]), "size", "id"
    )
    feature_encoder = FeatureEncoder.fit(register_df, config.features, HashingEncoder())
    layer_sizes = np.array([20, 3, 1])
    weights = np.random.default_rng(0).normal(size=67)
    predictors = {
        "LR": linear.LinearModel(weights[:20], 1.0),
        "MLP": Network(layer_sizes, weights, False),
    }
    test_df = register_df.union(
        make_df(spark, schema, [(60, 99, 1, 0.5), (61, None, 1, 0.5)])
    )
    expected = rows(
        Model(feature_encoder, predictors[method]).transform(test_df, "score")
    )
    monkeypatch.setattr(model, "MAX_BROADCAST_SLOT_BYTES", 100)
    joined_df = Model(feature_encoder, predictors[method]).transform(test_df, "score")
    assert "Join" in get_physical_plan(joined_df) and rows(joined_df) == [
        pytest.approx(row) for row in expected
    ]
