from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ganttry.common.workspace import stage, stage_and_count
from ganttry.jobs import document_types, risk_models, risk_scores
from ganttry.models import features, grouped, training
from ganttry.models import kernel as kernels
from ganttry.models.features import FeatureColumns, FeatureEncoder, dense_features
from ganttry.models.kernel import fit_svr, gaussian_kernel
from ganttry.models.model import CLASSIFIERS, REGRESSORS, Model
from ganttry.models.neural import Network
from ganttry.models.sparse import SparseRows
from ganttry.models.training import TrainingSet
from ganttry.operators.embedding import HashingEncoder
from ganttry.operators.metrics import classification_report, rmse
from ganttry.sources.csv import read_csv
from tests.support import assert_same_rows, collect_dicts, make_df, rows, write_files


def training_set(spark, x, y, classes=0, partitions=2, slot_counts=()):
    df = make_df(
        spark, "id long, features array<double>, label double", zip(range(len(x)), x, y)
    )
    hashed_df = df.selectExpr("xxhash64(id) AS draw", "features", "label")
    return TrainingSet(stage(hashed_df.repartition(partitions)), classes, slot_counts)


def predicted(spark, predictor, x, slot_counts=()):
    df = make_df(spark, "id long, features array<double>", enumerate(x))
    predictions = rows(
        predictor.predict(df, slot_counts=slot_counts), "id", "prediction"
    )
    return np.array([value for _, value in predictions])


def split_trees(forest):
    return [forest.nodes[forest.nodes["tree"] == tree] for tree in range(forest.trees)]


@pytest.fixture(scope="module")
def points():
    return np.random.default_rng(0).uniform(-2, 2, size=(1200, 2))


@pytest.mark.parametrize("method", ["SVR", "RF", "MLP"])
def test_regressors_fit_nonlinear_target_and_round_trip(spark, points, output, method):
    y = 50 + np.abs(points[:, 0]) * 3 + np.sin(points[:, 1])
    model = REGRESSORS[method](training_set(spark, points[200:], y[200:]))
    model.save(spark, output)
    y_pred = predicted(spark, type(model).load(spark, output), points[:200])
    assert np.sqrt(np.mean((y_pred - y[:200]) ** 2)) < 0.3 * y.std()
    assert y_pred == pytest.approx(predicted(spark, model, points[:200]), abs=1e-6)


@pytest.mark.parametrize("method", CLASSIFIERS)
def test_classifiers_fit_circular_boundary_and_predict_only_seen_classes(
    spark, points, method
):
    y = np.where(np.linalg.norm(points, axis=1) < 1.5, 1.0, 3.0)
    model = CLASSIFIERS[method](training_set(spark, points[200:], y[200:], classes=4))
    assert np.mean(predicted(spark, model, points[:200]) == y[:200]) >= 0.9
    assert set(predicted(spark, model, points * 100)) <= {1, 3}


@pytest.mark.parametrize("method", REGRESSORS)
def test_regressors_fit_single_training_row(spark, method):
    model = REGRESSORS[method](training_set(spark, [[1.0, 0.0, 3.0]], [4.0]))
    seen, unseen, missing = predicted(spark, model, [[1.0, 0, 3], [0, 1, 0], None])
    assert abs(seen - 4) < 0.5 and np.isfinite(unseen) and missing is None


def test_only_ridge_accepts_empty_training_set(spark):
    empty_data = training_set(spark, [], [])
    assert REGRESSORS["KR"](empty_data).evaluate(np.ones((2, 3))).tolist() == [0, 0]
    with pytest.raises(ValueError, match="no rows"):
        REGRESSORS["SVR"](empty_data)


def test_svr_converges_to_optimum(spark, points):
    x = points[:60]
    y = np.sin(3 * points[:60, 0]) + points[60:120, 1] / 2
    kernel = gaussian_kernel(x, x, 1 / (2 * x.var()))

    # Coordinate ascent on the dual problem gives a lower bound on the objective at the fitted bias.
    model = fit_svr(training_set(spark, x, y), cost=5, tolerance=1e-4)
    duals, targets = np.zeros(60), y - model.bias
    for i in np.tile(np.arange(60), 500):
        residual = targets[i] - kernel[i] @ duals + duals[i]
        duals[i] = np.clip(np.sign(residual) * max(abs(residual) - 0.1, 0), -5, 5)
    lower_bound = (
        targets @ duals - duals @ kernel @ duals / 2 - 0.1 * np.abs(duals).sum()
    )

    squared_norm = model.weights[:, 0] @ (model.evaluate(model.landmarks) - model.bias)
    objective = (
        squared_norm / 2 + 5 * np.maximum(np.abs(model.evaluate(x) - y) - 0.1, 0).sum()
    )
    assert lower_bound <= objective < 1.01 * lower_bound


def test_least_squares_handles_collinear_features_and_underdetermined_system(spark):
    x = np.random.default_rng(0).normal(size=(5, 6))
    x = np.column_stack([x, x[:, 0], np.full(5, 0.1)])
    y = np.arange(5.0)
    assert REGRESSORS["LR"](training_set(spark, x, y)).evaluate(x) == pytest.approx(
        y, abs=1e-8
    )


def test_tree_aggregation_merges_partial_sums(spark, points, monkeypatch):
    monkeypatch.setattr(training, "MAX_MERGED_BYTES", 1)
    data = training_set(spark, points, points[:, 0], partitions=5)
    products = data.total(lambda blocks: sum(x.cross_products() for x, _ in blocks), 4)
    assert products == pytest.approx((points.T @ points).ravel())
    assert data.summary.rows == len(points)
    assert data.summary.target_variance == pytest.approx([points[:, 0].var()])


def test_all_step_sizes_are_evaluated_in_one_pass_per_block(points):
    candidates = list(np.random.default_rng(0).normal(size=(4, 2, 2)))
    pass_sizes = []

    def violation(outputs, signs):
        pass_sizes.append(len(outputs))
        return 1 - outputs * signs, -signs

    blocks = [(SparseRows.of(points), np.sign(points))]
    batched = kernels._losses_and_gradients(violation, candidates, blocks)
    assert pass_sizes == [len(points)]
    expected = [
        kernels._losses_and_gradients(violation, [w], blocks)[0] for w in candidates
    ]
    assert batched == pytest.approx(np.array(expected))


def test_cached_blocks_are_read_intact_in_small_arrow_batches(spark, points):
    def widen_blocks(blocks):
        for x, y in blocks:
            for shift in range(8):
                yield x.with_values(np.tile(x.values, 300) + shift), y

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def summarize_blocks(blocks):
        return np.array([(len(x), x.values.sum(), y.sum()) for x, y in blocks])

    data = training_set(spark, points, points[:, 0], partitions=1).mapped(
        widen_blocks, np.float64
    )
    sizes = [
        size for (size,) in rows(data.rows.mapInArrow(get_batch_sizes, "size long"))
    ]
    assert sum(sizes) > 40 << 20 and max(sizes) < 12 << 20
    expected = [
        (len(points), 300 * (points + n).sum(), points[:, 0].sum()) for n in range(8)
    ]
    assert data.total(summarize_blocks, 24) == pytest.approx(np.ravel(expected))


def test_kernel_matrix_is_computed_in_chunks(points):
    basis = kernels._KernelBasis(SparseRows.of(points[:512]), 0.5, is_classifier=False)
    chunks, targets = zip(*basis.expand([(SparseRows.of(points), points[:, :1])]))
    assert max(chunk.values.nbytes for chunk in chunks) < 3 << 20
    values = np.vstack([chunk.values[:, :-1] for chunk in chunks])
    assert np.allclose(
        values, gaussian_kernel(points, points[:512], 0.5), rtol=1e-12, atol=0
    )
    assert np.array_equal(np.vstack(targets), points[:, :1])


def test_large_partial_sums_are_merged_before_collect(spark, points, fetched_rows):
    data = training_set(spark, points, points[:, 0]).shuffled(6)
    total = data.total(
        lambda blocks: sum(np.full(40_000, len(x)) for x, _ in blocks), 40_000
    )
    assert set(total) == {len(points)} and fetched_rows == [1]


@pytest.mark.parametrize("is_classifier", [False, True])
def test_network_gradient_matches_finite_differences(is_classifier):
    rng = np.random.default_rng(0)
    make_network = partial(Network, np.array([2, 4, 3, 2]), is_classifier=is_classifier)
    x = rng.normal(size=(6, 2))
    y = np.eye(2)[[0, 1] * 3]
    parameters = rng.normal(size=35)

    def mean_loss(values):
        return make_network(values).loss(make_network(values).activations(x)[-1], y)[
            0
        ] / len(x)

    steps = 1e-6 * np.eye(35)
    loss_diffs = [
        mean_loss(parameters + step) - mean_loss(parameters - step) for step in steps
    ]
    numerical_gradient = np.array(loss_diffs) / 2e-6
    assert make_network(parameters).gradient(x, y) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_forest_has_expected_size_and_depth_and_is_independent_of_partitioning(
    spark, points
):
    first, second = (
        REGRESSORS["RF"](
            training_set(spark, points, points.sum(axis=1), partitions=partitions)
        )
        for partitions in (1, 3)
    )
    trees = split_trees(first)
    assert len(trees) == 100 and {tree["depth"].max() for tree in trees} == {5}
    assert len({tuple(tree[["feature", "cut"]].tolist()) for tree in trees}) == 100
    bootstrap_sizes = first.weights[:100].tolist()
    assert bootstrap_sizes == pytest.approx([len(points)] * 100, rel=0.15)
    assert np.array_equal(
        predicted(spark, first, points), predicted(spark, second, points)
    )


def test_binary_forest_predicts_after_session_uses_observation(spark, points):
    stage_and_count(spark.range(1))
    y = (points[:, 0] > 0).astype(float)
    forest = CLASSIFIERS["RF"](
        training_set(spark, points, y, classes=2), trees=5, max_depth=4
    )
    *y_pred, missing = predicted(spark, forest, [*points[:99], None])
    assert np.mean(y_pred == y[:99]) >= 0.9 and missing is None


def test_kernel_fit_reports_convergence(spark, points):
    data = training_set(spark, points, np.abs(points[:, 0]))
    with pytest.warns(RuntimeWarning, match="still improving"):
        model = fit_svr(data, landmarks=20, max_passes=1, tolerance=0)
    assert (len(model.landmarks), model.passes, model.converged) == (20, 1, False)
    assert fit_svr(data, landmarks=20).converged


def test_network_trains_on_all_rows_with_over_1000_classes(spark, output):
    name_expr = "translate(string(id), '0123456789', 'abcdefghij') AS file_name"
    docs_df = spark.range(1001).selectExpr(
        "id AS doc_no", name_expr, "'type ' || id AS doc_type"
    )
    saved_model = document_types.train_classifier(
        spark, docs_df, HashingEncoder(64), output, "MLP"
    )
    model = Model.load(spark, saved_model)
    assert model.predictor.trained_rows == model.labels.count() == 1001
    unlabeled_df = docs_df.selectExpr("doc_no", "file_name", "string(NULL) AS doc_type")
    release = document_types.predict_missing_types(
        spark, saved_model, unlabeled_df, f"{output}/types"
    )
    predictions_df = release.table("types")
    assert predictions_df.filter("predicted_type LIKE 'type %'").count() == 1001
    assert predictions_df.filter("predicted_type = 'type ' || doc_no").count() >= 60


def test_high_cardinality_category_gets_one_feature_slot_per_value(spark):
    train_df = spark.range(5000).selectExpr(
        "id", "string(id) AS kind", "double(id % 7) AS rating"
    )
    config = risk_models.TrainingPlan(
        FeatureColumns(["kind"]), "rating", "id", min_category_rows=1
    )
    model = risk_models.fit_on_all_rows(
        config.clean(train_df).coalesce(1), HashingEncoder(), "KR", config
    )
    test_df = make_df(spark, "kind string", [["4999"], ["12"], ["new"], [None]])
    assert {
        len(row.features or [0]) for row in model.features.transform(test_df).collect()
    } == {1}
    assert rows(model.transform(test_df, "score"), "kind", "unseen_count", "score") == [
        (None, None, None),
        ("12", 0, 12 % 7 / 2),
        ("4999", 0, 4999 % 7 / 2),
        ("new", 1, 0),
    ]


def test_per_group_models_are_independent_of_slice_size(spark, odd_folder, encoder):
    risks_df = spark.read.parquet(f"{odd_folder}/risks.parquet").dropna()
    columns = [
        "risk_id",
        "board_id",
        "risk_category",
        "risk_description",
        "risk_rating",
    ]
    df = risks_df.select(*columns).toDF("key", "group", "category", "text", "label")
    models_df = stage(grouped.fit_ridge_per_group(df, encoder, slice_rows=4))
    assert_same_rows(
        collect_dicts(models_df.select("group", "rmse", "weight_norm")),
        collect_dicts(
            grouped.fit_ridge_per_group(df, encoder).select(
                "group", "rmse", "weight_norm"
            )
        ),
    )
    scored_df = grouped.score_per_group(df, models_df, encoder)
    rmse_df = scored_df.groupBy("group").agg(rmse("label", "score").alias("rmse"))
    assert_same_rows(
        collect_dicts(rmse_df), collect_dicts(models_df.select("group", "rmse"))
    )


def test_unknown_categories_encode_as_zeros_or_raise(spark):
    columns = FeatureColumns(categories=["a.b"])
    fitted = FeatureEncoder.fit(
        make_df(spark, "`a.b` string", "bab"), columns, HashingEncoder()
    )
    test_df = make_df(spark, "`a.b` string", [*"abz", [None]])
    dense_df = fitted.transform(test_df).withColumn(
        "features", dense_features(fitted.slot_counts)
    )
    assert rows(dense_df) == [
        (None, None, None),
        ("a", [1, 0], 0),
        ("b", [0, 1], 0),
        ("z", [0, 0], 1),
    ]
    with pytest.raises(Exception, match="Unknown a.b: z"):
        fitted.transform(test_df, unknown="error").collect()


@pytest.mark.parametrize("max_listed", [1, 100])
def test_label_encoding_uses_code_point_order_and_round_trips(
    spark, monkeypatch, max_listed
):
    monkeypatch.setattr(features, "MAX_LISTED_LABELS", max_listed)
    labeled_df = make_df(spark, "kind string", "b😀Ｚ도Bb")
    codes_df = features.label_codes(labeled_df, "kind")
    assert rows(codes_df) == [("B", 0), ("b", 1), ("도", 2), ("Ｚ", 3), ("😀", 4)]
    encoded_df = features.encode_labels(labeled_df, codes_df, "kind", "code")
    assert (
        features.decode_labels(encoded_df, codes_df, "code", "back")
        .filter("back = kind")
        .count()
        == 6
    )


def test_classification_report(spark):
    df = make_df(
        spark, "truth string, guess string", ["AA", "AB", "BB", "CB", ("A", None)]
    )
    report = rows(
        classification_report(df, "truth", "guess"), "row_kind", "label", "f1_score"
    )
    assert [row[2] for row in report] == pytest.approx(
        [0.5, 2 / 3, 0.5, 0, 7 / 18, 11 / 24]
    )


def test_trains_from_csv_and_scores_with_saved_model(spark, tmp_path, output):
    lines = [
        f"{'AB'[n % 2]},{'big ' * (n % 3)}risk,{n % 2 * 4 + n % 3}" for n in range(30)
    ]
    train_csv = "\n".join(
        ["Risk Type,Text (en.),Risk Rating", *lines, "A,late,TBD", "C,rare,1"]
    )
    scoring_csv = "Risk Type,Text (en.)\nB,risk\nC,risk\nC,\n"
    input_dir = write_files(
        tmp_path / "in", {"register.csv": train_csv, "asked.csv": scoring_csv}
    )
    config = risk_models.TrainingPlan(
        FeatureColumns(["Risk Type"], ["Text (en.)"]), "Risk Rating"
    )
    args = (spark, f"{input_dir}/register.csv", HashingEncoder(16), output)
    report = risk_models.train_risk_model(*args, "LR", config).table("report").first()
    assert (report.train_rows, report.test_rows) == (24, 6)
    assert report.rmse < 1e-6 < report.baseline_rmse

    release = risk_scores.score_risks(
        spark, f"{output}/model", f"{input_dir}/asked.csv", output
    )
    assert rows(release.table("scores")) == [
        (0, "scored", pytest.approx(4), pytest.approx(3), pytest.approx(5)),
        (1, "unseen_category", None, None, None),
        (2, "missing_input", None, None, None),
    ]
    assert rows(release.table("quarantine"), "risk_id") == [(1,), (2,)]
    with pytest.raises(ValueError, match="Unknown method"):
        risk_models.train_risk_model(*args, "GBM", config)
    with pytest.raises(ValueError, match="regions"):
        risk_models.train_risk_model(*args)


def test_board_with_one_valid_card_yields_no_predictions(spark, encoder, output):
    cards = [
        f'{{"boardId":"b","c":"x","t":"crane","r":{rating}}}'
        for rating in [1, *["null"] * 4]
    ]
    cards_df = make_df(
        spark, "board_cards", [(n, str(n), None, card) for n, card in enumerate(cards)]
    )
    field_mapping = {"c": "risk_category", "t": "risk_description", "r": "risk_rating"}
    release = risk_models.train_board_model(
        spark, cards_df, "b", field_mapping, encoder, output
    )
    assert rows(release.table("predictions")) == []


def test_classifies_korean_documents_from_csv(spark, tmp_path, encoder, output):
    lines = [
        f"{n}_{label}.pdf,{label}" for n, label in enumerate(["도면", "보고서"] * 10)
    ]
    input_dir = write_files(
        tmp_path / "in", {"list.csv": "\n".join(["파일명,문서유형", *lines, "x,"])}
    )
    release = document_types.classify_documents(spark, input_dir, encoder, output)
    holdout_df = read_csv(spark, release.part_path("csv"))
    assert holdout_df.columns == ["doc_no", "파일명", "문서유형", "예측 문서유형"]
    assert holdout_df.count() == 4
    for doc_no, name, label, prediction in rows(holdout_df):
        assert lines[int(doc_no)].endswith(label) and (name, prediction) == (
            f"{label} pdf",
            label,
        )
    assert document_types.describe_forest(spark, f"{output}/model").count() == 500
    accuracy_df = release.table("report").filter("row_kind = 'accuracy'")
    assert rows(accuracy_df, "f1_score", "support") == [(1, 4)]


@pytest.mark.parametrize("labelled", [[], [(1, "도면.pdf", "도면")]])
def test_document_jobs_handle_empty_training_set(spark, encoder, output, labelled):
    docs_df = make_df(
        spark, "doc_register", [*labelled, (2, "보고서.pdf"), (3, None, "도면")]
    )
    report_df = document_types.compare_classifiers(
        spark, docs_df, encoder, output
    ).table("report")
    assert rows(report_df) == [
        (m, 0, len(labelled), None, None, None) for m in sorted(CLASSIFIERS)
    ]
    release = document_types.classify_documents(spark, docs_df, encoder, output)
    assert rows(release.table("predictions")) == []
    assert rows(document_types.read_results(release)) == []


def test_classifier_trained_without_labels_predicts_null(spark, encoder, output):
    docs_df = make_df(spark, "doc_register", [(2, "보고서.pdf")])
    saved_model = document_types.train_classifier(spark, docs_df, encoder, output)
    release = document_types.predict_missing_types(
        spark, saved_model, docs_df, f"{output}/types"
    )
    assert rows(release.table("types")) == [(2, "보고서 pdf", None)]
    votes_df = document_types.count_forest_votes(
        spark, saved_model, docs_df, f"{output}/votes"
    ).table("votes")
    assert (
        rows(votes_df) == rows(document_types.describe_forest(spark, saved_model)) == []
    )


def test_compare_risk_models_handles_empty_input(spark, encoder, output):
    release = risk_models.compare_risk_models(
        spark, make_df(spark, "risks", []), encoder, output
    )
    expected = [
        (name, 0, 0, None, None, rank)
        for rank, name in enumerate(sorted(REGRESSORS), 1)
    ]
    assert rows(release.table("report")) == expected
