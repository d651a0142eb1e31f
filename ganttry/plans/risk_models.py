"""Queries that train, compare and apply risk scoring models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.scaling import spread
from ganttry.common.workspace import new_scratch_path
from ganttry.jobs import risk_models as jobs
from ganttry.jobs.risk_scores import error_by_group, score_risks
from ganttry.models.features import FeatureColumns
from ganttry.models.grouped import score_per_group
from ganttry.operators.cleaning import is_missing, select_rename
from ganttry.operators.embedding import HashingEncoder
from ganttry.plans.inputs import (
    MAIN_BOARD_ID,
    read_as_stream,
    load_cleaned_risks,
    load_lexicon_encoder,
)
from ganttry.plans.register import CARD_FIELDS
from ganttry.sources.tables import load
from ganttry.streaming import requests


def _predictions(spark: SparkSession, folder: str, method: str) -> DataFrame:
    risks_df = load(spark, folder, "risks")
    encoder = load_lexicon_encoder(spark, folder)
    output_path = new_scratch_path(spark, "risk-model")
    return jobs.train_risk_model(spark, risks_df, encoder, output_path, method).table(
        "predictions"
    )


def _board_models(spark: SparkSession, folder: str) -> DataFrame:
    train_df = load_cleaned_risks(spark, folder)
    encoder = load_lexicon_encoder(spark, folder)
    output_path = new_scratch_path(spark, "board-models")
    return jobs.train_models_per_board(train_df, encoder, output_path).table("models")


def _unrated_risks(spark: SparkSession, folder: str) -> DataFrame:
    risks_df = load(spark, folder, "risks")
    return risks_df.filter(is_missing(risks_df, "risk_rating"))


def risk_model_svr(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with support vector regression, the default method."""
    return _predictions(spark, folder, "SVR")


def risk_model_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with least squares linear regression."""
    return _predictions(spark, folder, "LR")


def risk_model_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with a random forest of 100 trees of depth 5."""
    return _predictions(spark, folder, "RF")


def risk_model_neural(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with a multilayer perceptron that has hidden layers of 300 and 3 units."""
    return _predictions(spark, folder, "MLP")


def risk_model_pls(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with two-component partial least squares regression."""
    return _predictions(spark, folder, "PLS")


def risk_model_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with kernel ridge regression using a linear kernel."""
    return _predictions(spark, folder, "KR")


def risk_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the test error of all six methods on the same split, best first."""
    risks_df = load(spark, folder, "risks")
    encoder = load_lexicon_encoder(spark, folder)
    output_path = new_scratch_path(spark, "risk-models")
    return jobs.compare_risk_models(spark, risks_df, encoder, output_path).table(
        "report"
    )


def board_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ratings with the default method, trained directly on the main board's cards."""
    saves_df = load(spark, folder, "board_cards")
    encoder = load_lexicon_encoder(spark, folder)
    output_path = new_scratch_path(spark, "board-model")
    release = jobs.train_board_model(
        spark, saves_df, MAIN_BOARD_ID, CARD_FIELDS, encoder, output_path
    )
    return release.table("predictions")


def risk_models_per_board(spark: SparkSession, folder: str) -> DataFrame:
    """Train a small model per board and return its row count, RMSE and weight norm."""
    models_df = _board_models(spark, folder)
    return models_df.selectExpr(
        "`group` AS board_id", "row_count", "rmse", "weight_norm"
    )


def score_risks_by_board(spark: SparkSession, folder: str) -> DataFrame:
    """Score each unrated risk with its board's model; null if the model or inputs are missing."""
    unrated_df = select_rename(_unrated_risks(spark, folder), jobs.BOARD_MODEL_COLUMNS)
    scored_df = score_per_group(
        unrated_df, _board_models(spark, folder), load_lexicon_encoder(spark, folder)
    )
    return scored_df.selectExpr("key AS risk_id", "`group` AS board_id", "score")


def risk_rating_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of each board and category value on the rating, all else being equal.

    This shows, for example, which boards rate the same kind of risk higher than others do.
    """
    config = jobs.TRAINING_CONFIG_WITH_BOARDS
    encoder = load_lexicon_encoder(spark, folder)
    train_df = config.clean(load(spark, folder, "risks"))
    return jobs.category_effects(jobs.fit_on_all_rows(train_df, encoder, "KR", config))


def risk_rating_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return random forest importances for the text, numeric, board and categorical features."""
    config = jobs.TRAINING_CONFIG_WITH_BOARDS
    encoder = load_lexicon_encoder(spark, folder)
    train_df = config.clean(load(spark, folder, "risks"))
    return jobs.forest_importances(
        spark, jobs.fit_on_all_rows(train_df, encoder, "RF", config)
    )


def task_hours_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each task's planned hours with a least squares prediction from its code and project.

    The cardinality of both columns grows with the portfolio, so this model has thousands of
    collinear one-hot features.
    """
    features = FeatureColumns(categories=("project", "task_code"))
    config = jobs.TrainingPlan(
        features, "target_drtn_hr_cnt", "row_id", min_category_rows=1
    )
    tasks_df = load(spark, folder, "xer_task").select(
        config.key, *features.names, config.label
    )
    train_df = config.clean(tasks_df.filter(f"abs({config.label}) < double('inf')"))
    model = jobs.fit_on_all_rows(train_df, HashingEncoder(), "LR", config)
    return model.transform(train_df, "expected_hours").drop("unseen_count")


def risk_error_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ridge model's training error by region."""
    train_df = load_cleaned_risks(spark, folder)
    model = jobs.fit_on_all_rows(train_df, load_lexicon_encoder(spark, folder), "KR")
    return error_by_group(model, spread(train_df, "risk_id"), "regions", "risk_rating")


def score_unrated_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a ridge model, then return scores and score ranges for the unrated risks."""
    unrated_df = _unrated_risks(spark, folder)
    output_path = new_scratch_path(spark, "scores")
    model = jobs.fit_on_all_rows(
        load_cleaned_risks(spark, folder), load_lexicon_encoder(spark, folder), "KR"
    )
    model.save(spark, f"{output_path}/model")
    return score_risks(
        spark, f"{output_path}/model", unrated_df, f"{output_path}/scores"
    ).table("scores")


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream with a saved ridge model and return the responses."""
    config = jobs.TrainingPlan(jobs.MINIMAL_FEATURES)
    output_path = new_scratch_path(spark, "requests")
    train_df = load_cleaned_risks(spark, folder)
    encoder = load_lexicon_encoder(spark, folder)
    jobs.fit_on_all_rows(train_df, encoder, "KR", config).save(
        spark, f"{output_path}/model"
    )
    requests_df = read_as_stream(spark, folder, "score_requests")
    requests.score_requests(
        f"{output_path}/model", requests_df, f"{output_path}/answers"
    ).awaitTermination()
    return requests.answers(spark, f"{output_path}/answers")


def request_daily_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, invalid payloads and unseen categories per day in the scoring stream."""
    categories_df = load_cleaned_risks(spark, folder).select("risk_category")
    requests_df = read_as_stream(spark, folder, "score_requests")
    output_path = new_scratch_path(spark, "days")
    requests.monitor_requests(
        requests_df, categories_df, output_path
    ).awaitTermination()
    return requests.read_daily_counts(spark, output_path)
