"""Jobs that train and evaluate risk-score models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, sqrt, var_pop, when

from ganttry.common.scaling import spread
from ganttry.common.workspace import checkpoint, stage
from ganttry.functions.core import column
from ganttry.models.features import (
    FeatureColumns,
    FeatureEncoder,
    dense_features,
    sparse_features,
)
from ganttry.models.forest import Forest
from ganttry.models.grouped import fit_ridge_per_group
from ganttry.models.model import REGRESSORS, Model, resolve_method, fit_or_abstain
from ganttry.models.training import TrainingSet, Untrained
from ganttry.operators import cleaning
from ganttry.operators.cards import extract_card_columns
from ganttry.operators.embedding import TextEncoder
from ganttry.operators.metrics import rmse
from ganttry.operators.splitting import TEST_SHARE, hold_out_condition, seeded_hash
from ganttry.session import run_concurrently
from ganttry.sources.collection import CollectionSource, read_collection
from ganttry.sources.csv import read_table_or_csv
from ganttry.sources.releases import Release, publish_release

RISK_FEATURES = FeatureColumns(
    categories=("regions", "risk_category", "stakeholder", "risk_type"),
    texts=("risk_description", "risk_driver", "risk_impact"),
    numbers=("cost_share",),
)
MINIMAL_FEATURES = FeatureColumns(
    categories=("risk_category",), texts=("risk_description",)
)

# Maps the column names that `ganttry.models.grouped` expects to register columns.
BOARD_MODEL_COLUMNS = {
    "key": "risk_id",
    "group": "board_id",
    "category": "risk_category",
    "text": "risk_description",
    "label": "risk_rating",
}

_FEATURE_NAME_SCHEMA = "column_name string, category string"


@dataclass(frozen=True)
class TrainingPlan:
    """Feature and label columns, cleaning rules and train/test split settings for a register.

    `shown` lists passthrough columns, which follow the key in the predictions table.
    """

    features: FeatureColumns = RISK_FEATURES
    label: str = "risk_rating"
    key: str = "risk_id"
    shown: Sequence[str] = ()
    min_category_rows: int = cleaning.MIN_CATEGORY_ROWS
    test_share: float = TEST_SHARE
    seed: int = 0

    def stages(self, register: DataFrame) -> list[cleaning.CleaningStage]:
        """Return the rows remaining after each cleaning stage."""
        required_cols = [*self.features.names, self.label]
        cleaning.require_columns(register, [self.key, *required_cols], "register")
        typed_df = cleaning.cast_to_double(
            register, [*self.features.numbers, self.label]
        )
        return cleaning.cleaning_stages(
            typed_df, self.features.categories, required_cols, self.min_category_rows
        )

    def clean(self, register: DataFrame) -> DataFrame:
        """Drop rows with missing values or rare categories."""
        return self.stages(register)[-1].rows

    def training_set(
        self, encoded: DataFrame, feature_encoder: FeatureEncoder
    ) -> TrainingSet:
        """Build a `TrainingSet` from rows whose `features` were produced by `feature_encoder`."""
        sampling_hash = seeded_hash(self.key, self.seed + 1).alias("draw")
        train_df = encoded.select(
            sampling_hash, "features", column(self.label).alias("label")
        )
        return TrainingSet(train_df, slot_counts=feature_encoder.slot_counts)


DEFAULT_TRAINING_CONFIG = TrainingPlan()

# The cardinality of `board_id` grows with the register, and so does the one-hot feature count.
TRAINING_CONFIG_WITH_BOARDS = TrainingPlan(
    replace(RISK_FEATURES, categories=(*RISK_FEATURES.categories, "board_id"))
)


def train_risk_model(
    spark: SparkSession,
    register: DataFrame | str,
    encoder: TextEncoder,
    output_dir: str,
    method: str = "SVR",
    config: TrainingPlan = DEFAULT_TRAINING_CONFIG,
    **hyperparams,
) -> Release:
    """Clean a DataFrame or CSV, then train and evaluate one method on a train/test split.

    The model is saved to `output_dir/model`. The returned release, in `output_dir/evaluation`,
    contains the reloaded model's `predictions` for all cleaned rows and a `report` of row counts
    and test error. If the training set is empty, there are no predictions and no model is saved.
    `hyperparams` are passed to the training method, e.g. `landmarks` and `tolerance` for 'SVR'.
    """
    fit = resolve_method(REGRESSORS, method, **hyperparams)
    feature_encoder, encoded = _prepare_features(
        read_table_or_csv(spark, register, config.key), encoder, config
    )
    train_set = config.training_set(encoded.filter("NOT is_test"), feature_encoder)
    if train_set.width:
        Model(feature_encoder, fit(train_set)).save(spark, f"{output_dir}/model")
        model = Model.load(spark, f"{output_dir}/model", encoder)
        predictions = checkpoint(model.predict(encoded, "prediction").drop("features"))
    else:
        predictions = (
            encoded.limit(0).drop("features").withColumn("prediction", lit(0.0))
        )
    report = _build_holdout_report(
        predictions.withColumn("method", lit(method)), config.label
    )
    return publish_release(
        spark,
        f"{output_dir}/evaluation",
        {"predictions": predictions, "report": report},
    )


def train_board_model(
    spark: SparkSession,
    collection: CollectionSource,
    board_id: str,
    fields: Mapping[str, str],
    encoder: TextEncoder,
    output_dir: str,
    method: str = "SVR",
    features: FeatureColumns = MINIMAL_FEATURES,
    label_col: str = "risk_rating",
) -> Release:
    """Run `train_risk_model` on one board's cards. `fields` maps JSON keys to column names."""
    numeric_cols = {*features.numbers, label_col}
    register = extract_card_columns(
        read_collection(spark, collection, board_id),
        texts={key: name for key, name in fields.items() if name not in numeric_cols},
        numbers={key: name for key, name in fields.items() if name in numeric_cols},
    )
    config = TrainingPlan(features, label_col, key="card_id", shown=features.categories)
    return train_risk_model(spark, stage(register), encoder, output_dir, method, config)


def compare_risk_models(
    spark: SparkSession,
    register: DataFrame | str,
    encoder: TextEncoder,
    output_dir: str,
    config: TrainingPlan = DEFAULT_TRAINING_CONFIG,
) -> Release:
    """Train every method on the same split and save the best model to `output_dir/model`.

    The returned release contains all test set `predictions` and a `report` that ranks the methods.
    If the training set is empty, predictions and errors are null and the saved model predicts null.
    """
    feature_encoder, encoded = _prepare_features(
        read_table_or_csv(spark, register, config.key), encoder, config
    )
    train_set = config.training_set(encoded.filter("NOT is_test"), feature_encoder)
    # All methods share the summary, so compute it before they start running concurrently.
    train_count = train_set.summary.rows if train_set.width else 0
    fit_tasks = [partial(fit_or_abstain, fit, train_set) for fit in REGRESSORS.values()]
    models = (
        Model(feature_encoder, predictor)
        for predictor in run_concurrently(spark, fit_tasks)
    )
    models_by_method = dict(zip(REGRESSORS, models))
    for method, model in models_by_method.items():
        encoded = model.predict(encoded, method)
    predictions = checkpoint(encoded.drop("features")).unpivot(
        [column(config.key), "is_test", column(config.label)],
        list(models_by_method),
        "method",
        "prediction",
    )
    report_input = predictions
    if not train_count:
        placeholder_df = spark.createDataFrame(
            [[method] for method in models_by_method], "method string"
        )
        report_input = predictions.unionByName(placeholder_df, allowMissingColumns=True)
    ranked = (
        _build_holdout_report(report_input, config.label)
        .agg(expr("sort_array(collect_list(struct(rmse, struct(*) AS line))) AS lines"))
        .selectExpr("posexplode(lines.line) AS (position, line)")
        .selectExpr("line.*", "position + 1 AS place")
    )
    outputs = {"predictions": predictions.filter("is_test"), "report": ranked}
    release = publish_release(spark, f"{output_dir}/evaluation", outputs)
    best = release.table("report").filter("place = 1").first()
    models_by_method[best.method].save(spark, f"{output_dir}/model")
    return release


def fit_on_all_rows(
    cleaned_df: DataFrame,
    encoder: TextEncoder,
    method: str = "SVR",
    config: TrainingPlan = DEFAULT_TRAINING_CONFIG,
) -> Model:
    """Fit a model for inference on all of `cleaned_df`, without holding out a test set.

    If the input is empty, ridge predicts 0, which minimises its penalty, and every other method
    predicts null.
    """
    fit = resolve_method(REGRESSORS, method)
    if method != "KR":
        fit = partial(fit_or_abstain, fit)
    feature_encoder = FeatureEncoder.fit(cleaned_df, config.features, encoder)
    train_set = config.training_set(
        feature_encoder.transform(spread(cleaned_df, config.key)), feature_encoder
    )
    return Model(
        feature_encoder, fit(replace(train_set, rows=checkpoint(train_set.rows)))
    )


def store_features(
    register: DataFrame,
    encoder: TextEncoder,
    output_dir: str,
    config: TrainingPlan = DEFAULT_TRAINING_CONFIG,
    sparse: bool = False,
) -> Release:
    """Publish `features` for every complete row, rated or not, and the one-hot mapping `slots`.

    With `sparse`, which suits high-cardinality categories, features are (size, indices, values).
    """
    feature_encoder = FeatureEncoder.fit(
        config.clean(register), config.features, encoder
    )
    complete_df = cleaning.drop_missing(register, subset=config.features.names)
    encoded = feature_encoder.transform(spread(complete_df, config.key))
    feature_vector = (sparse_features if sparse else dense_features)(
        feature_encoder.slot_counts
    ).alias("features")
    outputs = {
        "features": encoded.select(column(config.key), feature_vector, "unseen_count")
    }
    if feature_encoder.slots:
        outputs["slots"] = feature_encoder.slot_positions()
    return publish_release(register.sparkSession, output_dir, outputs)


def category_effects(model: Model) -> DataFrame:
    """Return a linear model's coefficient per category value as (column_name, category, effect)."""
    slots = model.features.slot_positions()
    coefficients = model.predictor.weights[: sum(model.features.slot_counts)]
    coefficient_table = pa.table(
        {"position": np.arange(len(coefficients)), "effect": coefficients}
    )
    joined = slots.join(
        slots.sparkSession.createDataFrame(coefficient_table), "position"
    )
    return joined.select("column_name", "category", "effect")


def forest_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return a random forest's feature importances as (column_name, category, splits, share).

    `share` is the feature's fraction of the total reduction in squared error over all splits.
    Categorical columns have one row per value; text and numeric columns have a single row with a
    null `category`. Features that no split uses are omitted, and an untrained model has no rows.
    """
    forest = model.predictor
    columns = model.features.columns
    if isinstance(forest, Untrained):
        return spark.createDataFrame(
            [], f"{_FEATURE_NAME_SCHEMA}, splits long, share double"
        )
    if not isinstance(forest, Forest):
        raise ValueError("This model is not a forest; train it with the method 'RF'")
    embedding_dim = (len(forest.edges) - len(columns.numbers)) // max(
        len(columns.texts), 1
    )
    continuous_names = [
        *(name for name in columns.texts for _ in range(embedding_dim)),
        *columns.numbers,
    ]
    continuous_rows = [
        (name, None, position)
        for position, name in enumerate(continuous_names, forest.bins.slots)
    ]
    feature_lookup = spark.createDataFrame(
        continuous_rows, f"{_FEATURE_NAME_SCHEMA}, position long"
    )
    if model.features.slots:
        feature_lookup = feature_lookup.unionByName(
            model.features.slot_positions().select(*feature_lookup.columns)
        )
    return (
        feature_lookup.join(spark.createDataFrame(forest.importances()), "position")
        .groupBy("column_name", "category")
        .agg(F.sum("splits").alias("splits"), F.sum("share").alias("share"))
    )


def train_models_per_board(
    cleaned_df: DataFrame, encoder: TextEncoder, output_dir: str
) -> Release:
    """Fit one ridge model per board on category and description, and publish them as `models`."""
    train_df = cleaning.select_rename(cleaned_df, BOARD_MODEL_COLUMNS).dropna(
        subset="group"
    )
    return publish_release(
        cleaned_df.sparkSession,
        output_dir,
        {"models": fit_ridge_per_group(train_df, encoder)},
    )


def _prepare_features(
    register: DataFrame, encoder: TextEncoder, config: TrainingPlan
) -> tuple[FeatureEncoder, DataFrame]:
    """Fit the feature encoder on the training split and encode all cleaned rows.

    Return the encoder and a DataFrame of (key, passthrough columns, is_test, label, features).
    """
    cleaned_df = config.clean(register)
    # Filtering out incomplete rows scans the text columns, so checkpoint a narrow projection for
    # the passes that do not need them.
    narrow_df = checkpoint(
        cleaned_df.select(*map(column, [config.key, *config.features.categories]))
    )
    is_test = hold_out_condition(narrow_df, config.key, config.test_share, config.seed)
    feature_encoder = FeatureEncoder.fit(
        narrow_df.filter(~is_test), config.features, encoder
    )
    encoded = feature_encoder.transform(spread(cleaned_df, config.key)).withColumn(
        "is_test", is_test
    )
    output_cols = [config.key, *config.shown, "is_test", config.label, "features"]
    return feature_encoder, checkpoint(encoded.select(*map(column, output_cols)))


def _build_holdout_report(predictions: DataFrame, label_col: str) -> DataFrame:
    """Report row counts, test RMSE and the RMSE of a training-mean baseline for each method."""
    is_test = col("is_test")
    test_label = when(is_test, column(label_col))
    train_label = when(~is_test, column(label_col))
    baseline_rmse = sqrt(
        var_pop(test_label) + (avg(test_label) - avg(train_label)) ** 2
    )
    return predictions.groupBy("method").agg(
        count(train_label).alias("train_rows"),
        count(test_label).alias("test_rows"),
        rmse(test_label, "prediction").alias("rmse"),
        baseline_rmse.alias("baseline_rmse"),
    )
