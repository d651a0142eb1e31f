"""Batch scoring jobs for risk-score models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, lit

from ganttry.common.scaling import spread
from ganttry.common.workspace import checkpoint, stage
from ganttry.functions.core import ColumnLike, column
from ganttry.functions.parsing import parse_number
from ganttry.jobs.risk_models import TrainingPlan, train_risk_model
from ganttry.models.features import FeatureColumns
from ganttry.models.model import Model
from ganttry.operators.cleaning import drop_missing, require_columns, cast_to_double
from ganttry.operators.embedding import TextEncoder
from ganttry.operators.metrics import rmse
from ganttry.sources import sheets
from ganttry.sources.csv import read_table_or_csv, write_csv
from ganttry.sources.files import FileSource, read_files
from ganttry.sources.releases import Release, publish_release

SCORE_MARGIN = 1


def score_range(score: ColumnLike) -> tuple[Column, Column]:
    """Return `score_low` and `score_high`. The margin is fixed; it is not a confidence interval."""
    score = column(score)
    return (score - SCORE_MARGIN).alias("score_low"), (score + SCORE_MARGIN).alias(
        "score_high"
    )


def score_risks(
    spark: SparkSession,
    model_dir: str,
    risks: DataFrame | str,
    output_dir: str,
    key_col: str = "risk_id",
    encoder: TextEncoder | None = None,
) -> Release:
    """Score a DataFrame or CSV of risks with a saved model.

    The release contains `scores` (key_col, outcome, score, score_low, score_high) for every risk.
    Rows with the outcome 'missing_input' or 'unseen_category' get a null score and are also written
    to `quarantine`.
    """
    model = Model.load(spark, model_dir, encoder)
    feature_cols = model.features.columns
    risks = read_table_or_csv(spark, risks, key_col)
    require_columns(risks, [key_col, *feature_cols.names], "risk")
    risks = cast_to_double(
        risks.select(*map(column, [key_col, *feature_cols.names])), feature_cols.numbers
    )
    outcome = expr("""
        CASE WHEN prediction IS NULL THEN 'missing_input'
             WHEN unseen_count > 0 THEN 'unseen_category'
             ELSE 'scored' END""")
    predictions = checkpoint(model.transform(spread(risks, key_col), "prediction"))
    results = predictions.withColumn("outcome", outcome)
    score = expr("if(outcome = 'scored', prediction, NULL)")
    outputs = {
        "scores": results.select(
            column(key_col), "outcome", score.alias("score"), *score_range(score)
        ),
        "quarantine": results.filter("outcome != 'scored'").drop(
            "prediction", "unseen_count"
        ),
    }
    return publish_release(spark, output_dir, outputs)


def score_csv_registers(
    spark: SparkSession,
    source: FileSource,
    features: FeatureColumns,
    label_col: str,
    encoder: TextEncoder,
    output_dir: str,
    method: str = "SVR",
) -> Release:
    """Train on the rated records of a CSV register or directory, and score the unrated records.

    Each file is parsed with its own header, and absent columns are treated as missing values. The
    model and its evaluation are written by `train_risk_model`. The returned release, in
    `output_dir/scores`, contains `scores` and a `csv` copy, with each record's file, row number,
    `rating`, `prediction` and `outcome` ('train', 'test', 'scored' or 'skipped'). If the training
    set is empty, all predictions are null.
    """
    register = stage(_read_csv_records(spark, source, features, label_col))
    config = TrainingPlan(features, label_col, key="record")
    rated_predictions = train_risk_model(
        spark, register, encoder, output_dir, method, config
    ).table("predictions")
    unrated = drop_missing(
        register.filter(column(label_col).isNull()), subset=features.names
    )
    if rated_predictions.isEmpty():
        null_prediction = lit(None).cast("double").alias("prediction")
        rated_predictions = config.clean(register).select(
            "record", lit(True).alias("is_test"), null_prediction
        )
        unrated_predictions = unrated.select("record", null_prediction)
    else:
        unrated_predictions = Model.load(
            spark, f"{output_dir}/model", encoder
        ).transform(unrated, "prediction")
    outcomes = rated_predictions.selectExpr(
        "record", "if(is_test, 'test', 'train') AS outcome", "prediction"
    )
    outcomes = outcomes.union(
        unrated_predictions.selectExpr("record", "'scored'", "prediction")
    )
    lineage_df = register.select(
        "record", "file_id", "file_path", "row_no", column(label_col).alias("rating")
    )
    scores = checkpoint(
        lineage_df.join(outcomes, "record", "left")
        .fillna("skipped", "outcome")
        .drop("record")
    )
    outputs = {"scores": scores, "csv": partial(write_csv, scores, bom=True)}
    return publish_release(spark, f"{output_dir}/scores", outputs)


def _read_csv_records(
    spark: SparkSession, source: FileSource, features: FeatureColumns, label_col: str
) -> DataFrame:
    parsed = sheets.read_sheets(read_files(spark, source, "*.csv"), sheets.CSV_SHEETS)
    return sheets.sheet_rows(sheets.sheet_blocks(parsed)).select(
        expr("file_id || ':' || row_no AS record"),
        "file_id",
        "file_path",
        "row_no",
        *(
            sheets.cell_under(name).alias(name)
            for name in [*features.categories, *features.texts]
        ),
        *(
            parse_number(sheets.cell_under(name)).alias(name)
            for name in [*features.numbers, label_col]
        ),
    )


def error_by_group(
    model: Model, df: DataFrame, group: str, label_col: str
) -> DataFrame:
    """Compute per-group counts, means, RMSE and the fraction of labels within the score range."""
    in_range = column(label_col).between(*score_range("score"))
    return (
        model.transform(df, "score")
        .groupBy(column(group))
        .agg(
            count("*").alias("row_count"),
            avg(column(label_col)).alias("mean_rating"),
            avg("score").alias("mean_score"),
            rmse(label_col, "score").alias("rmse"),
            avg(in_range.cast("double")).alias("share_in_range"),
        )
    )
