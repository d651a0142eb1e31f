"""Queries that profile the risk register and prepare it for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.workspace import checkpoint, new_scratch_path
from ganttry.jobs.consolidation import (
    BoardRiskSource,
    ServiceRiskSource,
    SheetRiskSource,
    consolidate_risks,
)
from ganttry.jobs.risk_models import (
    DEFAULT_TRAINING_CONFIG,
    TRAINING_CONFIG_WITH_BOARDS,
    RISK_FEATURES,
    store_features,
)
from ganttry.operators import profiling
from ganttry.operators.splitting import train_test_split
from ganttry.plans.inputs import (
    export_to_folder,
    load_cleaned_risks,
    load_lexicon_encoder,
)
from ganttry.sources.releases import Release
from ganttry.sources.service import RecordedService
from ganttry.sources.sheets import ALL_SHEETS
from ganttry.sources.tables import load, load_raw_table

# Mappings from sheet, service and board field names to register column names.
SHEET_FIELDS = {
    "regions": "regions",
    "Risk Description": "risk_description",
    "Risk Rating (Pre.)": "risk_rating",
}
SERVICE_FIELDS = {"Category": "risk_category", "Risk Description": "risk_description"}
CARD_FIELDS = {
    "category": "risk_category",
    "summary": "risk_description",
    "rating": "risk_rating",
}


def consolidated_risk_register(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidate the risks from all sheets, service sites and boards, with source lineage."""
    service = RecordedService(load(spark, folder, "service_responses"))
    sources = (
        SheetRiskSource(
            export_to_folder(spark, folder, "sheet_files", *ALL_SHEETS), SHEET_FIELDS
        ),
        ServiceRiskSource(service, "Risks", SERVICE_FIELDS),
        BoardRiskSource(load(spark, folder, "board_cards"), CARD_FIELDS),
    )
    return consolidate_risks(spark, sources, new_scratch_path(spark, "register")).table(
        "register"
    )


def risk_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each column of the register."""
    return profiling.null_profile(load_raw_table(spark, folder, "risks"))


def risk_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per category value and flag values too rare to train on."""
    return profiling.category_counts(
        load(spark, folder, "risks"), RISK_FEATURES.categories
    )


def risk_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risks usable for training: those with no rare categories or missing values."""
    cleaned_df = DEFAULT_TRAINING_CONFIG.clean(load_raw_table(spark, folder, "risks"))
    return cleaned_df.select("risk_id", *RISK_FEATURES.names, "risk_rating")


def risk_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the risks remaining after each cleaning and splitting stage."""
    return profiling.stage_counts(
        DEFAULT_TRAINING_CONFIG.stages(load(spark, folder, "risks"))
    )


def risk_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the cleaned risks to an 80/20 train/test split."""
    risk_ids_df = checkpoint(load_cleaned_risks(spark, folder).select("risk_id"))
    return train_test_split(risk_ids_df, "risk_id", test_share=0.2, seed=0)


def risk_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build each complete risk's features: one-hot categories, text embeddings and cost share."""
    risks_df = load(spark, folder, "risks")
    output_path = new_scratch_path(spark, "features")
    return store_features(
        risks_df, load_lexicon_encoder(spark, folder), output_path
    ).table("features")


def risk_sparse_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk features plus one-hot encoded boards as sparse indices and values."""
    features_df = _features_with_boards(spark, folder).table("features")
    return features_df.select("risk_id", "features.*", "unseen_count")


def risk_category_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored mapping from `risk_sparse_features` indices to category values."""
    return _features_with_boards(spark, folder).table("slots")


def _features_with_boards(spark: SparkSession, folder: str) -> Release:
    risks_df = load(spark, folder, "risks")
    encoder = load_lexicon_encoder(spark, folder)
    output_path = new_scratch_path(spark, "features")
    return store_features(
        risks_df, encoder, output_path, TRAINING_CONFIG_WITH_BOARDS, sparse=True
    )
