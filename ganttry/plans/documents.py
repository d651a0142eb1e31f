"""Queries that train document type classifiers and audit the document register's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.workspace import new_scratch_path
from ganttry.jobs import document_types as jobs
from ganttry.operators.embedding import TextEncoder
from ganttry.operators.metrics import classification_report
from ganttry.plans.inputs import load_lexicon_encoder
from ganttry.sources.csv import write_csv
from ganttry.sources.tables import load


def _job_arguments(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, TextEncoder, str]:
    documents_df = load(spark, folder, "doc_register")
    return (
        documents_df,
        load_lexicon_encoder(spark, folder),
        new_scratch_path(spark, "document-types"),
    )


def _predictions(spark: SparkSession, folder: str, method: str) -> DataFrame:
    evaluation = jobs.classify_documents(spark, *_job_arguments(spark, folder), method)
    return evaluation.table("predictions")


def doc_name_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled documents with cleaned, embedded names and label-encoded types."""
    return jobs.prepare_documents(spark, *_job_arguments(spark, folder)).table(
        "documents"
    )


def doc_type_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored type code mapping with the document count for each decoded type."""
    return jobs.count_types(
        jobs.prepare_documents(spark, *_job_arguments(spark, folder))
    )


def doc_type_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict document types with a 500-tree random forest, the default method."""
    return _predictions(spark, folder, "RF")


def doc_list_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the default classifier with CSV input and output; return test rows with document numbers."""
    documents_df, encoder, output_path = _job_arguments(spark, folder)
    doc_list_df = documents_df.select("doc_no", "file_name", "doc_type")
    write_csv(
        doc_list_df.withColumnsRenamed(jobs.KOREAN_HEADERS), f"{output_path}/list"
    )
    return jobs.read_results(
        jobs.classify_documents(spark, f"{output_path}/list", encoder, output_path)
    )


def doc_type_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Predict document types with a support vector classifier."""
    return _predictions(spark, folder, "SVM")


def doc_type_neural(spark: SparkSession, folder: str) -> DataFrame:
    """Predict document types with a multilayer perceptron (MLP) that has 100 hidden units."""
    return _predictions(spark, folder, "MLP")


def doc_type_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the default classifier's test set precision, recall and F1 per type."""
    return jobs.classify_documents(spark, *_job_arguments(spark, folder)).table(
        "report"
    )


def doc_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the accuracy and F1 of the three classifiers on the same test set."""
    return jobs.compare_classifiers(spark, *_job_arguments(spark, folder)).table(
        "report"
    )


def doc_type_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save an MLP, then predict a type for every unlabelled document."""
    documents_df, encoder, output_path = _job_arguments(spark, folder)
    model_path = jobs.train_classifier(spark, documents_df, encoder, output_path, "MLP")
    return jobs.predict_missing_types(
        spark, model_path, documents_df, f"{output_path}/types"
    ).table("types")


def doc_type_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the votes of a saved 500-tree random forest for every unlabelled document."""
    documents_df, encoder, output_path = _job_arguments(spark, folder)
    model_path = jobs.train_classifier(spark, documents_df, encoder, output_path)
    return jobs.count_forest_votes(
        spark, model_path, documents_df, f"{output_path}/votes"
    ).table("votes")


def doc_forest_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and depth of each tree in a random forest trained on all labelled documents."""
    return jobs.describe_forest(
        spark, jobs.train_classifier(spark, *_job_arguments(spark, folder))
    )


def doc_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every recorded type against out-of-bag predictions to find mislabelled documents."""
    return jobs.audit_types(spark, *_job_arguments(spark, folder)).table("audit")


def doc_filing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report precision, recall and F1 of uploader-assigned types against the verified types."""
    return classification_report(
        load(spark, folder, "doc_register"), "doc_type", "filed_type"
    )
