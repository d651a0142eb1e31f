"""Queries over the sites' REST services, using recorded responses instead of network calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.workspace import new_scratch_path
from ganttry.jobs.services import extract_service
from ganttry.operators import service_tables
from ganttry.operators.similarity import SentenceSearch
from ganttry.operators.words import split_sentences
from ganttry.plans.inputs import load_lexicon_encoder
from ganttry.sources.records import profile_columns
from ganttry.sources.service import RecordedService
from ganttry.sources.tables import load


def _load_recorded_service(spark: SparkSession, folder: str) -> RecordedService:
    return RecordedService(load(spark, folder, "service_responses"))


def service_table_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table names in each site's current catalogue."""
    return service_tables.discover_tables(
        _load_recorded_service(spark, folder).catalogues()
    )


def service_fetch_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Request every catalogue table and return the outcome of each request."""
    return service_tables.fetch_tables(_load_recorded_service(spark, folder)).drop(
        "records"
    )


def service_extract_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export every catalogue table to CSV and return all records."""
    return extract_service(
        _load_recorded_service(spark, folder), new_scratch_path(spark, "service")
    ).table("rows")


def service_table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness of each column in every catalogue table."""
    fetched_df = service_tables.fetch_tables(_load_recorded_service(spark, folder))
    return profile_columns(service_tables.to_record_tables(fetched_df))


def service_pull_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records added, removed or changed between the last two pulls of each table."""
    return service_tables.diff_latest_pulls(load(spark, folder, "service_responses"))


def service_risk_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most similar risk sentence for each site and query."""
    risks_df = service_tables.fetch_tables(
        _load_recorded_service(spark, folder), only="Risks"
    )
    texts_df = service_tables.extract_text_field(risks_df, "Risk Description")
    search = SentenceSearch(
        load(spark, folder, "risk_queries"), load_lexicon_encoder(spark, folder)
    )
    matches_df = search.best(
        split_sentences(texts_df, "text", ["site", "row_no"]), "row_no", by=["site"]
    )
    return matches_df.select(
        "site", "query_id", "row_no", "sent_no", "sentence", "distance"
    )
