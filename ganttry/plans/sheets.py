"""Queries over risk register sheets exported from spreadsheets."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.workspace import is_local_mode, new_scratch_path
from ganttry.jobs import sheets as jobs
from ganttry.jobs.risk_scores import score_csv_registers
from ganttry.jobs.word_graphs import build_sheet_word_graphs
from ganttry.models.features import FeatureColumns
from ganttry.operators import sheet_columns
from ganttry.plans.inputs import export_to_folder, load_lexicon_encoder, load_stop_words
from ganttry.sources.sheets import ALL_SHEETS, CSV_SHEETS, UTF16_SHEETS, read_sheets
from ganttry.sources.sql import SqlDatabase
from ganttry.sources.tables import load

DATABASE_SETTING = "spark.ganttry.jdbc.url"

REGISTER_COLUMNS = (
    "Risk_No",
    "regions",
    "Risk_Description",
    "Risk_Rating_Pre",
    "Cost_Time",
    "Closed_YN",
    "Owner__Team",
)


def sheet_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all sheets, each parsed with its own file's header."""
    sheets_dir = export_to_folder(spark, folder, "sheet_files", *ALL_SHEETS)
    release = jobs.import_sheets(spark, sheets_dir, new_scratch_path(spark, "records"))
    return release.table("records").drop("file_path")


def sheet_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each column of every UTF-16 sheet."""
    sheets_dir = export_to_folder(spark, folder, "sheet_files", *UTF16_SHEETS)
    release = jobs.report_missing_values(
        spark, sheets_dir, new_scratch_path(spark, "missing")
    )
    return release.table("report").drop("file_path")


def sql_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each CSV header to a SQL column name and flag name collisions."""
    sheets_df = read_sheets(load(spark, folder, "sheet_files"), CSV_SHEETS)
    return sheet_columns.sql_header_names(sheets_df)


def csv_to_sql_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV registers into a new SQL table of text columns and read it back.

    The JDBC URL comes from `spark.ganttry.jdbc.url`. If it is unset, a local session falls back to
    the embedded Derby database that ships with Spark.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    if not url and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {DATABASE_SETTING} to a database that all executors can reach."
        )
    return jobs.load_sheets_into_sql(
        spark,
        export_to_folder(spark, folder, "sheet_files", *CSV_SHEETS),
        SqlDatabase(url or "jdbc:derby:memory:ganttry;create=true"),
        table=f"register_{uuid.uuid4().hex}",
        columns=REGISTER_COLUMNS,
        drop="dropcolumn",
        output=new_scratch_path(spark, "sql-load"),
    )


def csv_register_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default model and return each CSV record with its training role or its score."""
    release = score_csv_registers(
        spark,
        export_to_folder(spark, folder, "sheet_files", *CSV_SHEETS),
        FeatureColumns(categories=("regions",), texts=("Risk Description",)),
        "Risk Rating (Pre.)",
        load_lexicon_encoder(spark, folder),
        new_scratch_path(spark, "register-scores"),
    )
    return (
        release.table("scores")
        .drop("file_path")
        .withColumnRenamed("rating", "risk_rating")
    )


def sheet_word_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return pruned word graph edges for the UTF-16 sheets' descriptions, overall and for North."""
    release = build_sheet_word_graphs(
        spark,
        export_to_folder(spark, folder, "sheet_files", *UTF16_SHEETS),
        "Risk Description",
        new_scratch_path(spark, "sheet-graphs"),
        load_stop_words(spark, folder),
        areas=("total", "North"),
    )
    return release.table("edges").drop("width")
