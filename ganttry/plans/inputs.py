"""Shared query inputs derived from the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substring_index

from ganttry.common.workspace import new_scratch_path
from ganttry.jobs.risk_models import DEFAULT_TRAINING_CONFIG
from ganttry.operators.embedding import LexiconEncoder
from ganttry.sources.files import unpack_files
from ganttry.sources.tables import SCHEMAS, load
from ganttry.streaming.runner import replay

MAIN_BOARD_ID = "bdVelorTakHux"


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stop words from the lexicon."""
    return load(spark, folder, "lexicon").filter("stop_word").select("word")


def load_lexicon_encoder(spark: SparkSession, folder: str) -> LexiconEncoder:
    """Return a text encoder that averages the lexicon's word vectors."""
    return LexiconEncoder(load(spark, folder, "lexicon"))


def load_cleaned_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rated risks, dropping rows with missing values or rare categories."""
    return DEFAULT_TRAINING_CONFIG.clean(load(spark, folder, "risks"))


def export_to_folder(
    spark: SparkSession, folder: str, table_name: str, *extensions: str
) -> str:
    """Unpack a standard table's files that match `extensions` into a new folder and return its path."""
    extension = concat(lit("."), substring_index("file_path", ".", -1))
    output_path = new_scratch_path(spark, table_name)
    unpack_files(
        load(spark, folder, table_name).filter(extension.isin(*extensions)), output_path
    )
    return output_path


def read_as_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Replay a standard table as a stream of several micro-batches."""
    return replay(spark, f"{folder}/{table_name}.parquet", SCHEMAS[table_name])
