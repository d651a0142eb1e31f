"""Consolidate teams' risk records from sheets, services and boards into one register.

Each source has a `fields` mapping from its exact field names to register column names.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, try_parse_json, unhex

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import discard, stage
from ganttry.functions import json
from ganttry.functions.core import column, evaluate_once
from ganttry.functions.parsing import parse_number
from ganttry.operators.service_tables import fetch_tables, to_record_tables
from ganttry.sources import sheets
from ganttry.sources.blocks import split_into_blocks, explode_blocks
from ganttry.sources.collection import (
    CollectionSource,
    extract_board_id,
    read_collection,
)
from ganttry.sources.files import FileSource, read_files
from ganttry.sources.releases import Release, publish_release
from ganttry.sources.service import Service

TEXT_COLUMNS = ("regions", "risk_category", "risk_description")
NUMERIC_COLUMNS = ("risk_rating",)


class RiskSource(Protocol):
    def records(self, spark: SparkSession, numeric_cols: Collection[str]) -> DataFrame:
        """Return (source, origin, record_key) and the mapped columns, `numeric_cols` as numbers."""


@dataclass(frozen=True)
class SheetRiskSource:
    """Reads records from a directory of sheets, with file id and row number as lineage."""

    files: FileSource
    fields: Mapping[str, str]

    def records(self, spark: SparkSession, numeric_cols: Collection[str]) -> DataFrame:
        parsed = sheets.read_sheets(read_files(spark, self.files, "*.{txt,csv}"))
        exprs = {name: sheets.cell_under(field) for field, name in self.fields.items()}
        exprs |= {
            name: parse_number(exprs[name]) for name in numeric_cols if name in exprs
        }
        return _select_with_lineage(
            sheets.sheet_rows(sheets.sheet_blocks(parsed)), "sheet", "file_id", exprs
        )


@dataclass(frozen=True)
class ServiceRiskSource:
    """Reads one `table` from every site's service, with site and row number as lineage."""

    service: Service
    table: str
    fields: Mapping[str, str]

    def records(self, spark: SparkSession, numeric_cols: Collection[str]) -> DataFrame:
        tables = to_record_tables(fetch_tables(self.service, only=self.table))
        raw_records = explode_blocks(
            split_into_blocks(tables, "records", ["site"]), "records", "text"
        )
        parsed = raw_records.withColumn(
            "document", evaluate_once(try_parse_json("text"))
        )
        return _select_with_lineage(
            parsed, "service", "site", _extract_json_fields(self.fields, numeric_cols)
        )


@dataclass(frozen=True)
class BoardRiskSource:
    """Reads a collection's current cards that have a board, with board and card id as lineage."""

    collection: CollectionSource
    fields: Mapping[str, str]

    def records(self, spark: SparkSession, numeric_cols: Collection[str]) -> DataFrame:
        cards = read_collection(spark, self.collection)
        parsed = cards.withColumn(
            "document", evaluate_once(try_parse_json("card_json"))
        )
        board_cards = parsed.withColumn("board", extract_board_id("document")).dropna(
            subset="board"
        )
        return _select_with_lineage(
            board_cards,
            "board",
            "board",
            _extract_json_fields(self.fields, numeric_cols),
            "card_id",
        )


def consolidate_risks(
    spark: SparkSession,
    sources: Sequence[RiskSource],
    output_dir: str,
    text_cols: Sequence[str] = TEXT_COLUMNS,
    numeric_cols: Sequence[str] = NUMERIC_COLUMNS,
    description_col: str = "risk_description",
) -> Release:
    """Publish `register`, the union of all sources, including duplicate and incomplete records.

    Values that are unmapped, missing, unparseable or of the wrong JSON type become null.
    `description_count` is the number of records with an identical `description_col` value, which
    identifies risks copied between teams. A rerun replaces the register with a new release.
    """
    dtypes = dict.fromkeys(["source", "origin", "record_key", *text_cols], "string")
    dtypes |= dict.fromkeys(numeric_cols, "double")
    combined = spark.range(0).select(
        *(lit(None).cast(dtypes[name]).alias(name) for name in dtypes)
    )
    for source in sources:
        combined = combined.unionByName(
            source.records(spark, numeric_cols), allowMissingColumns=True
        )
    if unknown_cols := [name for name in combined.columns if name not in dtypes]:
        raise ValueError(
            f"Fields are mapped to {unknown_cols}, which the register does not have"
        )
    records = stage(
        combined.withColumn("_digest", unhex(sha2(column(description_col), 256)))
    )
    counts = (
        records.dropna(subset="_digest")
        .groupBy("_digest")
        .agg(count("*").alias("_count"))
    )
    duplicate_counts = stage(counts.filter("_count > 1"))
    description_count = F.expr(
        "if(_digest IS NULL, NULL, nvl(_count, 1)) AS description_count"
    )
    register = skew_join(records, duplicate_counts, ["_digest"], "left").select(
        *map(column, dtypes), description_count
    )
    release = publish_release(spark, output_dir, {"register": register})
    discard(records, duplicate_counts)
    return release


def _extract_json_fields(
    fields: Mapping[str, str], numeric_cols: Collection[str]
) -> dict[str, Column]:
    return {
        name: (json.as_number if name in numeric_cols else json.as_string)(
            json.field("document", field)
        )
        for field, name in fields.items()
    }


def _select_with_lineage(
    df: DataFrame,
    source: str,
    origin_col: str,
    exprs: Mapping[str, Column],
    key_col: str = "row_no",
) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        col(origin_col).cast("string").alias("origin"),
        col(key_col).cast("string").alias("record_key"),
        *(expr.alias(name) for name, expr in exprs.items()),
    )
