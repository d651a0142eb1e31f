"""Tables of schemaless JSON records, with columns inferred from the record keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, transform

from ganttry.functions.core import let
from ganttry.functions.json import record_cells
from ganttry.sources.blocks import BLOCK_ROWS, split_into_blocks, explode_blocks


def build_record_blocks(tables: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Split `records` into blocks and add a `header` of the table's keys in first-seen order.

    `tables` has one row per table, with the records as JSON strings in `records`; its other columns
    form the table key. The result is the `blocks` input of the functions below.
    """
    keys_sql = "flatten(transform(records, record -> coalesce(json_object_keys(record), array())))"
    with_header = tables.selectExpr("*", f"array_distinct({keys_sql}) AS header")
    return split_into_blocks(
        with_header, "records", _get_key_columns(tables), block_rows
    )


def to_grids(blocks: DataFrame) -> DataFrame:
    """Replace `records` with `rows` of cells in header order. Missing keys become null."""

    def align_to_header(record: Column) -> Column:
        return let(
            record_cells(record),
            lambda cells: transform("header", lambda key: cells[key]),
        )

    return blocks.withColumn("rows", transform("records", align_to_header)).drop(
        "records"
    )


def explode_grid_rows(grids: DataFrame) -> DataFrame:
    """Explode `to_grids` output to one row per record: table key, row_no, header and cells."""
    return explode_blocks(grids, "rows", "cells").select(
        *_get_key_columns(grids), "row_no", "header", "cells"
    )


def explode_record_values(blocks: DataFrame) -> DataFrame:
    """Return one row per key present in each record: table key, row_no, column_name and cell."""
    values = explode(record_cells("record")).alias("column_name", "cell")
    return explode_blocks(blocks, "records", "record").select(
        *_get_key_columns(blocks), "row_no", values
    )


def profile_columns(tables: DataFrame) -> DataFrame:
    """Return the position, present count and null count of each column in unsplit `tables`."""
    with_counts = tables.selectExpr("*", "bigint(size(records)) AS record_count")
    records = explode_blocks(build_record_blocks(with_counts), "records", "record")
    values = records.select(
        "*", explode(record_cells("record")).alias("column_name", "cell")
    )
    column_no = expr("int(array_position(header, column_name)) - 1 AS column_no")
    return values.groupBy(
        *_get_key_columns(tables), "column_name", column_no, "record_count"
    ).agg(
        expr("count(*) AS present_count"), expr("count_if(cell IS NULL) AS null_count")
    )


def _get_key_columns(df: DataFrame) -> list[str]:
    non_key_columns = ("records", "rows", "header", "first_row")
    return [name for name in df.columns if name not in non_key_columns]
