"""Parse JSON exports from desktop planning tools: one object per file, one table per key."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import endswith, expr, lit, try_parse_json

from ganttry.functions import json
from ganttry.functions.core import evaluate_once
from ganttry.functions.parsing import parse_plan_time
from ganttry.sources.blocks import split_into_blocks, explode_blocks
from ganttry.sources.files import FILE_COLUMNS, with_project

TASK_DATES = (
    "start",
    "finish",
    "early_start",
    "early_finish",
    "late_start",
    "late_finish",
)


def is_plan_json(path_col: str = "file_path") -> Column:
    """Return whether a file is a JSON plan export, based on its extension (case-sensitive)."""
    return endswith(path_col, lit(".json"))


def parse_plan_documents(files_df: DataFrame) -> DataFrame:
    """Return one row per export. `document` maps keys to JSON strings, or is null if invalid."""
    return _parse_documents(files_df, json.members)


def plan_tables(documents_df: DataFrame) -> DataFrame:
    """Return (file_id, project, table_name, records) for each export and top-level key.

    An array yields one JSON record per element and an object yields a single record. Other values
    are skipped.
    """
    entries_df = documents_df.selectExpr(
        "file_id", "project", "explode(document) AS (table_name, body)"
    )
    json_array = expr("if(startswith(body, '{'), '[' || body || ']', body)")
    records = json.elements(json_array)
    return (
        entries_df.filter("left(body, 1) IN ('[', '{')")
        .select(
            "file_id", "project", "table_name", evaluate_once(records).alias("records")
        )
        .filter("records IS NOT NULL")
    )


def read_task_blocks(files_df: DataFrame) -> DataFrame:
    """Return each export's `tasks` array in blocks (null if absent), with a `readable` flag."""
    parse = partial(json.parse_object, schema="struct<tasks:array<string>>")
    task_arrays_df = _parse_documents(files_df, parse).selectExpr(
        *FILE_COLUMNS, "document IS NOT NULL AS readable", "document.tasks"
    )
    return split_into_blocks(task_arrays_df, "tasks", ["file_id"])


def parse_plan_tasks(blocks_df: DataFrame) -> DataFrame:
    """Parse `read_task_blocks` output into typed task rows, numbered in outline order.

    Values that cannot be parsed become null.
    """
    field_parsers = {
        "wbs": json.as_string,
        "name": json.as_string,
        "unique_id": json.as_whole_number,
        "duration": json.as_number,
        "percent_work_complete": json.as_number,
        **dict.fromkeys(
            TASK_DATES, lambda value: parse_plan_time(value.cast("string"))
        ),
    }
    tasks_df = explode_blocks(blocks_df, "tasks", "text").withColumn(
        "task", try_parse_json("text")
    )
    parsed_cols = [
        parse(json.field("task", key)).alias(key)
        for key, parse in field_parsers.items()
    ]
    return tasks_df.select(*FILE_COLUMNS, "row_no", *parsed_cols)


def _parse_documents(
    files_df: DataFrame, parse: Callable[[Column], Column]
) -> DataFrame:
    document = parse(expr("try_validate_utf8(string(file_bytes))"))
    exports_df = with_project(files_df.filter(is_plan_json()))
    return exports_df.select(
        *FILE_COLUMNS, "file_path", evaluate_once(document).alias("document")
    )
