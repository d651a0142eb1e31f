"""Batch jobs that process directories of schedule exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, percentile_approx

from ganttry.common.workspace import checkpoint, stage
from ganttry.operators.activities import ACTIVITY_HEADERS, Schedule
from ganttry.operators.cleaning import select_rename
from ganttry.operators.inbox import Inbox
from ganttry.sources import plan_json, records, xer
from ganttry.sources.csv import (
    ROWS_PER_FILE,
    sanitize_path_segment,
    write_csv,
    write_grids,
)
from ganttry.sources.files import FileSource, read_files
from ganttry.sources.releases import Release, publish_release
from ganttry.sources.store import KeyedStore

DEFAULT_ROWS_PER_FILE = 1_000_000


def export_xer_tables(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    lang: str = "en",
    rows_per_file: int = ROWS_PER_FILE,
) -> Release:
    """Split every XER export into its tables.

    Set `lang` to 'ko' for Korean exports, which are read as CP949 and written with a byte-order
    mark. The release contains `csv/<project>_<file_id>/<table>.csv`, a single `rows` table with
    all valid rows, and a `quarantine` table with the rows that have too many fields.
    """
    tables_df = xer.xer_tables(read_files(spark, source, "*.xer", lang))
    blocks_df = checkpoint(xer.build_xer_blocks(tables_df, rows_per_file))
    grids_df = xer.as_grids(blocks_df)
    outputs = {
        "csv": partial(
            write_grids, grids_df, group=_file_folder_name(), bom=col("korean")
        ),
        "rows": xer.parse_xer_rows(blocks_df),
        "quarantine": xer.find_overlong_rows(blocks_df),
    }
    return publish_release(spark, output_path, outputs)


def export_plan_tables(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> Release:
    """Split every JSON export into one table per top-level key.

    The release contains `csv/<project>_<file_id>/<table>.csv`, a single `cells` table with all
    values, and a `quarantine` table listing the files that are not a single valid JSON object.
    """
    documents_df = checkpoint(
        plan_json.parse_plan_documents(read_files(spark, source, "*.json"))
    )
    blocks_df = checkpoint(
        records.build_record_blocks(plan_json.plan_tables(documents_df), rows_per_file)
    )
    grids_df = records.to_grids(blocks_df)
    outputs = {
        "csv": partial(write_grids, grids_df, group=_file_folder_name(), bom=lit(True)),
        "cells": records.explode_record_values(blocks_df),
        "quarantine": documents_df.filter("document IS NULL").select(
            "file_id", "file_path"
        ),
    }
    return publish_release(spark, output_path, outputs)


def build_activity_table(
    schedule: Schedule, output_path: str, rule: str = "parent"
) -> Release:
    """Write `activities` from XER tables, and tasks orphaned by a parent cycle to `quarantine`.

    Each file is sorted by project so that a project filter can skip most of its data, and large
    projects are split across multiple files. Partitioning the output directory by project would
    create millions of small files.
    """
    scope_col = schedule.scope
    order_col = schedule.order
    partitioned_df = schedule.activities(rule).repartition(
        scope_col, expr(f"{order_col} div {DEFAULT_ROWS_PER_FILE}")
    )
    outputs = {
        "activities": partitioned_df.sortWithinPartitions(scope_col, order_col),
        "quarantine": schedule.looped_tasks(),
    }
    return publish_release(schedule.tasks.sparkSession, output_path, outputs)


def convert_exports(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    lang: str = "en",
    rule: str = "parent",
    folder_per: Sequence[str] = (),
) -> Release:
    """Convert every XER and JSON export to activities.

    The release contains the `activities` table, the same rows as `csv` with report headers, and a
    `quarantine` table listing unusable files and why they were rejected. The CSV is sorted by
    project, file and row. `folder_per` lists the headers to partition it by, such as 'Project'.
    """
    inbox = Inbox(read_files(spark, source, lang=lang))
    activities_df = checkpoint(inbox.activities(rule))
    headers = {
        "row_no": "Row",
        "project": "Project",
        "file_id": "File",
        **ACTIVITY_HEADERS,
    }
    report_df = select_rename(
        activities_df, {header: name for name, header in headers.items()}
    )
    order_cols = ["Project", "File", "Row"]
    outputs = {
        "activities": activities_df,
        "csv": partial(
            write_csv, report_df, bom=True, folder_per=folder_per, order=order_cols
        ),
        "quarantine": inbox.unusable_files(),
    }
    return publish_release(spark, output_path, outputs)


def activity_store(spark: SparkSession, store_path: str) -> KeyedStore:
    """Return the activity store, which holds each project's latest export that has activities."""
    return KeyedStore(
        spark, store_path, ["project"], ["modified_at", "file_id"], many_rows=True
    )


def load_exports(
    spark: SparkSession,
    source: FileSource,
    store_path: str,
    lang: str = "en",
    batches: int = 1,
) -> DataFrame:
    """Upsert exports into the activity store at `store_path` and return its contents.

    Files are split into `batches` ranges of ascending file id, and each range is merged atomically.
    The load is idempotent, and late-arriving older exports are ignored.
    """
    files_df = read_files(spark, source, lang=lang)
    store = activity_store(spark, store_path)
    activities_df = stage(Inbox(files_df).activities())
    for lower_bound, upper_bound in pairwise(
        [None, *_compute_batch_bounds(files_df, batches), None]
    ):
        batch_df = (
            activities_df
            if lower_bound is None
            else activities_df.filter(col("file_id") > lower_bound)
        )
        store.merge(
            batch_df
            if upper_bound is None
            else batch_df.filter(col("file_id") <= upper_bound)
        )
    return store.read()


def _compute_batch_bounds(files_df: DataFrame, batches: int) -> list[int]:
    """Return the file ids that split the files into `batches` ranges of roughly equal size."""
    quantiles = [i / batches for i in range(1, batches)]
    if not quantiles:
        return []
    return files_df.agg(percentile_approx("file_id", quantiles)).first()[0] or []


def _file_folder_name() -> Column:
    return concat_ws(
        "_", sanitize_path_segment(col("project")), col("file_id").cast("string")
    )
