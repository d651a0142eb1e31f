"""Queries over the inbox of raw schedule exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.workspace import new_scratch_path
from ganttry.jobs import schedules as jobs
from ganttry.operators import schedule_reports
from ganttry.operators.critical_path import critical_path
from ganttry.operators.inbox import Inbox
from ganttry.plans.inputs import export_to_folder, read_as_stream
from ganttry.sources import xer
from ganttry.sources.tables import TASK_FIELDS, load
from ganttry.streaming.schedules import read_conversion_summary, convert_export_stream


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "schedule_files")


def xer_export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write every XER table as CSV and return all of their rows."""
    inbox_path = export_to_folder(spark, folder, "schedule_files", ".xer")
    return jobs.export_xer_tables(
        spark, inbox_path, new_scratch_path(spark, "xer-tables")
    ).table("rows")


def plan_export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tables of every JSON export as CSV and return all of their cells."""
    inbox_path = export_to_folder(spark, folder, "schedule_files", ".json")
    return jobs.export_plan_tables(
        spark, inbox_path, new_scratch_path(spark, "plan-tables")
    ).table("cells")


def xer_table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables, fields and row counts of every XER export."""
    return xer.build_table_catalog(xer.xer_tables(_files(spark, folder)))


def xer_typed_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TASK table of all XER exports, with typed ID, numeric and date columns."""
    blocks = xer.build_xer_blocks(
        xer.xer_tables(_files(spark, folder), needed=["TASK"])
    )
    return xer.extract_typed_table(blocks, "TASK", TASK_FIELDS).drop("modified_at")


def schedule_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each inbox file and report the reason for any that cannot be converted."""
    return Inbox(_files(spark, folder)).verdicts().drop("file_path")


def xer_files_to_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every XER export to the activity table."""
    return Inbox(_files(spark, folder)).xer_activities().drop("modified_at")


def plan_files_to_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every JSON export to the activity table."""
    return Inbox(_files(spark, folder)).plan_activities().drop("modified_at")


def schedule_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the activities of all XER and JSON exports to a CSV report and return them."""
    report = jobs.convert_exports(
        spark, _files(spark, folder), new_scratch_path(spark, "report")
    )
    return report.table("activities").drop("modified_at")


def schedule_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each XER task's early start, early finish and float from its file's predecessor links."""
    return critical_path(_files(spark, folder))


def portfolio_schedule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, dates and critical work of each project's latest XER or JSON schedule."""
    return schedule_reports.portfolio_summary(Inbox(_files(spark, folder)).activities())


def schedule_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the activities added, removed or moved between consecutive exports of each project."""
    return schedule_reports.revision_changes(Inbox(_files(spark, folder)).activities())


def activity_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the inbox into a new activity store in three batches and return its contents."""
    store_path = new_scratch_path(spark, "activity-store")
    return jobs.load_exports(spark, _files(spark, folder), store_path, batches=3).drop(
        "modified_at"
    )


def schedule_folder_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the inbox as a file stream and return the conversion summary for each export."""
    output_path = new_scratch_path(spark, "arrivals")
    convert_export_stream(
        read_as_stream(spark, folder, "schedule_files"), output_path
    ).awaitTermination()
    return read_conversion_summary(spark, output_path)
