"""Streaming conversion of schedule exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ganttry.common.workspace import cached
from ganttry.functions.text import project_name
from ganttry.operators.inbox import Inbox
from ganttry.sources.releases import Release, read_appended_rows, publish_release
from ganttry.streaming.runner import start_stream


def convert_export_stream(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Convert each export in a file stream, such as one from `read_file_stream`, exactly once.

    Appends to two tables: `activities`, and `files` with each export's validation status. Invalid
    files do not fail the stream; see `read_quarantined_files`.
    """

    def publish_batch(
        batch: DataFrame, batch_id: int, previous: Release | None
    ) -> Release:
        with cached(batch):
            inbox = Inbox(batch)
            parts = {
                "activities": inbox.activities(),
                "files": inbox.verdicts().filter("verdict != 'skipped'"),
            }
            return publish_release(batch.sparkSession, output, parts, batch_id)

    return start_stream(files, output, publish_batch, interval)


def read_quarantined_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the exports that have failed conversion so far, with the failure reason."""
    return read_appended_rows(spark, output, "files").filter("verdict != 'ok'")


def read_conversion_summary(spark: SparkSession, output: str) -> DataFrame:
    """Return (file_id, project, row_count, activity_count, early_finish) for each export so far."""
    activities = read_appended_rows(spark, output, "activities")
    totals = activities.groupBy("file_id").agg(
        expr("count(*) AS row_count"),
        expr("count_if(row_type = 'Activity') AS activity_count"),
        expr("max(early_finish) AS early_finish"),
    )
    files = read_appended_rows(spark, output, "files")
    file_projects = files.select("file_id", project_name("file_path").alias("project"))
    return file_projects.join(totals, "file_id", "left").fillna(
        0, ["row_count", "activity_count"]
    )
