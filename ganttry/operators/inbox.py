"""Per-file validation and conversion of XER and JSON schedule exports."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from ganttry.common.workspace import checkpoint
from ganttry.operators.activities import Schedule, outline_activities
from ganttry.session import run_concurrently
from ganttry.sources.files import FILE_COLUMNS
from ganttry.sources.plan_json import is_plan_json, parse_plan_tasks, read_task_blocks
from ganttry.sources.tables import CALENDAR_FIELDS, TASK_FIELDS, WBS_FIELDS
from ganttry.sources.xer import (
    is_xer,
    extract_typed_table,
    build_xer_blocks,
    xer_tables,
)

SCHEDULE_TABLES = {
    "TASK": TASK_FIELDS,
    "PROJWBS": WBS_FIELDS,
    "CALENDAR": CALENDAR_FIELDS,
}
FILE_ROW_COLUMNS = (*FILE_COLUMNS, "row_no")


class Inbox:
    """Views over a DataFrame of files, checkpointed so that each export is read only once.

    Only exports with the verdict 'ok' produce activities.
    """

    def __init__(self, files: DataFrame):
        self.files = files

    @cached_property
    def _xer_blocks(self) -> DataFrame:
        return checkpoint(
            build_xer_blocks(xer_tables(self.files, needed=list(SCHEDULE_TABLES)))
        )

    @cached_property
    def _plan_blocks(self) -> DataFrame:
        return checkpoint(read_task_blocks(self.files))

    def xer_activities(self, rule: str = "parent") -> DataFrame:
        """Return the activities of all XER exports. Ids are joined only within the same file."""
        tables = [
            extract_typed_table(self._xer_blocks, *table_spec)
            for table_spec in SCHEDULE_TABLES.items()
        ]
        return Schedule(*tables, scope="file_id", order="row_no").activities(
            rule, FILE_ROW_COLUMNS
        )

    def plan_activities(self) -> DataFrame:
        """Return the activities of all JSON exports."""
        return outline_activities(
            parse_plan_tasks(self._plan_blocks), scope="file_id", keep=FILE_ROW_COLUMNS
        )

    def activities(self, rule: str = "parent") -> DataFrame:
        """Return all activities, with file_id, project, modified_at and row_no as first columns."""
        conversions = [partial(self.xer_activities, rule), self.plan_activities]
        xer_df, plan_df = run_concurrently(self.files.sparkSession, conversions)
        return xer_df.unionByName(plan_df)

    def unusable_files(self) -> DataFrame:
        """Return the `verdicts` rows for exports that cannot be converted."""
        return self.verdicts().filter("verdict NOT IN ('ok', 'skipped')")

    def verdicts(self) -> DataFrame:
        """Validate every file and return (file_id, file_path, file_kind, verdict, task_rows).

        `verdict` is the first matching status of 'skipped' (not an export), 'unreadable',
        'missing_table', 'no_tasks' and 'ok'. `task_rows` is populated only for the last two.
        """
        xer_stats = self._xer_blocks.groupBy("file_id").agg(
            expr("true AS readable"),
            expr(
                "sum(array_size(lines)) FILTER (WHERE table_name = 'TASK') AS task_rows"
            ),
        )
        plan_stats = self._plan_blocks.groupBy("file_id").agg(
            expr("any(readable) AS readable"),
            expr("sum(array_size(tasks)) AS task_rows"),
        )
        file_kind = (
            when(is_xer(), "xer").when(is_plan_json(), "json").otherwise("other")
        )
        return (
            self.files.select("file_id", "file_path", file_kind.alias("file_kind"))
            .join(xer_stats.unionByName(plan_stats), "file_id", "left")
            .selectExpr(
                "file_id",
                "file_path",
                "file_kind",
                """CASE WHEN file_kind = 'other' THEN 'skipped'
                        WHEN readable IS NOT TRUE THEN 'unreadable'
                        WHEN task_rows IS NULL THEN 'missing_table'
                        WHEN task_rows = 0 THEN 'no_tasks'
                        ELSE 'ok' END AS verdict""",
                "task_rows",
            )
        )
