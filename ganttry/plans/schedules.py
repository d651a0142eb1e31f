"""Queries over the task, work breakdown structure (WBS) and calendar tables of multiple projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ganttry.common.workspace import new_scratch_path
from ganttry.jobs.schedules import build_activity_table
from ganttry.operators import hierarchy, schedule_reports
from ganttry.operators.activities import Schedule
from ganttry.operators.progress import progress_curves
from ganttry.sources.tables import load, load_raw_table

_TABLES = ("xer_task", "xer_wbs", "xer_calendar")


def _load_schedule(spark: SparkSession, folder: str) -> Schedule:
    return Schedule(*(load(spark, folder, name) for name in _TABLES))


def xer_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Build the activity table for all projects, with WBS paths, row types and working days."""
    schedule = Schedule(*(load_raw_table(spark, folder, name) for name in _TABLES))
    return build_activity_table(schedule, new_scratch_path(spark, "activities")).table(
        "activities"
    )


def xer_row_types_longest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row types, treating only rows with a project's longest WBS paths as activities."""
    return _load_schedule(spark, folder).row_types("longest")


def schedule_task_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Report tasks to fix: those that conversion drops, duplicates or cannot compute durations for."""
    return _load_schedule(spark, folder).faults()


def lowest_float_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten unfinished tasks with the lowest float in each project."""
    return schedule_reports.lowest_float(_load_schedule(spark, folder), count=10)


def float_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of float, in working days, for each project."""
    return schedule_reports.float_quantiles(
        _load_schedule(spark, folder).untyped_activities()
    )


def schedule_progress_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each project's monthly and cumulative baseline, early, late and finished hours."""
    return progress_curves(load(spark, folder, "xer_task"))


def baseline_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each project's activities are behind the baseline, and by how many days."""
    return schedule_reports.baseline_slippage(
        _load_schedule(spark, folder).placed_tasks()
    )


def wbs_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dot-separated ancestor path of every WBS node."""
    return hierarchy.wbs_paths(load(spark, folder, "xer_wbs"))


def wbs_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Detect cycles in the WBS parent links and return every node in or below a cycle."""
    return hierarchy.wbs_cycles(load(spark, folder, "xer_wbs"))


def wbs_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hours, dates, float and progress to every level of the WBS."""
    return hierarchy.wbs_rollup(
        load(spark, folder, "xer_task"), load(spark, folder, "xer_wbs")
    )
