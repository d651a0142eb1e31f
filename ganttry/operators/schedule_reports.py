"""Reports over activity tables: float, portfolio status and changes between exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    collect_set,
    count_if,
    expr,
    lag,
    min_by,
    percentile_approx,
    struct,
    to_date,
    transform,
)

from ganttry.common.ranking import top_n_per_group
from ganttry.common.scaling import skew_join
from ganttry.common.workspace import stage
from ganttry.functions.durations import float_days, hours_to_workdays
from ganttry.operators.activities import Schedule
from ganttry.sources.files import FILE_COLUMNS


def lowest_float(schedule: Schedule, count: int = 10) -> DataFrame:
    """Each schedule's `count` unfinished tasks with the least float; the earlier row wins a tie.

    A task with several calendar rows counts once, with the least float that any of them gives.
    """
    scope = schedule.scope
    order = schedule.order
    placements = schedule.placements()
    once_each = placements.groupBy(*placements.drop("day_hr_cnt").columns).agg(
        collect_set("day_hr_cnt").alias("day_lengths")
    )
    floats = transform(
        "day_lengths", lambda day: hours_to_workdays("total_float_hr_cnt", day)
    )
    candidates = (
        schedule.attach(once_each)
        .withColumn("float_days", array_min(floats))
        .filter("finish IS NULL AND float_days IS NOT NULL")
    )
    return top_n_per_group(candidates, [scope], ["float_days", order], count).select(
        scope, "place", order, "activity_id", "wbs", "float_days", "early_finish"
    )


def float_quantiles(activities: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Each project's 10th, 50th and 90th percentile of float, from mergeable sketches.

    An estimate is a real value whose rank is off by at most `rank_error` times the value count.
    """
    deciles = percentile_approx("float_days", [0.1, 0.5, 0.9], int(1 / rank_error))
    return (
        activities.filter("float_days IS NOT NULL")
        .groupBy("project")
        .agg(expr("count(*) AS value_count"), deciles.alias("at"))
        .selectExpr(
            "project", "value_count", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
        )
    )


def baseline_slippage(activities: DataFrame) -> DataFrame:
    """How far each project's activities finish behind their baseline, in whole calendar days.

    An activity's finish is its actual one, or else its early finish. Only activities with both
    that and a baseline count. `project_slip_days` compares the latest finish with the latest
    baseline finish. Negative slips are ahead of the baseline. Every row counts, so pass each task
    once, as `Schedule.placed_tasks` gives them.
    """
    dated = activities.selectExpr(
        "project", "coalesce(finish, early_finish) AS expected", "baseline_finish"
    ).dropna(subset=["expected", "baseline_finish"])
    slip = float_days("expected", "baseline_finish")
    return dated.groupBy("project").agg(
        F.count("*").alias("activity_count"),
        count_if(slip > 0).alias("late_count"),
        avg(slip).alias("mean_slip_days"),
        F.max(slip).alias("worst_slip_days"),
        float_days(F.max("expected"), F.max("baseline_finish")).alias(
            "project_slip_days"
        ),
    )


def portfolio_summary(activities: DataFrame) -> DataFrame:
    """One row per project with the totals of its latest export that has activities."""
    totals = {
        "row_count": "count(*)",
        "activity_count": "count_if(row_type = 'Activity')",
        "critical_count": "count_if(float_days <= 0)",
        "early_start": "min(early_start)",
        "early_finish": "max(early_finish)",
        "total_duration": "sum(original_duration)",
    }
    exports = activities.groupBy(*FILE_COLUMNS).agg(
        *(expr(f"{total} AS {name}") for name, total in totals.items())
    )
    latest = F.max(struct("modified_at", "file_id", *totals)).alias("latest")
    return (
        exports.groupBy("project")
        .agg(expr("count(*) AS exports"), latest)
        .selectExpr(
            "project",
            "latest.file_id",
            "exports",
            *(f"latest.{name}" for name in totals),
        )
    )


def revision_changes(activities: DataFrame) -> DataFrame:
    """The activities 'added', 'removed' or 'moved' from each export of a project to its next.

    Activities match on their id, whose first row in a file counts, and move when their early
    finish changes. Exports without activities are passed over.
    """
    finishes = stage(
        activities.groupBy(*FILE_COLUMNS, "activity_id").agg(
            min_by("early_finish", "row_no").alias("early_finish")
        )
    )
    pairs = _with_previous_file(finishes.select(*FILE_COLUMNS).distinct())
    sides = pairs.filter("previous_file_id IS NOT NULL").selectExpr(
        "file_id AS later",
        "previous_file_id",
        "explode(array(file_id, previous_file_id)) AS file_id",
    )
    compared = (
        skew_join(finishes.filter("activity_id IS NOT NULL"), sides, ["file_id"])
        .groupBy("project", "later", "previous_file_id", "activity_id")
        .agg(
            expr("any(file_id != later) AS in_old"),
            expr("any(file_id = later) AS in_new"),
            expr("max(early_finish) FILTER (WHERE file_id != later) AS old_finish"),
            expr("max(early_finish) FILTER (WHERE file_id = later) AS new_finish"),
        )
    )
    return compared.filter(
        "NOT (in_old AND in_new AND old_finish <=> new_finish)"
    ).selectExpr(
        "project",
        "later AS file_id",
        "previous_file_id",
        "activity_id",
        "CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'moved' END"
        " AS change_kind",
        "old_finish",
        "new_finish",
    )


def _with_previous_file(exports: DataFrame) -> DataFrame:
    """Add the id of the project's preceding export, by modified_at and then file_id.

    A project's history is ordered day by day, and only each day's last export is compared across
    days, so a project with very many exports does not end up in one task.
    """
    dated = exports.withColumn("day", to_date("modified_at"))
    within_day = Window.partitionBy("project", "day").orderBy("modified_at", "file_id")
    across_days = Window.partitionBy("project").orderBy("day")
    days = (
        dated.groupBy("project", "day")
        .agg(expr("max(struct(modified_at, file_id)).file_id AS closing"))
        .select("project", "day", lag("closing").over(across_days).alias("day_before"))
    )
    previous = coalesce(lag("file_id").over(within_day), "day_before")
    return dated.join(days, ["project", "day"]).withColumn("previous_file_id", previous)
