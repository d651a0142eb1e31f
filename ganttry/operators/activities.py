"""Build the activity table, a common schema for schedules from either export format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, last, lead, lit

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import stage
from ganttry.functions.durations import (
    float_days,
    hours_to_workdays,
    seconds_to_workdays,
)
from ganttry.operators.cleaning import require_columns
from ganttry.operators.hierarchy import wbs_paths

# Activity table columns, in output order, mapped to their CSV report headers.
ACTIVITY_HEADERS = {
    "wbs": "WBS",
    "row_type": "Type",
    "wbs_name": "WBS Name",
    "activity_id": "Activity ID",
    "activity_name": "Activity Name",
    "original_duration": "Original Duration",
    "float_days": "Float",
    "start": "Start",
    "finish": "Finish",
    "early_start": "Early Start",
    "early_finish": "Early Finish",
    "late_start": "Late Start",
    "late_finish": "Late Finish",
    "baseline_start": "BL_Project Start",
    "baseline_finish": "BL_Project Finish",
    "percent_complete": "Activity Percentage Complete",
}

# XER task fields mapped to their activity column names.
XER_FIELD_NAMES = {
    "task_code": "activity_id",
    "task_name": "activity_name",
    "act_start_date": "start",
    "act_end_date": "finish",
    "early_start_date": "early_start",
    "early_end_date": "early_finish",
    "late_start_date": "late_start",
    "late_end_date": "late_finish",
    "target_start_date": "baseline_start",
    "target_end_date": "baseline_finish",
    "phys_complete_pct": "percent_complete",
}

OUTLINE_BLOCK_ROWS = 10_000

# Two non-null join keys that make an equi-join on the calendar id null-safe.
_CALENDAR_JOIN_KEYS = ["no_calendar_id", "calendar_id"]
_CALENDAR_KEY_EXPRS = [
    "clndr_id IS NULL AS no_calendar_id",
    "nvl(clndr_id, 0) AS calendar_id",
]

_FAULT_CONDITIONS = {
    "null_wbs": "wbs_id IS NULL",
    "unknown_wbs": "wbs_id IS NOT NULL AND node_rows IS NULL",
    "repeated_wbs": "node_rows > 1",
    "wbs_loop": "looped",
    "unknown_calendar": "calendar_rows IS NULL",
    "repeated_calendar": "calendar_rows > 1",
    "no_day_hours": "idle",
}


@dataclass(frozen=True)
class Schedule:
    """The task, work breakdown (WBS) and calendar tables of any number of XER schedules.

    Ids are matched only within the `scope` column. The `order` column holds each table's row
    numbers in export order.
    """

    tasks: DataFrame
    wbs: DataFrame
    calendars: DataFrame
    scope: str = "project"
    order: str = "row_id"

    def __post_init__(self) -> None:
        hour_cols = ["target_drtn_hr_cnt", "total_float_hr_cnt"]
        node_cols = [self.scope, self.order, "wbs_id"]
        require_columns(
            self.tasks, [*node_cols, "clndr_id", *hour_cols, *XER_FIELD_NAMES], "task"
        )
        require_columns(
            self.wbs, [*node_cols, "wbs_name", "parent_wbs_id"], "work breakdown"
        )
        require_columns(
            self.calendars, [self.scope, "clndr_id", "day_hr_cnt"], "calendar"
        )

    def activities(self, rule: str = "parent", keep: Sequence[str] = ()) -> DataFrame:
        """Return the activity table, with the `keep` task columns (default: order, scope) first.

        Duplicate WBS node or calendar rows fan a task out into several rows. Durations and float
        are in working days of the task's calendar. See `placements` for which tasks are dropped
        and `classify_paths` for `rule`.
        """
        classified_df = classify_paths(self.placements(), self.scope, rule)
        leading_cols = keep or (self.order, self.scope)
        return self._activity_rows(classified_df).selectExpr(
            *leading_cols, *ACTIVITY_HEADERS
        )

    def untyped_activities(self) -> DataFrame:
        """Return the rows of `activities` without `row_type`, which requires an extra join."""
        return self._activity_rows(self.placements())

    def placed_tasks(self) -> DataFrame:
        """Return each task in the activity table once, despite duplicate nodes or calendars."""
        return self.attach(self.placements().drop("day_hr_cnt").distinct())

    def row_types(self, rule: str = "parent") -> DataFrame:
        """Return one (order, scope, wbs, row_type) row per task in the activity table."""
        paths_df = self.placements().drop("day_hr_cnt").distinct()
        classified_df = self.attach(classify_paths(paths_df, self.scope, rule))
        return classified_df.select(self.order, self.scope, "wbs", "row_type")

    def placements(self) -> DataFrame:
        """Return the path (`wbs`) and `day_hr_cnt` of each (node, calendar) pair used by tasks.

        A pair appears once per matching calendar row. It is omitted, dropping its tasks, if the
        node is null, the node is in or below a cycle, or the calendar is unknown. An unknown node
        uses its id as its path. Working on these narrow rows means the wide task table is joined
        only once.
        """
        return self._used_pairs.filter("wbs IS NOT NULL AND has_calendar").drop(
            "has_calendar"
        )

    def attach(self, placements_df: DataFrame) -> DataFrame:
        """Join tasks to `placements()` or a table derived from it, using activity column names."""
        # Stage the placements so Spark knows their size; otherwise it assumes tasks are smaller.
        joined_df = skew_join(
            self._keyed_tasks,
            stage(placements_df),
            [self.scope, "wbs_id", *_CALENDAR_JOIN_KEYS],
        )
        return joined_df.drop(*_CALENDAR_JOIN_KEYS).withColumnsRenamed(XER_FIELD_NAMES)

    def looped_tasks(self) -> DataFrame:
        """Return the tasks that have no path because their node is in or below a WBS cycle."""
        cyclic_df = self._used_pairs.filter("wbs IS NULL")
        return skew_join(self.tasks, cyclic_df, [self.scope, "wbs_id"], "left_semi")

    def faults(self) -> DataFrame:
        """Return one row per task and reason it is dropped, duplicated or has no duration."""
        scope = self.scope
        task_cols = [self.order, self.scope, "task_code"]
        node_counts_df = self.wbs.groupBy(scope, "wbs_id").agg(
            expr("count(*) AS node_rows")
        )
        nodes_df = self._paths.selectExpr(scope, "wbs_id", "path IS NULL AS looped")
        calendar_stats_df = self._day_lengths.groupBy(scope, *_CALENDAR_JOIN_KEYS).agg(
            expr("count(*) AS calendar_rows"),
            expr("any(nvl(day_hr_cnt, 0) = 0) AS idle"),
        )
        joined_df = self._keyed_tasks.select(*task_cols, "wbs_id", *_CALENDAR_JOIN_KEYS)
        node_keys = [scope, "wbs_id"]
        joined_df = skew_join(
            joined_df, nodes_df.join(node_counts_df, node_keys), node_keys, "left"
        )
        joined_df = skew_join(
            joined_df, calendar_stats_df, [scope, *_CALENDAR_JOIN_KEYS], "left"
        )
        fault_exprs = ", ".join(
            f"if({condition}, '{fault}', NULL)"
            for fault, condition in _FAULT_CONDITIONS.items()
        )
        faults_df = joined_df.selectExpr(
            *task_cols, f"explode(array({fault_exprs})) AS fault"
        )
        return faults_df.filter("fault IS NOT NULL")

    def _activity_rows(self, placements_df: DataFrame) -> DataFrame:
        wbs_names_df = self.wbs.select(self.scope, "wbs_id", "wbs_name")
        workday_cols = {
            "original_duration": hours_to_workdays("target_drtn_hr_cnt", "day_hr_cnt"),
            "float_days": hours_to_workdays("total_float_hr_cnt", "day_hr_cnt"),
        }
        enriched_df = placements_df.join(wbs_names_df, [self.scope, "wbs_id"], "left")
        return self.attach(enriched_df).withColumns(workday_cols)

    @cached_property
    def _used_pairs(self) -> DataFrame:
        scope = self.scope
        task_keys_df = self._keyed_tasks.filter("wbs_id IS NOT NULL").select(
            scope, "wbs_id", *_CALENDAR_JOIN_KEYS
        )
        calendars_df = self._day_lengths.withColumn("has_calendar", lit(True))
        paths_df = self._paths.selectExpr(scope, "wbs_id", "path", "true AS has_node")
        path_expr = "if(has_node, path, string(wbs_id)) AS wbs"
        return stage(
            skew_join(
                task_keys_df.distinct(),
                calendars_df,
                [scope, *_CALENDAR_JOIN_KEYS],
                "left",
            )
            .join(paths_df, [scope, "wbs_id"], "left")
            .selectExpr(*task_keys_df.columns, "has_calendar", "day_hr_cnt", path_expr)
        )

    @cached_property
    def _paths(self) -> DataFrame:
        return wbs_paths(self.wbs, self.scope, self.order)

    @property
    def _keyed_tasks(self) -> DataFrame:
        return self.tasks.selectExpr("*", *_CALENDAR_KEY_EXPRS)

    @property
    def _day_lengths(self) -> DataFrame:
        return self.calendars.selectExpr(self.scope, *_CALENDAR_KEY_EXPRS, "day_hr_cnt")


def classify_paths(
    df: DataFrame, scope: str = "project", rule: str = "parent"
) -> DataFrame:
    """Add `row_type` ('WBS' or 'Activity') to rows that have a dot-separated path in `wbs`.

    With the 'parent' rule, a row is 'WBS' if its path is the direct parent of another row's path.
    With the 'longest' rule, only the rows with the longest path string in their scope are
    activities.
    """
    if rule == "parent":
        parents_df = df.filter("contains(wbs, '.')").selectExpr(
            scope, r"regexp_replace(wbs, r'\.[^.]*\z', '') AS wbs", "'WBS' AS row_type"
        )
        joined_df = skew_join(df, parents_df.distinct(), [scope, "wbs"], "left")
        return joined_df.fillna("Activity", "row_type")
    if rule == "longest":
        max_length_df = df.groupBy(scope).agg(expr("max(length(wbs)) AS longest"))
        row_type = expr("if(length(wbs) = longest, 'Activity', 'WBS')")
        return (
            skew_join(df, max_length_df, [scope])
            .withColumn("row_type", row_type)
            .drop("longest")
        )
    raise ValueError(f"Unknown rule {rule!r}; use 'parent' or 'longest'")


def classify_outline(
    tasks_df: DataFrame, scope: str = "project", block_rows: int = OUTLINE_BLOCK_ROWS
) -> DataFrame:
    """Add `row_type` to outline rows by comparing the string lengths of adjacent `wbs` codes.

    The first row is 'WBS', and a row whose code is as long as the previous one inherits its type.
    Any other row is an 'Activity' if it is the last, or if its code is longer than the previous
    one and no shorter than the next. A null code has length 0. `row_no` must be consecutive within
    each scope.

    Rows are partitioned into blocks, each padded with one row from the adjacent blocks. A run of
    equal lengths that starts in an earlier block is forward-filled with the last type assigned
    before the current block.
    """
    block_exprs = ", ".join(
        f"(row_no + {offset}) div {block_rows}" for offset in (-1, 0, 1)
    )
    padded_df = tasks_df.selectExpr(
        "*",
        "nvl(length(wbs), 0) AS _length",
        f"explode(array_distinct(array({block_exprs}))) AS _block",
    )
    block_window = Window.partitionBy(scope, "_block").orderBy("row_no")
    adjacent_lengths = {
        "_before": lag("_length").over(block_window),
        "_after": lead("_length").over(block_window),
    }
    row_type = expr("""
        CASE WHEN _before IS NULL THEN 'WBS'
             WHEN _length = _before THEN NULL
             WHEN _after IS NULL OR (_length > _before AND _length >= _after) THEN 'Activity'
             ELSE 'WBS' END""")
    classified_df = (
        padded_df.withColumns(adjacent_lengths)
        .filter(f"_block = row_no div {block_rows}")
        .withColumn("row_type", last(row_type, ignorenulls=True).over(block_window))
    )
    last_known_type = last("closing", ignorenulls=True).over(
        Window.partitionBy(scope).orderBy("_block")
    )
    carryover_df = (
        classified_df.filter(f"(row_no + 1) % {block_rows} = 0")
        .selectExpr(scope, "_block + 1 AS _block", "row_type AS closing")
        .select(scope, "_block", last_known_type.alias("_inherited"))
    )
    return classified_df.join(carryover_df, [scope, "_block"], "left").select(
        *tasks_df.columns, coalesce("row_type", "_inherited").alias("row_type")
    )


def outline_activities(
    tasks_df: DataFrame,
    scope: str = "project",
    keep: Sequence[str] = ("project", "row_no"),
) -> DataFrame:
    """Build the activity table from a desktop planner's tasks, with the `keep` columns first.

    Durations are in eight-hour days and float is in calendar days. Baseline dates are null.
    """
    null_timestamp = expr("cast(NULL AS timestamp_ntz)")
    derived_cols = {
        "wbs_name": col("name"),
        "activity_id": expr("string(unique_id)"),
        "activity_name": col("name"),
        "original_duration": seconds_to_workdays("duration"),
        "float_days": float_days("late_finish", "early_finish").cast("double"),
        "baseline_start": null_timestamp,
        "baseline_finish": null_timestamp,
        "percent_complete": col("percent_work_complete"),
    }
    return (
        classify_outline(tasks_df, scope)
        .withColumns(derived_cols)
        .selectExpr(*keep, *ACTIVITY_HEADERS)
    )
