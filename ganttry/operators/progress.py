"""Monthly progress curves (S-curves) of a project's planned and completed hours."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from ganttry.functions.core import column

# Maps each curve to the XER start and end date columns between which a task's hours are prorated.
CURVES = {
    "baseline": ("target_start_date", "target_end_date"),
    "early": ("early_start_date", "early_end_date"),
    "late": ("late_start_date", "late_end_date"),
    "finished": ("act_end_date", "act_end_date"),
}


def progress_curves(
    tasks: DataFrame,
    curves: Mapping[str, tuple[str, str]] = CURVES,
    hours_col: str = "target_drtn_hr_cnt",
) -> DataFrame:
    """Return monthly `<curve>_hours` and cumulative `<curve>_to_date` by project and month.

    A task's hours are prorated evenly over the calendar days of its inclusive date range. Only
    tasks with finite, positive hours are included; a missing date or reversed range excludes a task
    from that curve only. Gaps between a project's first and last month are filled with 0 hours.
    Tasks are pre-aggregated before the shuffle, so each window holds only one row per month.
    """
    hours = column(hours_col)
    date_ranges = (
        struct(lit(name), to_date(column(start_col)), to_date(column(end_col)))
        for name, (start_col, end_col) in curves.items()
    )
    months = expr("sequence(trunc(first, 'MM'), last, INTERVAL 1 MONTH)")
    overlap_days = "datediff(least(last, last_day(month)), greatest(first, month)) + 1"
    prorated = (
        tasks.filter((hours > 0) & (hours < float("inf")))
        .select("project", hours, inline(array(*date_ranges)))
        .toDF("project", "hours", "curve", "first", "last")
        .filter("first <= last")
        .withColumn("month", explode(months))
        .withColumn(
            "hours", expr(f"hours * (({overlap_days}) / (datediff(last, first) + 1))")
        )
    )
    monthly = prorated.groupBy("project", "month").agg(
        *(
            F.sum(when(col("curve") == name, col("hours"))).alias(name)
            for name in curves
        )
    )
    window = Window.partitionBy("project").orderBy("month")
    cumulative_cols = {
        f"{name}_to_date": F.sum(column(name)).over(window) for name in curves
    }
    fill_until = coalesce(lead("month").over(window) - 1, "month")
    monthly_cols = {
        f"{name}_hours": when(expr("month_start = month"), column(name))
        for name in curves
    }
    return (
        monthly.withColumns({**cumulative_cols, "until": fill_until})
        .withColumn(
            "month_start", explode(expr("sequence(month, until, INTERVAL 1 MONTH)"))
        )
        .withColumns(monthly_cols)
        .select(
            "project", "month_start", *map(column, [*monthly_cols, *cumulative_cols])
        )
        .fillna(0.0)
    )
