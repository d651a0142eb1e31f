"""Compute earliest starts and total float from the predecessor links in XER exports."""

from graphlib import CycleError

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, min_by, struct

from ganttry.common.scaling import skew_join
from ganttry.common.workspace import checkpoint, discard, stage, stage_and_count
from ganttry.operators.longest_paths import (
    topological_link_order,
    longest_paths_in_order,
    longest_paths,
)
from ganttry.sources import xer

TASK_FIELDS = "task_id bigint, task_code string, target_drtn_hr_cnt double"
LINK_FIELDS = "task_id bigint, pred_task_id bigint, pred_type string, lag_hr_cnt double"

# Dependency types: finish-to-start, start-to-start, finish-to-finish and start-to-finish.
LINK_TYPES = ("PR_FS", "PR_SS", "PR_FF", "PR_SF")

MAX_LOCAL_NETWORK_ROWS = 500_000

_TASK_KEY = ["file_id", "task_id"]
_TIME_COLUMNS = ("start_hour", "finish_hour", "float_hours")
_SCHEMA = """
    file_id bigint, project string, task_id bigint, task_code string,
    start_hour double, finish_hour double, float_hours double"""


def critical_path(
    files_df: DataFrame, max_local_rows: int = MAX_LOCAL_NETWORK_ROWS
) -> DataFrame:
    """Compute each task's earliest start, earliest finish and total float.

    Times are in working hours from the start of the file's schedule. Float is how long a task can
    be delayed without delaying the file's last finish, so tasks with zero float form the critical
    path. Duplicate tasks keep their first row. Missing durations and lags default to 0, and links
    with an unknown type or endpoint are ignored. If a file's links contain a cycle, all of its
    times are null.

    Links never cross files, so a network of up to `max_local_rows` tasks and links is scheduled in
    a single Spark task. Larger networks are contracted and scheduled with distributed joins; see
    `longest_paths`.
    """
    blocks_df = checkpoint(
        xer.build_xer_blocks(
            xer.xer_tables(files_df).filter("table_name IN ('TASK', 'TASKPRED')")
        )
    )
    tasks = xer.extract_typed_table(blocks_df, "TASK", TASK_FIELDS).filter(
        "task_id IS NOT NULL"
    )
    links = (
        xer.extract_typed_table(blocks_df, "TASKPRED", LINK_FIELDS)
        .filter(col("pred_type").isin(*LINK_TYPES))
        .selectExpr(
            "file_id",
            "pred_task_id AS before",
            "task_id AS after",
            "int(pred_type IN ('PR_FS', 'PR_FF')) AS from_finish",
            "int(pred_type IN ('PR_FF', 'PR_SF')) AS to_finish",
            "nvl(lag_hr_cnt, 0) AS lag",
        )
    )
    large_files_df, large_file_count = stage_and_count(
        tasks.select("file_id", "task_id")
        .unionByName(links.select("file_id"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(count("*").alias("size"), count("task_id").alias("tasks"))
        .filter(col("size") > max_local_rows)
        .selectExpr(
            "file_id", f"greatest(tasks * {max_local_rows} div size, 1) AS part_tasks"
        )
    )
    if not large_file_count:
        discard(large_files_df)
        return _schedule_small_networks(tasks, links)
    small_dfs = (
        skew_join(df, large_files_df, ["file_id"], "left_anti") for df in (tasks, links)
    )
    large_dfs = (skew_join(df, large_files_df, ["file_id"]) for df in (tasks, links))
    return _schedule_small_networks(*small_dfs).unionByName(
        _schedule_large_networks(*large_dfs, max_local_rows)
    )


def _deduplicate_tasks(tasks: DataFrame, *extra_exprs: str) -> DataFrame:
    fields = struct(
        *map(expr, ["task_code", "nvl(target_drtn_hr_cnt, 0) AS hours", *extra_exprs])
    )
    return (
        tasks.groupBy("file_id", "project", "task_id")
        .agg(min_by(fields, "row_no").alias("first"))
        .select("file_id", "project", "task_id", "first.*")
    )


def _schedule_small_networks(tasks: DataFrame, links: DataFrame) -> DataFrame:
    tasks = _deduplicate_tasks(tasks.repartition("file_id"))
    links = links.withColumnRenamed("file_id", "link_file_id")
    networks = tasks.groupBy("file_id").cogroup(links.groupBy("link_file_id"))
    return networks.applyInArrow(_schedule_network, _SCHEMA)


def _schedule_large_networks(
    tasks: DataFrame, links: DataFrame, max_local_rows: int
) -> DataFrame:
    """Schedule networks with distributed joins.

    Tasks are partitioned into ranges of consecutive rows, which tend to contain whole dependency
    chains.
    """
    tasks = stage(_deduplicate_tasks(tasks, "row_no div part_tasks AS part"))
    for endpoint in ("before", "after"):
        durations_df = tasks.selectExpr(
            "file_id", f"task_id AS {endpoint}", f"hours AS {endpoint}_hours"
        )
        links = skew_join(links, durations_df, ["file_id", endpoint])
    gap_expr = "lag + if(from_finish = 1, before_hours, 0) - if(to_finish = 1, after_hours, 0) AS gap"
    edges_df = links.selectExpr(
        "file_id", "before AS source", "after AS target", gap_expr
    )
    path_lengths_df = longest_paths(tasks, edges_df, max_local_rows)
    scheduled_df = stage(tasks.join(path_lengths_df, _TASK_KEY))
    discard(tasks, path_lengths_df)
    last_finish = expr(
        "if(count(start) = count(*), max(start + hours), NULL) AS last_finish"
    )
    return skew_join(
        scheduled_df,
        stage(scheduled_df.groupBy("file_id").agg(last_finish)),
        ["file_id"],
    ).selectExpr(
        "file_id",
        "project",
        "task_id",
        "task_code",
        "nvl2(last_finish, start, NULL) AS start_hour",
        "nvl2(last_finish, start + hours, NULL) AS finish_hour",
        "abs(bround(last_finish - start - tail, 9)) AS float_hours",
    )


def _schedule_network(tasks: pa.Table, links: pa.Table) -> pa.Table:
    task_ids = tasks["task_id"].combine_chunks()
    durations = tasks["hours"].to_numpy()
    links = links.filter(
        pc.and_(pc.is_in(links["before"], task_ids), pc.is_in(links["after"], task_ids))
    )
    pred_idx, succ_idx = (
        pc.index_in(links[endpoint], task_ids).to_numpy()
        for endpoint in ("before", "after")
    )
    # Convert every link type to a minimum start-to-start gap.
    gaps = links["lag"].to_numpy() + np.where(
        links["from_finish"], durations[pred_idx], 0
    )
    gaps -= np.where(links["to_finish"], durations[succ_idx], 0)
    try:
        order = topological_link_order(len(task_ids), pred_idx, succ_idx)
    except CycleError:
        time_cols = [pa.nulls(len(task_ids), pa.float64())] * len(_TIME_COLUMNS)
    else:
        starts = longest_paths_in_order(
            np.zeros(len(task_ids)), pred_idx[order], succ_idx[order], gaps[order]
        )
        tails = longest_paths_in_order(
            durations, *(values[order[::-1]] for values in (succ_idx, pred_idx, gaps))
        )
        total_float = (starts + durations).max(initial=-np.inf) - starts - tails
        time_cols = [starts, starts + durations, np.abs(total_float.round(9))]
    id_table = tasks.drop_columns("hours")
    return pa.table(
        [*id_table.columns, *time_cols], [*id_table.column_names, *_TIME_COLUMNS]
    )
