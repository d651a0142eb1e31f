import json
import math
import re
from collections import Counter
from datetime import date, datetime, timedelta
from functools import cache
from itertools import pairwise

from tests.brute_force import exact, group_rows, judged, select_columns, non_null_values
from tests.support import parse_strict_json

XER_DATES = {
    "start": "act_start_date",
    "finish": "act_end_date",
    "early_start": "early_start_date",
    "early_finish": "early_end_date",
    "late_start": "late_start_date",
    "late_finish": "late_end_date",
    "baseline_start": "target_start_date",
    "baseline_finish": "target_end_date",
}
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def whole(text):
    is_int64 = re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def decimal(text):
    return float(text) if re.fullmatch(DECIMAL, text) else None


def moment(text, shape=r"\d{4}-\d\d-\d\d \d\d:\d\d"):
    try:
        return datetime.fromisoformat(text) if re.fullmatch(shape, text) else None
    except (TypeError, ValueError):
        return None


TASK_TYPES = {
    **dict.fromkeys(["task_code", "task_name"], str),
    **dict.fromkeys(["wbs_id", "clndr_id"], whole),
    **dict.fromkeys(
        ["target_drtn_hr_cnt", "total_float_hr_cnt", "phys_complete_pct"], decimal
    ),
    **dict.fromkeys(XER_DATES.values(), moment),
}


def get_project_name(file):
    return file["file_path"].split("/")[-1].rsplit(".", 1)[0]


def iter_files_by_extension(tables, extension):
    for file in tables["schedule_files"]:
        if file["file_path"].endswith(extension):
            yield file, {"file_id": file["file_id"], "project": get_project_name(file)}


def parse_xer(file):
    encoding = "cp949" if (file["lang"] or "").lower() == "ko" else "utf-8"
    xer_tables, table = {}, {"rows": []}
    for line in re.split("\r?\n", file["file_bytes"].decode(encoding, "ignore")):
        marker, *cells = line.split("\t")
        if marker == "%T":
            table = {"fields": [], "rows": []}
            if cells and cells[0]:
                xer_tables[cells[0]] = table
        elif marker == "%F":
            table["fields"] = cells
        elif marker == "%R":
            table["rows"].append(cells)
    return xer_tables


def iter_valid_rows(table):
    for row_no, cells in enumerate(table["rows"] if table else []):
        missing_count = len(table["fields"]) - len(cells)
        if missing_count >= 0:
            yield row_no, [cell or None for cell in cells] + [None] * missing_count


def iter_typed_rows(table, types):
    for row_no, cells in iter_valid_rows(table):
        row = dict(zip(table["fields"], cells))
        yield {
            "row_no": row_no,
            **{k: row.get(k) and parse(row[k]) for k, parse in types.items()},
        }


def build_ancestor_chains(wbs):
    """Map each WBS node to (parent, ancestors, cycle).

    Ancestors are ordered nearest first. The cycle lists the nodes of any cycle the chain ends in.
    """
    parents = {}
    for row in wbs:
        if row["wbs_id"] is not None:
            parents.setdefault(row["wbs_id"], row["parent_wbs_id"])
    result = {}
    for node in parents:
        visited, ancestor = [node], parents[node]
        while ancestor is not None and ancestor not in visited:
            visited.append(ancestor)
            ancestor = parents.get(ancestor)
        result[node] = (
            parents[node],
            visited[1:],
            [] if ancestor is None else visited[visited.index(ancestor) :],
        )
    return result


def format_wbs_path(chain):
    return None if chain[2] else ".".join(map(str, reversed(chain[1])))


def build_activities(tasks, wbs, calendars):
    chains = build_ancestor_chains(wbs)
    wbs_by_id = group_rows(wbs, "wbs_id")
    calendars_by_id = group_rows(calendars, "clndr_id")
    rows = []
    for task in tasks:
        node = task["wbs_id"]
        path = format_wbs_path(chains[node]) if node in chains else str(node)
        if node is None or path is None:
            continue
        for hours_per_day in (
            row["day_hr_cnt"] for row in calendars_by_id.get(task["clndr_id"], [])
        ):
            hours = [task["target_drtn_hr_cnt"], task["total_float_hr_cnt"]]
            duration, float_days = (
                None if not hours_per_day or h is None else h / hours_per_day
                for h in hours
            )
            for wbs_row in wbs_by_id.get(node, [{"wbs_name": None}]):
                activity = {
                    "wbs": path,
                    "wbs_name": wbs_row["wbs_name"],
                    "activity_id": task["task_code"],
                    "activity_name": task["task_name"],
                    "original_duration": duration,
                    "float_days": float_days,
                    **{name: task[field] for name, field in XER_DATES.items()},
                    "percent_complete": task["phys_complete_pct"],
                }
                rows.append((task, activity))
    parent_paths = {
        row["wbs"].rsplit(".", 1)[0] for _, row in rows if "." in row["wbs"]
    }
    for task, row in rows:
        yield task, {
            **row,
            "row_type": "WBS" if row["wbs"] in parent_paths else "Activity",
        }


@cache
def projects(tables):
    grouped_tables = [
        group_rows(sorted(tables[name], key=lambda row: row["row_id"]), "project")
        for name in ("xer_task", "xer_wbs", "xer_calendar")
    ]
    return {
        name: [groups.get(name, []) for groups in grouped_tables]
        for name in set().union(*grouped_tables)
    }


@exact
def xer_export_tables(tables):
    for file, key in iter_files_by_extension(tables, ".xer"):
        for name, table in parse_xer(file).items():
            for row_no, cells in iter_valid_rows(table):
                yield {**key, "table_name": name, "row_no": row_no, "cells": cells}


@exact
def xer_table_catalog(tables):
    for file, key in iter_files_by_extension(tables, ".xer"):
        for name, table in parse_xer(file).items():
            length_diffs = [len(row) - len(table["fields"]) for row in table["rows"]]
            yield {
                **key,
                "table_name": name,
                "fields": table["fields"],
                "row_count": len(length_diffs),
                "short_rows": sum(diff < 0 for diff in length_diffs),
                "long_rows": sum(diff > 0 for diff in length_diffs),
            }


@exact
def xer_typed_tasks(tables):
    for file, key in iter_files_by_extension(tables, ".xer"):
        for row in iter_typed_rows(parse_xer(file).get("TASK"), TASK_TYPES):
            yield {**key, **row}


def format_cell(value):
    is_str_or_null = value is None or isinstance(value, str)
    return (
        value
        if is_str_or_null
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


@exact
def plan_export_tables(tables):
    for file, key in iter_files_by_extension(tables, ".json"):
        for name, body in (parse_strict_json(file["file_bytes"]) or {}).items():
            for row_no, record in enumerate(body if isinstance(body, list) else [body]):
                for column, value in record.items() if isinstance(record, dict) else ():
                    cell_key = {
                        "table_name": name,
                        "row_no": row_no,
                        "column_name": column,
                    }
                    yield {**key, **cell_key, "cell": format_cell(value)}


@exact
def schedule_file_validation(tables):
    for file in tables["schedule_files"]:
        kind, parsed, tasks = "other", False, None
        if file["file_path"].endswith(".xer"):
            kind, parsed = "xer", parse_xer(file)
            if {"TASK", "PROJWBS", "CALENDAR"} <= set(parsed):
                tasks = parsed["TASK"]["rows"]
        elif file["file_path"].endswith(".json"):
            document = parse_strict_json(file["file_bytes"])
            kind = "json"
            parsed = document is not None
            tasks = (document or {}).get("tasks")
        count = len(tasks) if isinstance(tasks, list) else None
        reasons = {
            "skipped": kind == "other",
            "unreadable": not parsed,
            "missing_table": count is None,
            "no_tasks": count == 0,
        }
        status = next((reason for reason, applies in reasons.items() if applies), "ok")
        yield {
            **select_columns(file, "file_id"),
            "file_kind": kind,
            "verdict": status,
            "task_rows": count,
        }


@exact
def xer_files_to_activities(tables):
    schemas = {
        "TASK": TASK_TYPES,
        "PROJWBS": {"wbs_id": whole, "wbs_name": str, "parent_wbs_id": whole},
        "CALENDAR": {"clndr_id": whole, "day_hr_cnt": decimal},
    }
    for file, key in iter_files_by_extension(tables, ".xer"):
        xer_tables = parse_xer(file)
        if not xer_tables.keys() >= schemas.keys():
            continue
        typed_tables = [
            list(iter_typed_rows(xer_tables[name], types))
            for name, types in schemas.items()
        ]
        for task, activity in build_activities(*typed_tables):
            yield {**key, "row_no": task["row_no"], **activity}


def infer_outline_row_types(codes):
    lengths = [len(code or "") for code in codes]
    row_types = []
    for prev_length, length, next_length in zip(
        [None, *lengths], lengths, [*lengths[1:], None]
    ):
        if prev_length == length:
            row_types.append(row_types[-1])
        else:
            is_leaf = prev_length is not None and (
                next_length is None or prev_length < length >= next_length
            )
            row_types.append("Activity" if is_leaf else "WBS")
    return row_types


def value_if_type(value, *allowed_types):
    return value if type(value) in allowed_types else None


@exact
def plan_files_to_activities(tables):
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}"
    for file, key in iter_files_by_extension(tables, ".json"):
        tasks = (
            value_if_type(
                (parse_strict_json(file["file_bytes"]) or {}).get("tasks"), list
            )
            or []
        )
        codes = [value_if_type(task.get("wbs"), str) for task in tasks]
        for row_no, (task, code, row_type) in enumerate(
            zip(tasks, codes, infer_outline_row_types(codes))
        ):
            dates = {
                name: moment(task.get(name), timestamp_pattern) for name in XER_DATES
            }
            late_finish = dates["late_finish"]
            early_finish = dates["early_finish"]
            seconds = value_if_type(task.get("duration"), int, float)
            unique_id = task.get("unique_id")
            yield {
                **key,
                "row_no": row_no,
                "wbs": code,
                "row_type": row_type,
                "wbs_name": value_if_type(task.get("name"), str),
                "activity_id": str(unique_id) if type(unique_id) is int else None,
                "activity_name": value_if_type(task.get("name"), str),
                "original_duration": None if seconds is None else seconds / 28800,
                "float_days": late_finish
                and early_finish
                and (late_finish - early_finish).days,
                **dates,
                "percent_complete": value_if_type(
                    task.get("percent_work_complete"), int, float
                ),
            }


def group_exports_by_project(tables):
    """Return each project's non-empty exports as lists of activity rows, oldest first."""
    rows_by_file = group_rows(
        xer_files_to_activities(tables) + plan_files_to_activities(tables), "file_id"
    )
    history = {}
    for file in sorted(
        tables["schedule_files"], key=lambda f: (f["modified_at"], f["file_id"])
    ):
        if file["file_id"] in rows_by_file:
            history.setdefault(get_project_name(file), []).append(
                rows_by_file[file["file_id"]]
            )
    return history.values()


def compute_file_totals(rows):
    return {
        "row_count": len(rows),
        "activity_count": non_null_values(rows, "row_type").count("Activity"),
        "early_finish": max(non_null_values(rows, "early_finish"), default=None),
    }


@exact
def activity_store_upsert(tables):
    return [row for exports in group_exports_by_project(tables) for row in exports[-1]]


@exact
def portfolio_schedule_summary(tables):
    for exports in group_exports_by_project(tables):
        rows, durations = exports[-1], non_null_values(exports[-1], "original_duration")
        yield {
            **select_columns(rows[0], "project file_id"),
            **compute_file_totals(rows),
            "exports": len(exports),
            "critical_count": sum(
                days <= 0 for days in non_null_values(rows, "float_days")
            ),
            "early_start": min(non_null_values(rows, "early_start"), default=None),
            "total_duration": sum(durations) if durations else None,
        }


@exact
def schedule_revision_changes(tables):
    for exports in group_exports_by_project(tables):
        for previous, current in pairwise(exports):
            old, new = (
                {row["activity_id"]: row["early_finish"] for row in reversed(rows)}
                for rows in (previous, current)
            )
            for activity_id in (old.keys() | new.keys()) - {None}:
                kind = (
                    "added"
                    if activity_id not in old
                    else "removed" if activity_id not in new else "moved"
                )
                if kind != "moved" or old[activity_id] != new[activity_id]:
                    yield {
                        **select_columns(current[0], "project file_id"),
                        "previous_file_id": previous[0]["file_id"],
                        "activity_id": activity_id,
                        "change_kind": kind,
                        "old_finish": old.get(activity_id),
                        "new_finish": new.get(activity_id),
                    }


@exact
def schedule_folder_stream(tables):
    rows_by_file = group_rows(
        xer_files_to_activities(tables) + plan_files_to_activities(tables), "file_id"
    )
    for _, key in iter_files_by_extension(tables, (".xer", ".json")):
        yield {**key, **compute_file_totals(rows_by_file.get(key["file_id"], []))}


@exact
def xer_activities(tables):
    for schedule in projects(tables).values():
        for task, activity in build_activities(*schedule):
            yield {**select_columns(task, "row_id project"), **activity}


@exact
def xer_row_types_longest(tables):
    for rows in group_rows(xer_activities(tables), "project").values():
        max_length = max(len(row["wbs"]) for row in rows)
        for row, *_ in group_rows(rows, "row_id").values():
            row_type = "Activity" if len(row["wbs"]) == max_length else "WBS"
            yield {**select_columns(row, "row_id project wbs"), "row_type": row_type}


@exact
def lowest_float_activities(tables):
    rows = [
        r
        for r in xer_activities(tables)
        if not r["finish"] and r["float_days"] is not None
    ]
    rows.sort(key=lambda row: (row["float_days"], row["row_id"]))
    for project_rows in group_rows(rows, "project").values():
        for rank, (row, *_) in zip(
            range(1, 11), group_rows(project_rows, "row_id").values()
        ):
            columns = "project row_id activity_id wbs float_days early_finish"
            yield {**select_columns(row, columns), "place": rank}


@judged
def float_quantiles_approx(tables, result):
    groups = group_rows(xer_activities(tables), "project")
    float_days = {
        name: sorted(non_null_values(rows, "float_days"))
        for name, rows in groups.items()
    }
    assert sorted(row["project"] for row in result) == sorted(
        filter(float_days.get, float_days)
    )
    for row in result:
        values = float_days[row["project"]]
        assert row["value_count"] == len(values)
        for name, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            min_rank = max(math.floor((quantile - 0.01) * len(values)), 1)
            assert (
                row[name]
                in values[min_rank - 1 : math.ceil((quantile + 0.01) * len(values))]
            )


@exact
def schedule_task_faults(tables):
    for tasks, wbs, calendars in projects(tables).values():
        chains = build_ancestor_chains(wbs)
        wbs_by_id = group_rows(wbs, "wbs_id")
        calendars_by_id = group_rows(calendars, "clndr_id")
        for task in tasks:
            node, matched_calendars = task["wbs_id"], calendars_by_id.get(
                task["clndr_id"], []
            )
            faults = {
                "null_wbs": node is None,
                "unknown_wbs": node is not None and node not in chains,
                "repeated_wbs": node in chains and len(wbs_by_id[node]) > 1,
                "wbs_loop": node in chains and chains[node][2],
                "unknown_calendar": not matched_calendars,
                "repeated_calendar": len(matched_calendars) > 1,
                "no_day_hours": any(not row["day_hr_cnt"] for row in matched_calendars),
            }
            for fault in filter(faults.get, faults):
                yield {
                    **select_columns(task, "row_id project task_code"),
                    "fault": fault,
                }


def iter_ancestor_chains(tables):
    for project, (_, wbs, _) in projects(tables).items():
        for node, chain in build_ancestor_chains(wbs).items():
            yield {"project": project, "wbs_id": node}, chain


@exact
def wbs_paths(tables):
    for key, chain in iter_ancestor_chains(tables):
        depth = None if chain[2] else len(chain[1])
        yield {
            **key,
            "parent_wbs_id": chain[0],
            "path": format_wbs_path(chain),
            "depth": depth,
        }


@exact
def wbs_cycles(tables):
    for key, (_, ancestors, cycle) in iter_ancestor_chains(tables):
        if cycle:
            steps = len(ancestors) + 1 - len(cycle)
            yield {
                **key,
                "loop_id": min(cycle),
                "loop_size": len(cycle),
                "steps_to_loop": steps,
            }


@exact
def wbs_rollup(tables):
    for project, (tasks, wbs, _) in projects(tables).items():
        ancestors = {
            node: chain[1]
            for node, chain in build_ancestor_chains(wbs).items()
            if not chain[2]
        }
        subtree_tasks = {node: [] for node in ancestors}
        for task in tasks:
            if task["wbs_id"] in ancestors:
                for node in [task["wbs_id"], *ancestors[task["wbs_id"]]]:
                    subtree_tasks.get(node, []).append(task)
        for node, rows in subtree_tasks.items():
            hours = non_null_values(rows, "target_drtn_hr_cnt")
            pairs = [
                (row["target_drtn_hr_cnt"], row["phys_complete_pct"]) for row in rows
            ]
            pairs = [pair for pair in pairs if None not in pair]
            total_weight = sum(planned_hours for planned_hours, _ in pairs)
            yield {
                "project": project,
                "wbs_id": node,
                "task_count": len(rows),
                "total_hours": sum(hours) if hours else None,
                "early_start": min(
                    non_null_values(rows, "early_start_date"), default=None
                ),
                "early_finish": max(
                    non_null_values(rows, "early_end_date"), default=None
                ),
                "min_float_hours": min(
                    non_null_values(rows, "total_float_hr_cnt"), default=None
                ),
                "percent_complete": (
                    sum(map(math.prod, pairs)) / total_weight if total_weight else None
                ),
            }


@exact
def schedule_activity_report(tables):
    return xer_files_to_activities(tables) + plan_files_to_activities(tables)


@exact
def baseline_slippage(tables):
    tasks = {row["row_id"]: row for row in xer_activities(tables)}
    for project, rows in group_rows(tasks.values(), "project").items():
        pairs = [
            (row["finish"] or row["early_finish"], row["baseline_finish"])
            for row in rows
        ]
        if pairs := [pair for pair in pairs if None not in pair]:
            slip_days = [(finish - baseline).days for finish, baseline in pairs]
            latest_finish, latest_baseline = map(max, zip(*pairs))
            yield {
                "project": project,
                "activity_count": len(slip_days),
                "late_count": sum(days > 0 for days in slip_days),
                "mean_slip_days": sum(slip_days) / len(slip_days),
                "worst_slip_days": max(slip_days),
                "project_slip_days": (latest_finish - latest_baseline).days,
            }


def compute_network_times(durations, links):
    """Return (early start, early finish, total float) per task, relaxing links until convergence."""
    pending = links
    while pending:
        blocked = {link["task_id"] for link in pending}
        prev_pending, pending = pending, [
            link for link in pending if link["pred_task_id"] in blocked
        ]
        if len(pending) == len(prev_pending):
            return dict.fromkeys(durations, (None, None, None))
    edges = []
    for link in links:
        pred, succ = link["pred_task_id"], link["task_id"]
        pred_endpoint, succ_endpoint = link["pred_type"].removeprefix("PR_")
        duration_offset = (pred_endpoint == "F") * durations[pred] - (
            succ_endpoint == "F"
        ) * durations[succ]
        edges.append((pred, succ, duration_offset + (link["lag_hr_cnt"] or 0)))
    early_starts = dict.fromkeys(durations, 0.0)
    prev_starts = None
    while early_starts != prev_starts:
        prev_starts = dict(early_starts)
        for pred, succ, offset in edges:
            early_starts[succ] = max(early_starts[succ], early_starts[pred] + offset)
    project_finish = max(
        (early_starts[task] + durations[task] for task in durations), default=0
    )
    late_starts = {task: project_finish - durations[task] for task in durations}
    prev_starts = None
    while late_starts != prev_starts:
        prev_starts = dict(late_starts)
        for pred, succ, offset in reversed(edges):
            late_starts[pred] = min(late_starts[pred], late_starts[succ] - offset)
    return {
        task: (start, start + durations[task], late_starts[task] - start)
        for task, start in early_starts.items()
    }


@exact
def schedule_critical_path(tables):
    link_schema = {
        "task_id": whole,
        "pred_task_id": whole,
        "pred_type": str,
        "lag_hr_cnt": decimal,
    }
    for file, key in iter_files_by_extension(tables, ".xer"):
        xer_tables = parse_xer(file)
        tasks = group_rows(
            iter_typed_rows(xer_tables.get("TASK"), {"task_id": whole, **TASK_TYPES}),
            "task_id",
        )
        tasks.pop(None, None)
        links = [
            link
            for link in iter_typed_rows(xer_tables.get("TASKPRED"), link_schema)
            if link["pred_type"] in ("PR_FS", "PR_SS", "PR_FF", "PR_SF")
            if link["task_id"] in tasks and link["pred_task_id"] in tasks
        ]
        durations = {
            task: rows[0]["target_drtn_hr_cnt"] or 0 for task, rows in tasks.items()
        }
        for task, times in compute_network_times(durations, links).items():
            time_fields = dict(zip(("start_hour", "finish_hour", "float_hours"), times))
            yield {
                **key,
                **select_columns(tasks[task][0], "task_id task_code"),
                **time_fields,
            }


@exact
def schedule_progress_curves(tables):
    curve_columns = {
        "baseline": ("target_start_date", "target_end_date"),
        "early": ("early_start_date", "early_end_date"),
        "late": ("late_start_date", "late_end_date"),
        "finished": ("act_end_date", "act_end_date"),
    }
    for project, tasks in group_rows(tables["xer_task"], "project").items():
        monthly, running_totals = {}, Counter()
        for task in tasks:
            hours = task["target_drtn_hr_cnt"] or 0
            for curve, (start_col, end_col) in curve_columns.items():
                if 0 < hours < math.inf and task[start_col] and task[end_col]:
                    days = (task[end_col].date() - task[start_col].date()).days + 1
                    for day in (
                        task[start_col] + timedelta(offset) for offset in range(days)
                    ):
                        month = monthly.setdefault(
                            12 * day.year + day.month - 1, Counter()
                        )
                        month[curve] += hours / days
        for month in range(min(monthly, default=0), max(monthly, default=-1) + 1):
            running_totals.update(month_hours := monthly.get(month, Counter()))
            yield {
                "project": project,
                "month_start": date(month // 12, month % 12 + 1, 1),
                **{
                    f"{curve}_hours": float(month_hours[curve])
                    for curve in curve_columns
                },
                **{
                    f"{curve}_to_date": float(running_totals[curve])
                    for curve in curve_columns
                },
            }
