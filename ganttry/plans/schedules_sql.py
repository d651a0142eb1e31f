"""DuckDB SQL reference implementations of the schedule queries, used by the tests."""

_TREE = """
nodes AS (
    SELECT project, wbs_id, first(parent_wbs_id ORDER BY row_id) AS parent_wbs_id
    FROM xer_wbs WHERE wbs_id IS NOT NULL GROUP BY project, wbs_id),
climb AS (
    SELECT project, wbs_id, parent_wbs_id, parent_wbs_id AS above, [wbs_id] AS seen FROM nodes
    UNION ALL
    SELECT c.project, c.wbs_id, c.parent_wbs_id, n.parent_wbs_id, list_append(c.seen, c.above)
    FROM climb c LEFT JOIN nodes n ON n.project = c.project AND n.wbs_id = c.above
    WHERE c.above IS NOT NULL AND NOT list_contains(c.seen, c.above)),
chains AS (SELECT * FROM climb WHERE above IS NULL OR list_contains(seen, above)),
paths AS (
    SELECT project, wbs_id, parent_wbs_id,
        CASE WHEN above IS NULL
            THEN coalesce(array_to_string(list_reverse(seen[2:]), '.'), '') END AS path,
        CASE WHEN above IS NULL THEN (len(seen) - 1)::INTEGER END AS depth
    FROM chains)"""

_ACTIVITIES = rf"""{_TREE},
placed AS (
    SELECT t.*, c.day_hr_cnt, w.wbs_name, coalesce(p.path, t.wbs_id::VARCHAR) AS wbs
    FROM xer_task t
    JOIN xer_calendar c ON c.project = t.project AND c.clndr_id IS NOT DISTINCT FROM t.clndr_id
    LEFT JOIN xer_wbs w ON w.project = t.project AND w.wbs_id = t.wbs_id
    LEFT JOIN paths p ON p.project = t.project AND p.wbs_id = t.wbs_id
    WHERE t.wbs_id IS NOT NULL AND (p.wbs_id IS NULL OR p.path IS NOT NULL)),
upper_paths AS (
    SELECT DISTINCT project, regexp_replace(wbs, '\.[^.]*$', '') AS wbs, 'WBS' AS kind
    FROM placed WHERE contains(wbs, '.')),
activities AS (
    SELECT row_id, project, wbs, coalesce(kind, 'Activity') AS row_type, wbs_name,
        task_code AS activity_id, task_name AS activity_name,
        target_drtn_hr_cnt / nullif(day_hr_cnt, 0) AS original_duration,
        total_float_hr_cnt / nullif(day_hr_cnt, 0) AS float_days,
        act_start_date AS start, act_end_date AS finish,
        early_start_date AS early_start, early_end_date AS early_finish,
        late_start_date AS late_start, late_end_date AS late_finish,
        target_start_date AS baseline_start, target_end_date AS baseline_finish,
        phys_complete_pct AS percent_complete
    FROM placed LEFT JOIN upper_paths USING (project, wbs))"""

WBS_PATHS = f"WITH RECURSIVE {_TREE} SELECT * FROM paths"

WBS_CYCLES = f"""
WITH RECURSIVE {_TREE}
SELECT project, wbs_id, list_min(seen[entry:]) AS loop_id,
    len(seen[entry:])::INTEGER AS loop_size, (entry - 1)::INTEGER AS steps_to_loop
FROM (SELECT *, list_position(seen, above) AS entry FROM chains WHERE above IS NOT NULL)"""

WBS_ROLLUP = f"""
WITH RECURSIVE {_TREE},
covers AS (SELECT project, wbs_id, unnest(seen) AS covering FROM chains WHERE above IS NULL)
SELECT c.project, c.covering AS wbs_id, count(t.row_id) AS task_count,
    sum(target_drtn_hr_cnt) AS total_hours, min(early_start_date) AS early_start,
    max(early_end_date) AS early_finish, min(total_float_hr_cnt) AS min_float_hours,
    sum(phys_complete_pct * target_drtn_hr_cnt) / nullif(
        sum(target_drtn_hr_cnt) FILTER (WHERE phys_complete_pct IS NOT NULL), 0) AS percent_complete
FROM covers c
JOIN nodes n ON n.project = c.project AND n.wbs_id = c.covering
LEFT JOIN xer_task t ON t.project = c.project AND t.wbs_id = c.wbs_id
GROUP BY c.project, c.covering"""

XER_ACTIVITIES = f"WITH RECURSIVE {_ACTIVITIES} SELECT * FROM activities"

XER_ROW_TYPES_LONGEST = f"""
WITH RECURSIVE {_ACTIVITIES}
SELECT DISTINCT row_id, project, wbs,
    if(length(wbs) = max(length(wbs)) OVER (PARTITION BY project), 'Activity', 'WBS') AS row_type
FROM activities"""

LOWEST_FLOAT_ACTIVITIES = f"""
WITH RECURSIVE {_ACTIVITIES},
unfinished AS (
    SELECT project, row_id, activity_id, wbs, min(float_days) AS float_days, early_finish
    FROM activities WHERE finish IS NULL AND float_days IS NOT NULL GROUP BY ALL)
SELECT project,
    (row_number() OVER (PARTITION BY project ORDER BY float_days, row_id))::INTEGER AS place,
    row_id, activity_id, wbs, float_days, early_finish
FROM unfinished QUALIFY place <= 10"""

BASELINE_SLIPPAGE = f"""
WITH RECURSIVE {_ACTIVITIES},
slips AS (
    SELECT project, epoch(coalesce(finish, early_finish)) AS expected,
        epoch(baseline_finish) AS planned, floor((expected - planned) / 86400)::BIGINT AS days
    FROM (SELECT DISTINCT ON (row_id) * FROM activities))
SELECT project, count(*) AS activity_count, count(*) FILTER (WHERE days > 0) AS late_count,
    avg(days) AS mean_slip_days, max(days) AS worst_slip_days,
    floor((max(expected) - max(planned)) / 86400)::BIGINT AS project_slip_days
FROM slips WHERE days IS NOT NULL GROUP BY project"""

SCHEDULE_TASK_FAULTS = f"""
WITH RECURSIVE {_TREE},
matched AS (
    SELECT t.row_id, t.project, t.task_code, t.wbs_id,
        count(DISTINCT w.row_id) AS node_rows, count(DISTINCT c.row_id) AS calendar_rows,
        bool_or(p.wbs_id IS NOT NULL AND p.path IS NULL) AS looped,
        bool_or(c.row_id IS NOT NULL AND coalesce(c.day_hr_cnt, 0) = 0) AS idle
    FROM xer_task t
    LEFT JOIN xer_wbs w ON w.project = t.project AND w.wbs_id = t.wbs_id
    LEFT JOIN paths p ON p.project = t.project AND p.wbs_id = t.wbs_id
    LEFT JOIN xer_calendar c ON c.project = t.project AND c.clndr_id IS NOT DISTINCT FROM t.clndr_id
    GROUP BY ALL)
SELECT * FROM (
    SELECT row_id, project, task_code, unnest([
        CASE WHEN wbs_id IS NULL THEN 'null_wbs' WHEN node_rows = 0 THEN 'unknown_wbs'
             WHEN node_rows > 1 THEN 'repeated_wbs' END,
        CASE WHEN looped THEN 'wbs_loop' END,
        CASE WHEN calendar_rows = 0 THEN 'unknown_calendar'
             WHEN calendar_rows > 1 THEN 'repeated_calendar' END,
        CASE WHEN idle THEN 'no_day_hours' END]) AS fault
    FROM matched)
WHERE fault IS NOT NULL"""

SCHEDULE_PROGRESS_CURVES = """
WITH spans AS (
    SELECT project, target_drtn_hr_cnt AS hours,
        unnest(['baseline', 'early', 'late', 'finished']) AS curve,
        unnest([target_start_date, early_start_date, late_start_date, act_end_date])::DATE AS opens,
        unnest([target_end_date, early_end_date, late_end_date, act_end_date])::DATE AS closes
    FROM xer_task WHERE isfinite(hours) AND hours > 0),
days AS (
    SELECT project, curve, hours / (closes - opens + 1) AS hours,
        date_trunc('month', unnest(generate_series(opens, closes, INTERVAL 1 DAY))) AS month_start
    FROM spans WHERE opens <= closes),
months AS (
    SELECT project,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start
    FROM days GROUP BY project),
monthly AS (
    SELECT project, month_start::DATE AS month_start,
        fsum(if(curve = 'baseline', hours, 0)) AS baseline_hours,
        fsum(if(curve = 'early', hours, 0)) AS early_hours,
        fsum(if(curve = 'late', hours, 0)) AS late_hours,
        fsum(if(curve = 'finished', hours, 0)) AS finished_hours
    FROM months LEFT JOIN days USING (project, month_start) GROUP BY ALL)
SELECT *,
    sum(baseline_hours) OVER so_far AS baseline_to_date,
    sum(early_hours) OVER so_far AS early_to_date,
    sum(late_hours) OVER so_far AS late_to_date,
    sum(finished_hours) OVER so_far AS finished_to_date
FROM monthly WINDOW so_far AS (PARTITION BY project ORDER BY month_start)"""
