"""DuckDB SQL equivalents of the ``notice_history`` queries."""

from slipwatch.jobs.backfill_sql import HISTORY_LATE_CHANGES_SQL
from slipwatch.operators.diff_sql import (
    DAYS_LATE,
    PER_DAY_CTES,
    PER_RUN_CTES,
    FINISHED_DAYS_CTE,
    REPORT_COLUMNS,
)
from slipwatch.operators.timeline_sql import LINE_WINDOW, LINE_ROWS_CTE
from slipwatch.streaming.notice_stream_sql import INCREMENTAL_LATE_CHANGES_SQL

WEEK_OVER_WEEK_LATE_CHANGES_SQL = f"""
WITH {FINISHED_DAYS_CTE},
runs AS (
    SELECT d.snapshot_date, max(b.snapshot_date) AS baseline_date
    FROM days d JOIN days b ON b.snapshot_date <= d.snapshot_date - 7 GROUP BY 1
),{PER_RUN_CTES}
SELECT snapshot_date, baseline_date, {REPORT_COLUMNS} FROM report
"""

_SAME_RUN_FILTER = "s WHERE s.snapshot_date = r.snapshot_date"

DAILY_RUN_FUNNEL_SQL = f"""
WITH {PER_DAY_CTES},
counts AS (
    SELECT r.*,
           (SELECT count(*) FROM stacked {_SAME_RUN_FILTER} AND side = 0) AS old_rows,
           (SELECT count(*) FROM stacked {_SAME_RUN_FILTER} AND side = 1) AS new_rows,
           (SELECT count(*) FROM diff {_SAME_RUN_FILTER}) AS diff_rows,
           (SELECT count(*) FROM ranked {_SAME_RUN_FILTER} AND key_rows = 1) AS single_keys,
           (SELECT count(*) FROM ranked {_SAME_RUN_FILTER} AND place = 2) AS changed_keys,
           (SELECT count(*) FROM pairs {_SAME_RUN_FILTER}) AS paired,
           (SELECT count(*) FROM moved {_SAME_RUN_FILTER}) AS rescheduled,
           (SELECT count(*) FROM report {_SAME_RUN_FILTER}) AS reported
    FROM runs r
)
SELECT *, reported > 0 AS notify FROM counts
"""

LATE_EXPORT_RESTATEMENT_SQL = f"""
WITH sent AS ({INCREMENTAL_LATE_CHANGES_SQL}), due AS ({HISTORY_LATE_CHANGES_SQL})
SELECT coalesce(s.snapshot_date, d.snapshot_date) AS snapshot_date,
       coalesce(s.order_no, d.order_no) AS order_no, coalesce(s.line_no, d.line_no) AS line_no,
       CASE WHEN s.row_no IS NULL THEN 'missed' WHEN d.row_no IS NULL THEN 'surplus'
            ELSE 'amended' END AS correction,
       s.scheduled_date_old AS sent_old, s.scheduled_date_new AS sent_new,
       d.scheduled_date_old AS due_old, d.scheduled_date_new AS due_new
FROM sent s FULL JOIN due d
  ON s.snapshot_date = d.snapshot_date
 AND s.order_no IS NOT DISTINCT FROM d.order_no AND s.line_no IS NOT DISTINCT FROM d.line_no
WHERE s.row_no IS NULL OR d.row_no IS NULL
   OR s.scheduled_date_old IS DISTINCT FROM d.scheduled_date_old
   OR s.scheduled_date_new IS DISTINCT FROM d.scheduled_date_new
"""

NOTICE_COOLDOWN_SQL = f"""
WITH RECURSIVE notices AS MATERIALIZED (
    SELECT snapshot_date, order_no, line_no, sales_id, scheduled_date_new,
           row_number() OVER {LINE_WINDOW} AS place
    FROM ({HISTORY_LATE_CHANGES_SQL})
),
walk AS (
    SELECT *, snapshot_date AS last_sent FROM notices WHERE place = 1
    UNION ALL
    SELECT n.*, if(n.snapshot_date >= w.last_sent + 7, n.snapshot_date, w.last_sent)
    FROM walk w JOIN notices n ON n.place = w.place + 1
     AND n.order_no IS NOT DISTINCT FROM w.order_no AND n.line_no IS NOT DISTINCT FROM w.line_no
)
SELECT snapshot_date, order_no, line_no, sales_id, scheduled_date_new,
       row_number() OVER {LINE_WINDOW} AS notice_no,
       place - lag(place, 1, 0) OVER {LINE_WINDOW} - 1 AS held_before
FROM walk WHERE snapshot_date = last_sent
"""

SALESPERSON_NOTICE_ROLLUP_SQL = f"""
WITH {PER_DAY_CTES}
SELECT ['salesperson', 'month', NULL, 'total'][grouping(month_start, sales_id) + 1] AS rollup_level,
       month_start, sales_id, count(*) AS notice_count,
       count(DISTINCT (order_no, line_no)) AS line_count, count(DISTINCT order_no) AS order_count,
       median({DAYS_LATE}) AS median_days_late
FROM (SELECT *, date_trunc('month', snapshot_date)::DATE AS month_start FROM report)
GROUP BY ROLLUP (month_start, sales_id)
"""

NOTICE_BACKTEST_SQL = f"""
WITH {PER_DAY_CTES},{LINE_ROWS_CTE},
last_rows AS (
    SELECT DISTINCT ON (order_no, line_no) * FROM line_rows
    ORDER BY snapshot_date DESC, row_pos DESC
),
finishes AS (
    SELECT order_no, line_no, max(completed_at) AS finished_at FROM line_completions GROUP BY ALL
),
judged AS (
    SELECT sales_id, finished_at > promised_date AS late,
           EXISTS (FROM report r WHERE r.order_no = l.order_no AND r.line_no = l.line_no
                   AND r.snapshot_date <= finished_at::DATE) AS warned
    FROM last_rows l JOIN finishes USING (order_no, line_no)
)
SELECT sales_id,
       count(*) FILTER (warned AND late) AS warned_late,
       count(*) FILTER (warned AND NOT late) AS warned_on_time,
       count(*) FILTER (NOT warned AND late) AS unwarned_late,
       count(*) FILTER (NOT warned AND NOT late) AS unwarned_on_time,
       avg(late::INT) FILTER (warned) AS notice_precision,
       avg(warned::INT) FILTER (late) AS notice_recall
FROM judged WHERE late IS NOT NULL GROUP BY sales_id
"""
