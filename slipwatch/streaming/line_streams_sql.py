"""DuckDB reference SQL for the final output tables of ``line_streams``."""

from slipwatch.operators.diff_sql import AT_RISK, DAYS_LATE, FIELDS
from slipwatch.operators.timeline_sql import LINE_WINDOW, LINE_ROWS_CTE

LINE_STATE_SQL = f"""
WITH {LINE_ROWS_CTE}
SELECT {FIELDS}, snapshot_date,
       min(snapshot_date) OVER (PARTITION BY order_no, line_no) AS first_seen, at_risk
FROM line_rows
QUALIFY row_number() OVER (
    PARTITION BY order_no, line_no ORDER BY snapshot_date DESC, row_pos DESC
) = 1
"""

RESCHEDULE_EVENTS_SQL = f"""
WITH {LINE_ROWS_CTE},
counted AS (
    SELECT * FROM line_rows
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY order_no, line_no, snapshot_date)
)
SELECT snapshot_date, lag(snapshot_date) OVER line AS previous_date, order_no, line_no, sales_id,
       promised_date, lag(scheduled_date) OVER line AS scheduled_date_old,
       scheduled_date AS scheduled_date_new, offline_date AS offline_date_new
FROM counted WINDOW line AS {LINE_WINDOW}
QUALIFY snapshot_date - previous_date <= 31 AND at_risk
    AND scheduled_date_old IS DISTINCT FROM scheduled_date_new
"""

WEEKLY_RISK_SQL = f"""
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, sales_id, count(*) AS row_count,
       count(*) FILTER ({AT_RISK}) AS at_risk_rows,
       max({DAYS_LATE}) FILTER ({AT_RISK}) AS max_days_late
FROM export_history GROUP BY ALL
"""
