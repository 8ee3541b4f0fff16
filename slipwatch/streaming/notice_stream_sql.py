"""DuckDB reference SQL for the final reports of ``notice_stream``."""

from slipwatch.operators.diff_sql import PER_RUN_CTES, REPORT_COLUMNS

INCREMENTAL_LATE_CHANGES_SQL = f"""
WITH days AS (
    SELECT DISTINCT max(snapshot_date) OVER (ORDER BY arrived_at, snapshot_date) AS day
    FROM export_markers
),
runs AS (
    SELECT day AS snapshot_date, lag(day) OVER (ORDER BY day) AS baseline_date
    FROM days QUALIFY baseline_date IS NOT NULL
),{PER_RUN_CTES}
SELECT snapshot_date, baseline_date, {REPORT_COLUMNS} FROM report
"""
