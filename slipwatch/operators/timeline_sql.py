"""Shared DuckDB SQL fragments for daily line states and schedule changes."""

from slipwatch.operators.diff_sql import AT_RISK

LINE_WINDOW = "(PARTITION BY order_no, line_no ORDER BY snapshot_date)"

LINE_ROWS_CTE = f"""
line_rows AS (
    SELECT *, {AT_RISK} AS at_risk FROM export_history
    WHERE order_no IS NOT NULL AND line_no IS NOT NULL
)"""

DAILY_STATES_CTE = f"""{LINE_ROWS_CTE},
states AS (
    SELECT * FROM line_rows
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY order_no, line_no, snapshot_date)
)"""

SCHEDULE_CHANGES_CTE = f"""{DAILY_STATES_CTE},
moves AS (
    SELECT *, lag(scheduled_date) OVER {LINE_WINDOW} AS scheduled_date_old FROM states
    QUALIFY scheduled_date <> scheduled_date_old
)"""
