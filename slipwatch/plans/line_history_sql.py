"""DuckDB SQL equivalents of the ``line_history`` queries."""

from slipwatch.operators.diff_sql import FIELDS, PK
from slipwatch.operators.timeline_sql import (
    LINE_WINDOW,
    SCHEDULE_CHANGES_CTE,
    DAILY_STATES_CTE,
)

_KEYED_ROWS = f"SELECT {PK} AS pk, row_pos, snapshot_date, {FIELDS} FROM export_history"

DEDUP_KEEP_FIRST_SQL = f"""{_KEYED_ROWS}
QUALIFY row_number() OVER (PARTITION BY pk ORDER BY snapshot_date, row_pos) = 1
"""

DEDUP_KEEP_LAST_SQL = f"""{_KEYED_ROWS}
QUALIFY row_number() OVER (PARTITION BY pk ORDER BY snapshot_date DESC, row_pos DESC) = 1
"""

DEDUP_KEEP_NONE_SQL = f"{_KEYED_ROWS} QUALIFY count(*) OVER (PARTITION BY pk) = 1"

FIELD_CHANGE_LOG_SQL = f"""
WITH {DAILY_STATES_CTE},
cells AS (
    SELECT order_no, line_no, snapshot_date,
           unnest(['promised_date', 'scheduled_date', 'order_date', 'sales_id', 'offline_date'])
               AS column_name,
           unnest([promised_date::VARCHAR, scheduled_date::VARCHAR, order_date::VARCHAR, sales_id,
                   offline_date::VARCHAR]) AS exact
    FROM states
),
shown AS (SELECT *, if(column_name = 'sales_id', exact, exact[:19]) AS new_value FROM cells)
SELECT order_no, line_no, snapshot_date, lag(snapshot_date) OVER field AS previous_date,
       column_name, lag(new_value) OVER field AS old_value, new_value
FROM shown
WINDOW field AS (PARTITION BY order_no, line_no, column_name ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND exact IS DISTINCT FROM lag(exact) OVER field
"""

LINE_GAPS_SQL = f"""
WITH {DAILY_STATES_CTE},
days AS (SELECT DISTINCT snapshot_date AS day FROM export_history),
steps AS (
    SELECT *, lag(snapshot_date) OVER {LINE_WINDOW} AS last_seen,
           lag(scheduled_date) OVER {LINE_WINDOW} AS scheduled_date_old
    FROM states
)
SELECT order_no, line_no, last_seen, snapshot_date AS returned_on, count(*) AS missed_exports,
       scheduled_date_old, scheduled_date AS scheduled_date_new,
       at_risk AND scheduled_date IS DISTINCT FROM scheduled_date_old AS hidden_late_change
FROM steps JOIN days ON last_seen < day AND day < snapshot_date GROUP BY ALL
"""

LINE_SLIP_SUMMARY_SQL = f"""
WITH {DAILY_STATES_CTE},
entries AS (
    SELECT * FROM states WHERE scheduled_date IS NOT NULL
    QUALIFY scheduled_date IS DISTINCT FROM lag(scheduled_date) OVER {LINE_WINDOW}
),
schedules AS (
    SELECT order_no, line_no, list(scheduled_date ORDER BY snapshot_date) AS s,
           range(1, count(*)) AS steps
    FROM entries GROUP BY ALL
),
lines AS (
    SELECT order_no, line_no, last(sales_id ORDER BY snapshot_date) AS sales_id,
           count(*) AS export_count, min(snapshot_date) AS first_date,
           max(snapshot_date) AS last_date
    FROM states GROUP BY ALL
)
SELECT lines.*,
       coalesce(len([i FOR i IN steps IF s[i + 1] > s[i]]), 0) AS later_moves,
       coalesce(len([i FOR i IN steps IF s[i + 1] < s[i]]), 0) AS earlier_moves,
       coalesce(len([i FOR i IN steps IF s[i + 2] = s[i]]), 0) AS reversals,
       s[-1]::DATE - s[1]::DATE AS net_slip_days
FROM lines LEFT JOIN schedules USING (order_no, line_no)
"""

MOST_RESCHEDULED_ORDERS_SQL = f"""
WITH {SCHEDULE_CHANGES_CTE},
orders AS (
    SELECT sales_id, order_no, count(DISTINCT snapshot_date) AS move_days, count(*) AS move_count,
           count(DISTINCT line_no) AS lines_moved
    FROM moves GROUP BY ALL
)
SELECT sales_id,
       row_number() OVER (PARTITION BY sales_id ORDER BY move_days DESC, move_count DESC, order_no)
           AS rank_no,
       order_no, move_days, move_count, lines_moved
FROM orders QUALIFY rank_no <= 10
"""

RISK_EPISODES_SQL = f"""
WITH {DAILY_STATES_CTE},
marked AS (
    SELECT *, count(*) FILTER (NOT at_risk) OVER line AS episode,
           CASE WHEN lead(snapshot_date) OVER line IS NULL THEN 'open'
                WHEN lead(offline_date IS NULL OR promised_date IS NULL) OVER line THEN 'unknown'
                WHEN lead(offline_date) OVER line + INTERVAL 10 DAY <= promised_date
                THEN 'caught_up' ELSE 'promise_moved' END AS outcome
    FROM states WINDOW line AS {LINE_WINDOW}
)
SELECT order_no, line_no, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*) AS export_count, first(sales_id ORDER BY snapshot_date) AS sales_id,
       last(outcome ORDER BY snapshot_date) AS outcome
FROM marked WHERE at_risk GROUP BY order_no, line_no, episode
"""

RISK_BACKLOG_TREND_SQL = f"""
WITH {DAILY_STATES_CTE},
daily AS (
    SELECT snapshot_date, sales_id, count(*) AS line_count,
           count(*) FILTER (at_risk) AS at_risk_lines
    FROM states GROUP BY ALL
)
SELECT *, at_risk_lines - lag(at_risk_lines) OVER own AS at_risk_change,
       sum(at_risk_lines) OVER week / sum(line_count) OVER week AS share_7d
FROM daily
WINDOW own AS (PARTITION BY sales_id ORDER BY snapshot_date),
       week AS (PARTITION BY sales_id ORDER BY snapshot_date RANGE INTERVAL 6 DAY PRECEDING)
"""

OPEN_ORDER_BACKLOG_SQL = f"""
WITH {DAILY_STATES_CTE},
finished AS (
    SELECT order_no, line_no, max(completed_at) AS finished_at FROM line_completions GROUP BY ALL
),
book AS (
    SELECT day, sales_id, promised_date,
           snapshot_date < day AS unwatched, promised_date < day AS overdue
    FROM states
    JOIN (SELECT DISTINCT snapshot_date AS day FROM export_history) ON snapshot_date <= day
    LEFT JOIN finished USING (order_no, line_no)
    WHERE finished_at IS NULL OR finished_at >= day
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY day, order_no, line_no)
)
SELECT day AS snapshot_date, sales_id, count(*) AS open_lines,
       count(*) FILTER (unwatched) AS unwatched_lines,
       count(*) FILTER (overdue) AS overdue_lines,
       count(*) FILTER (unwatched AND overdue) AS unwatched_overdue_lines,
       min(promised_date) FILTER (overdue) AS oldest_overdue_promise
FROM book GROUP BY day, sales_id
"""
