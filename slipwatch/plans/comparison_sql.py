"""DuckDB SQL equivalents of the queries in ``comparison``."""

from slipwatch.operators.diff_sql import (
    AT_RISK,
    FIELDS,
    FINISHED_DAYS_CTE,
    PK,
    TODAY_CTES,
)

SNAPSHOT_PAIR_SCAN_SQL = f"""
WITH {FINISHED_DAYS_CTE},
sides AS (
    SELECT snapshot_date, 2 - row_number() OVER (ORDER BY snapshot_date DESC) AS side FROM days
)
SELECT row_number() OVER (ORDER BY side, row_pos) AS stack_no, side, snapshot_date, row_pos,
       {FIELDS}, {PK} AS pk
FROM export_history JOIN sides USING (snapshot_date) WHERE side >= 0
"""

UNION_SNAPSHOTS_SQL = (
    f"WITH {TODAY_CTES} SELECT side, row_pos, {FIELDS}, pk FROM stacked"
)

SYMMETRIC_DIFFERENCE_SQL = (
    f"WITH {TODAY_CTES} SELECT side, row_pos, {FIELDS}, pk FROM diff"
)

ADDED_REMOVED_LINES_SQL = f"""
WITH {TODAY_CTES}
SELECT pk, if(side = 0, 'removed', 'added') AS change_type, row_pos, {FIELDS}
FROM ranked WHERE key_rows = 1
"""

CHANGE_IMAGES_SQL = f"""
WITH {TODAY_CTES}
SELECT pk, if(place = 1, 'before', 'after') AS image, side, row_pos, {FIELDS}
FROM ranked WHERE key_rows > 1 AND place IN (1, key_rows)
"""

CHANGED_LINES_SQL = f"""
WITH {TODAY_CTES}
SELECT pk, order_no, line_no, promised_date, order_date, sales_id,
       scheduled_date_old, scheduled_date_new, offline_date_old, offline_date_new
FROM pairs
"""

PAIR_SCHEDULE_ONLY_SQL = f"""
WITH {TODAY_CTES}
SELECT pk, order_no, line_no, promised_date, order_date, sales_id, offline_date,
       scheduled_date_old, scheduled_date_new
FROM pairs WHERE offline_date_old IS NOT DISTINCT FROM offline_date_new
"""

RESCHEDULED_LINES_SQL = f"""
WITH {TODAY_CTES}
SELECT pk, order_no, line_no, sales_id, scheduled_date_old, scheduled_date_new,
       CASE WHEN scheduled_date_old IS NULL AND scheduled_date_new IS NULL THEN 'unscheduled'
            WHEN scheduled_date_old IS NULL THEN 'set'
            WHEN scheduled_date_new IS NULL THEN 'cleared'
            WHEN scheduled_date_new > scheduled_date_old THEN 'later'
            ELSE 'earlier' END AS movement,
       scheduled_date_new::DATE - scheduled_date_old::DATE AS shift_days,
       {AT_RISK} AS at_risk
FROM moved
"""

COLUMN_PROFILE_SQL = f"""
WITH counts AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({CHANGED_LINES_SQL}))
SELECT column_name,
       CASE WHEN column_name IN ('pk', 'order_no', 'sales_id') THEN 'string'
            WHEN column_name = 'line_no' THEN 'bigint'
            ELSE 'timestamp_ntz' END AS data_type,
       row_count, non_null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE non_null_count)
"""
