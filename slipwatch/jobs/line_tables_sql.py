"""DuckDB SQL equivalents of the ``line_tables`` job outputs."""

from slipwatch.operators.diff_sql import FIELDS, FINISHED_DAYS_CTE, TODAY_CTES
from slipwatch.operators.timeline_sql import DAILY_STATES_CTE

_NUMBERED_STATES = f"""{FINISHED_DAYS_CTE},{DAILY_STATES_CTE},
calendar AS (SELECT *, row_number() OVER (ORDER BY snapshot_date) AS day_no FROM days),
numbered AS (SELECT * FROM states JOIN calendar USING (snapshot_date))"""

BASELINE_UPSERT_SQL = f"""
WITH {TODAY_CTES},
latest AS (
    SELECT * FROM stacked WHERE order_no IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY side, pk)
)
SELECT {FIELDS},
       CASE WHEN count(*) OVER (PARTITION BY {FIELDS}) = 2 THEN 'unchanged'
            WHEN count(*) OVER (PARTITION BY pk) = 2 THEN 'updated'
            WHEN side = 1 THEN 'inserted' ELSE 'retained' END AS action
FROM latest QUALIFY side = max(side) OVER (PARTITION BY pk)
"""

LINE_CHANGE_FEED_SQL = f"""
WITH {_NUMBERED_STATES},
today AS (SELECT day_no, {FIELDS} FROM numbered),
yesterday AS (SELECT day_no + 1 AS day_no, {FIELDS} FROM numbered),
changes AS (
    SELECT 'insert' AS change_type, *
    FROM today ANTI JOIN yesterday USING (day_no, order_no, line_no)
    UNION ALL
    SELECT 'delete', * FROM yesterday ANTI JOIN today USING (day_no, order_no, line_no)
    UNION ALL
    SELECT 'update', *
    FROM (FROM today EXCEPT FROM yesterday) SEMI JOIN yesterday USING (day_no, order_no, line_no)
)
SELECT snapshot_date, change_type, {FIELDS} FROM changes JOIN calendar USING (day_no)
"""

LINE_VERSIONS_SQL = f"""
WITH {_NUMBERED_STATES},
islands AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY {FIELDS} ORDER BY day_no) AS island
    FROM numbered
),
spans AS (
    SELECT {FIELDS}, min(snapshot_date) AS valid_from, max(day_no) + 1 AS day_no
    FROM islands GROUP BY {FIELDS}, island
)
SELECT {FIELDS},
       row_number() OVER (PARTITION BY order_no, line_no ORDER BY valid_from) AS version_no,
       valid_from, snapshot_date AS valid_to
FROM spans LEFT JOIN calendar USING (day_no)
"""
