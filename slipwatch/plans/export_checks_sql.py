"""DuckDB SQL equivalents of the queries in ``export_checks``."""

from slipwatch.operators.diff_sql import FIELDS, FINISHED_DAYS_CTE, PK
from slipwatch.operators.timeline_sql import LINE_ROWS_CTE, DAILY_STATES_CTE

DROP_REPEATED_ROWS_SQL = f"""
SELECT row_pos, snapshot_date, {FIELDS} FROM export_history
QUALIFY count(*) OVER (PARTITION BY snapshot_date, {FIELDS}) = 1
"""

KEY_VIOLATIONS_SQL = f"""
SELECT snapshot_date, pk, count(*) AS row_count, count(DISTINCT ({FIELDS})) AS distinct_rows,
       min(row_pos) AS first_row_pos,
       CASE WHEN pk IS NULL THEN 'null_key' WHEN distinct_rows = 1 THEN 'copies'
            ELSE 'conflict' END AS problem
FROM (SELECT *, {PK} AS pk FROM export_history)
GROUP BY snapshot_date, pk HAVING row_count > 1 OR pk IS NULL
"""

KEY_SPELLING_VARIANTS_SQL = """
WITH spellings AS (
    SELECT order_no, count(*) AS row_count,
           min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           array_to_string([
               if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) - 65248), c)
               FOR c IN string_split(order_no, '')
           ], '') AS narrow
    FROM export_history WHERE order_no IS NOT NULL GROUP BY order_no
)
SELECT order_no,
       translate(regexp_replace(narrow, '^ +| +$', '', 'g'),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_order_no,
       row_count, first_date, last_date,
       row_number() OVER (PARTITION BY normal_order_no ORDER BY row_count DESC, order_no) = 1
           AS is_main
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_order_no) > 1
"""

WINDOW_TURNOVER_SQL = f"""
WITH {DAILY_STATES_CTE},
runs AS (
    SELECT snapshot_date AS day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM export_history) QUALIFY previous_date IS NOT NULL
),
lines AS (
    SELECT day,
           CASE WHEN count(*) = 2 THEN 'kept'
                WHEN max(snapshot_date) < day
                THEN if(max(order_date) < day - INTERVAL 1 MONTH, 'aged_out', 'vanished')
                ELSE if(max(order_date)::DATE > previous_date, 'newly_ordered', 'backdated')
           END AS kind
    FROM runs JOIN states ON snapshot_date IN (day, previous_date)
    GROUP BY day, previous_date, order_no, line_no
)
SELECT day AS snapshot_date, previous_date,
       count(*) FILTER (kind = 'kept') AS kept,
       count(*) FILTER (kind = 'aged_out') AS aged_out,
       count(*) FILTER (kind = 'vanished') AS vanished,
       count(*) FILTER (kind = 'newly_ordered') AS newly_ordered,
       count(*) FILTER (kind = 'backdated') AS backdated
FROM runs LEFT JOIN lines USING (day) GROUP BY day, previous_date
"""

EXPORT_QUALITY_AUDIT_SQL = f"""
WITH {FINISHED_DAYS_CTE},
audits AS (
    SELECT snapshot_date, count(days.snapshot_date) > 0 AS is_marked, count(row_pos) AS row_count,
           count(row_pos) FILTER (
               coalesce(order_no, sales_id) IS NULL AND line_no IS NULL
               AND coalesce(promised_date, scheduled_date, order_date, offline_date) IS NULL
           ) AS blank_rows,
           count(row_pos) FILTER (order_no IS NULL OR line_no IS NULL) AS null_key_rows,
           count(row_pos) FILTER (scheduled_date IS NULL) AS unscheduled_rows,
           count(row_pos) FILTER (promised_date IS NULL OR offline_date IS NULL) AS unjudged_rows,
           count(row_pos) FILTER (promised_date < order_date) AS promised_before_order,
           list_sort(list(({FIELDS})) FILTER (row_pos IS NOT NULL)) AS content
    FROM export_history FULL JOIN days USING (snapshot_date) GROUP BY 1
)
SELECT * EXCLUDE content,
       row_count > 0 AND content IS NOT DISTINCT FROM lag(content) OVER (ORDER BY snapshot_date)
           AS is_stale
FROM audits
"""

BASELINE_GATE_SQL = f"""
WITH RECURSIVE {FINISHED_DAYS_CTE},{LINE_ROWS_CTE},
lines AS (
    SELECT snapshot_date, order_no, line_no, max(order_date) AS order_date
    FROM line_rows GROUP BY ALL
),
overlap AS MATERIALIZED (
    SELECT d.snapshot_date, b.snapshot_date AS baseline_date,
           count(*) AS expected, count(n.order_no) AS found
    FROM days d
    JOIN lines b ON b.snapshot_date < d.snapshot_date
                AND b.order_date >= d.snapshot_date - INTERVAL 1 MONTH
    LEFT JOIN lines n ON n.snapshot_date = d.snapshot_date
                     AND n.order_no = b.order_no AND n.line_no = b.line_no
    GROUP BY ALL
),
steps AS (SELECT *, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before FROM days),
gate(snapshot_date, baseline_date, expected_lines, found_lines, accepted) AS (
    SELECT snapshot_date, NULL::DATE, 0::BIGINT, 0::BIGINT, true FROM steps WHERE day_before IS NULL
    UNION ALL
    SELECT s.snapshot_date, if(g.accepted, g.snapshot_date, g.baseline_date),
           coalesce(expected, 0), coalesce(found, 0), coalesce(2 * found >= expected, true)
    FROM gate g
    JOIN steps s ON s.day_before = g.snapshot_date
    LEFT JOIN overlap o ON o.snapshot_date = s.snapshot_date
                       AND o.baseline_date = if(g.accepted, g.snapshot_date, g.baseline_date)
)
SELECT * FROM gate
"""
