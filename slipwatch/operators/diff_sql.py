"""Shared DuckDB SQL fragments for diffing exports.

The ``*_sql`` modules are reference implementations of the queries, written for clarity rather than
scale. The tests validate the Spark results against them.
"""

FIELDS = "order_no, line_no, promised_date, scheduled_date, order_date, sales_id, offline_date"
PK = "order_no || '_' || coalesce(line_no::VARCHAR, 'nan')"
AT_RISK = "coalesce(offline_date + INTERVAL 10 DAY > promised_date, false)"
DAYS_LATE = (
    "(epoch_us(offline_date + INTERVAL 10 DAY) - epoch_us(promised_date)) / 86400e6"
)
REPORT_COLUMNS = """row_no, sales_id, order_date, order_no, line_no, promised_date,
       scheduled_date_old, scheduled_date_new, offline_date_new"""

# Derives `diff`, `ranked`, `versions`, `pairs`, `moved` and the numbered `report` from `stacked`.
DIFF_CTES = f"""
diff AS (
    SELECT * FROM stacked QUALIFY count(*) OVER (PARTITION BY snapshot_date, {FIELDS}) = 1
),
ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY snapshot_date, pk) AS key_rows,
           row_number() OVER (PARTITION BY snapshot_date, pk ORDER BY side, row_pos) AS place
    FROM diff
),
versions AS (
    SELECT n.*, n.scheduled_date AS scheduled_date_new, n.offline_date AS offline_date_new,
           o.scheduled_date AS scheduled_date_old, o.offline_date AS offline_date_old,
           o.sales_id AS sales_id_old, o.promised_date AS promised_date_old,
           o.promised_date IS DISTINCT FROM n.promised_date
               OR o.order_date IS DISTINCT FROM n.order_date
               OR o.sales_id IS DISTINCT FROM n.sales_id AS context_changed
    FROM ranked o
    JOIN ranked n ON o.snapshot_date IS NOT DISTINCT FROM n.snapshot_date
                 AND o.pk IS NOT DISTINCT FROM n.pk
                 AND o.line_no IS NOT DISTINCT FROM n.line_no
    WHERE o.place = 1 AND n.place = n.key_rows AND n.key_rows > 1
),
pairs AS (SELECT * FROM versions WHERE NOT context_changed),
moved AS (SELECT * FROM pairs WHERE coalesce(scheduled_date_old <> scheduled_date_new, true)),
report AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_date ORDER BY sales_id NULLS LAST, order_no NULLS LAST, side, row_pos
    ) AS row_no
    FROM moved WHERE {AT_RISK}
)"""

# CTEs comparing today's export with yesterday's.
TODAY_CTES = f"""
stacked AS (
    SELECT *, {PK} AS pk, NULL::DATE AS snapshot_date FROM (
        SELECT 0::BIGINT AS side, row_pos, {FIELDS} FROM previous_export
        UNION ALL
        SELECT 1::BIGINT AS side, row_pos, {FIELDS} FROM current_export
    )
),{DIFF_CTES}"""

FINISHED_DAYS_CTE = "\ndays AS (SELECT DISTINCT snapshot_date FROM export_markers)"

# CTEs comparing every (snapshot_date, baseline_date) pair in `runs`.
PER_RUN_CTES = f"""
stacked AS (
    SELECT r.*, (h.snapshot_date = r.snapshot_date)::BIGINT AS side, row_pos, {FIELDS}, {PK} AS pk
    FROM runs r JOIN export_history h ON h.snapshot_date IN (r.snapshot_date, r.baseline_date)
),{DIFF_CTES}"""

# CTEs comparing every completed export with the previous one.
PER_DAY_CTES = f"""{FINISHED_DAYS_CTE},
runs AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS baseline_date
    FROM days QUALIFY baseline_date IS NOT NULL
),{PER_RUN_CTES}"""
