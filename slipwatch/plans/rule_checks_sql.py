"""DuckDB SQL equivalents of the ``rule_checks`` queries."""

from slipwatch.operators.diff_sql import AT_RISK, DAYS_LATE, FIELDS, TODAY_CTES

LATE_RISK_LINES_SQL = f"""
SELECT row_pos, {FIELDS}, offline_date + INTERVAL 10 DAY AS completion_date,
       {DAYS_LATE} AS days_late
FROM current_export WHERE {AT_RISK}
"""

CHANGE_CASE_COUNTS_SQL = f"""
WITH {TODAY_CTES},
cases AS (
    SELECT range + 1 AS case_no, range < 4 AS schedule_changed, range % 4 < 2 AS offline_changed,
           range % 2 = 0 AS at_risk
    FROM range(8)
),
singles AS (
    SELECT *, {AT_RISK} AS at_risk FROM stacked QUALIFY count(*) OVER (PARTITION BY side, pk) = 1
),
lines AS (
    SELECT n.pk, n.at_risk,
           o.scheduled_date IS DISTINCT FROM n.scheduled_date AS schedule_changed,
           o.offline_date IS DISTINCT FROM n.offline_date AS offline_changed
    FROM singles o JOIN singles n USING (order_no, line_no)
    WHERE o.side = 0 AND n.side = 1
      AND o.promised_date IS NOT DISTINCT FROM n.promised_date
      AND o.order_date IS NOT DISTINCT FROM n.order_date
      AND o.sales_id IS NOT DISTINCT FROM n.sales_id
)
SELECT cases.*, count(lines.pk) AS line_count, count(report.pk) AS reported_count
FROM cases
LEFT JOIN lines USING (schedule_changed, offline_changed, at_risk)
LEFT JOIN report ON report.pk = lines.pk
GROUP BY ALL
"""

UNREPORTED_LATE_LINES_SQL = f"""
WITH {TODAY_CTES},
counted AS (
    SELECT *, {AT_RISK} AS at_risk, count(*) OVER (PARTITION BY side, pk) AS key_rows FROM stacked
),
yesterday AS (SELECT DISTINCT ON (pk) * FROM counted WHERE side = 0)
SELECT n.row_pos, n.order_no, n.line_no, n.sales_id, n.promised_date, n.offline_date,
       CASE WHEN n.order_no IS NULL THEN 'null_key'
            WHEN n.key_rows > 1 OR o.key_rows > 1 THEN 'repeated_key'
            WHEN o.row_pos IS NULL THEN 'new_line'
            WHEN o.promised_date IS DISTINCT FROM n.promised_date
                 OR o.order_date IS DISTINCT FROM n.order_date
                 OR o.sales_id IS DISTINCT FROM n.sales_id THEN 'context_changed'
            WHEN NOT o.at_risk THEN 'became_late'
            ELSE 'still_late' END AS reason
FROM counted n
ANTI JOIN report ON report.pk IS NOT DISTINCT FROM n.pk
LEFT JOIN yesterday o ON o.pk = n.pk
WHERE n.side = 1 AND n.at_risk
"""

LEAD_DAYS_SWEEP_SQL = f"""
WITH {TODAY_CTES}
SELECT lead_days, count(row_pos) AS line_count, count(DISTINCT order_no) AS order_count,
       count(DISTINCT sales_id) AS salesperson_count
FROM range(31) AS leads(lead_days)
LEFT JOIN moved ON offline_date + lead_days * INTERVAL 1 DAY > promised_date
GROUP BY lead_days
"""

ORDER_RISK_SUMMARY_SQL = f"""
WITH {TODAY_CTES},
orders AS (
    SELECT order_no, count(*) AS reported_lines FROM report WHERE order_no IS NOT NULL GROUP BY 1
),
lines AS (
    SELECT *, if({AT_RISK}, {DAYS_LATE}, NULL) AS days_late FROM current_export
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY order_no, line_no)
)
SELECT order_no, reported_lines, count(row_pos) AS line_count, count(days_late) AS at_risk_lines,
       first(line_no ORDER BY days_late DESC, line_no NULLS LAST)
           FILTER (days_late IS NOT NULL) AS worst_line_no,
       max(days_late) AS worst_days_late
FROM orders LEFT JOIN lines USING (order_no)
GROUP BY order_no, reported_lines
"""
