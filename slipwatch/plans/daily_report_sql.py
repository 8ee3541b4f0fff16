"""DuckDB SQL equivalents of the queries in ``daily_report``."""

from slipwatch.operators.diff_sql import AT_RISK, REPORT_COLUMNS, TODAY_CTES

LATE_CHANGES_SQL = f"WITH {TODAY_CTES} SELECT {REPORT_COLUMNS} FROM report"

LATE_CHANGES_KEY_ONLY_SQL = f"""
WITH {TODAY_CTES},
wider_report AS (
    SELECT *, row_number() OVER (
        ORDER BY sales_id NULLS LAST, order_no NULLS LAST, side, row_pos
    ) AS row_no
    FROM versions WHERE coalesce(scheduled_date_old <> scheduled_date_new, true) AND {AT_RISK}
)
SELECT {REPORT_COLUMNS}, sales_id_old, promised_date_old, context_changed FROM wider_report
"""

REPORT_LABELS_SQL = f"""
WITH {TODAY_CTES}
SELECT row_no, sales_id AS "業務編號", order_date AS "訂單日期", order_no AS "訂單號碼",
       line_no AS "項次", promised_date AS "約定交貨日", scheduled_date_old AS "原排定交貨日",
       scheduled_date_new AS "新排定交貨日", offline_date_new AS "預計下機日"
FROM report
"""

RECIPIENT_ADDRESSES_SQL = """
SELECT list_id, generate_subscripts(pieces, 1) AS recipient_no, sender,
       unnest(pieces) AS recipient, array_to_string(pieces, ',') AS to_header
FROM (SELECT *, string_split(recipients_raw, ', ') AS pieces FROM mailing_lists)
WHERE recipients_raw <> ''
"""
