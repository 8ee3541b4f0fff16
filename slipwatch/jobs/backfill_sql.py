"""DuckDB SQL equivalents of the ``backfill`` job outputs."""

from slipwatch.operators.diff_sql import PER_DAY_CTES, REPORT_COLUMNS

HISTORY_LATE_CHANGES_SQL = f"""
WITH {PER_DAY_CTES}
SELECT snapshot_date, baseline_date, {REPORT_COLUMNS} FROM report
"""

SNAPSHOT_MANIFEST_SQL = """
WITH days AS (SELECT snapshot_date, min(arrived_at) AS arrived_at FROM export_markers GROUP BY 1)
SELECT row_number() OVER by_day AS snapshot_seq, snapshot_date,
       lag(snapshot_date) OVER by_day AS previous_date, arrived_at,
       (SELECT count(*) FROM export_history h WHERE h.snapshot_date = d.snapshot_date) AS row_count,
       lead(snapshot_date) OVER by_day IS NULL AS is_baseline
FROM days d WINDOW by_day AS (ORDER BY snapshot_date)
"""
