"""DuckDB reference SQL for the final overdue loads output of ``workbook_streams``."""

OVERDUE_LOADS_SQL = """
SELECT f.file_id, arrived_at, min(logged_at) AS loaded_at,
       (epoch_us(loaded_at) - epoch_us(arrived_at)) // 1000000 AS wait_seconds,
       loaded_at IS NULL AS overdue
FROM workbook_files f
LEFT JOIN load_log l ON l.file_id = f.file_id AND status = 'done'
                    AND logged_at BETWEEN arrived_at AND arrived_at + INTERVAL 24 HOUR
GROUP BY f.file_id, arrived_at
"""
