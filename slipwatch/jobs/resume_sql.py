"""DuckDB SQL equivalent of the pending-file queue in ``resume``."""

PENDING_INPUTS_SQL = """
SELECT file_id, file_name, snapshot_date,
       (SELECT count(DISTINCT logged_at) FROM load_log l
        WHERE l.file_id = f.file_id AND status = 'started') AS attempts,
       row_number() OVER (ORDER BY snapshot_date, arrived_at, file_id) AS queue_no
FROM workbook_files f
WHERE file_id NOT IN (SELECT file_id FROM load_log WHERE status = 'done')
"""
