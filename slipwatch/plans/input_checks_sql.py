"""DuckDB SQL equivalents of the queries in ``input_checks``."""

RESENT_WORKBOOKS_SQL = """
SELECT file_id, file_name, snapshot_date, first(file_id) OVER copies AS original_file_id,
       snapshot_date = first(snapshot_date) OVER copies AS same_date,
       (epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER copies)) // 1000000 AS delay_seconds
FROM workbook_files WHERE octet_length(content) > 0
WINDOW copies AS (PARTITION BY content ORDER BY arrived_at, file_id)
QUALIFY file_id <> original_file_id
"""

HEADER_AUDIT_SQL = """
WITH sheet AS (SELECT DISTINCT sheet_id, row_pos, coalesce(cells, []) AS cells FROM sheet_rows),
sheets AS (
    SELECT r.sheet_id, h.cells IS NOT NULL AS has_header, coalesce(h.cells, []) AS headers,
           ['OEB01', 'OEB03', 'OEB15', 'OEB16', 'OEA02', 'OEA14', 'TC_SFA104'] AS expected,
           count(*) FILTER (r.row_pos <> 0) AS data_rows,
           count(*) FILTER (len(r.cells) <> coalesce(len(h.cells), 0)) AS ragged_rows
    FROM sheet r LEFT JOIN sheet h ON h.sheet_id = r.sheet_id AND h.row_pos = 0
    GROUP BY r.sheet_id, h.cells
)
SELECT sheet_id, has_header,
       [e FOR e IN expected IF len([h FOR h IN headers IF h = e]) = 0] AS missing_headers,
       [e FOR e IN expected IF len([h FOR h IN headers IF h = e]) > 1] AS repeated_headers,
       [h FOR h IN headers IF NOT list_contains(expected, h)] AS extra_headers,
       data_rows, ragged_rows
FROM sheets
"""
