"""DuckDB SQL equivalent of the text sheet parsing in ``ingest``. SQL cannot read the workbooks."""

from slipwatch.operators.diff_sql import FIELDS, PK

CONFORM_COLUMNS_SQL = rf"""
WITH sheet AS (SELECT DISTINCT * FROM sheet_rows),
wanted AS (
    SELECT r.*, h.cells AS headers,
           unnest(['OEB01', 'OEB03', 'OEB15', 'OEB16', 'OEA02', 'OEA14', 'TC_SFA104']) AS header
    FROM sheet r LEFT JOIN sheet h ON h.sheet_id = r.sheet_id AND h.row_pos = 0
    WHERE r.row_pos <> 0
),
texts AS (
    SELECT sheet_id, row_pos, header, nullif(cells[list_position(headers, header)], '') AS raw,
           nullif(trim(raw, ' '), '') AS bare
    FROM wanted
),
parsed AS (
    SELECT *,
           if(regexp_full_match(bare, '[0-9]{{1,18}}(\.0+)?'),
              TRY_CAST(split_part(bare, '.', 1) AS BIGINT), NULL) AS whole,
           if(bare NOT LIKE '0000%' AND regexp_full_match(bare,
                  '\d{{4}}(-\d\d-|/\d\d/)\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
              TRY_CAST(replace(bare, '/', '-') AS TIMESTAMP), NULL) AS moment
    FROM texts
),
lines AS (
    SELECT sheet_id, row_pos,
           max(raw) FILTER (header = 'OEB01') AS order_no,
           max(whole) FILTER (header = 'OEB03') AS line_no,
           max(moment) FILTER (header = 'OEB15') AS promised_date,
           max(moment) FILTER (header = 'OEB16') AS scheduled_date,
           max(moment) FILTER (header = 'OEA02') AS order_date,
           max(raw) FILTER (header = 'OEA14') AS sales_id,
           max(moment) FILTER (header = 'TC_SFA104') AS offline_date,
           count(bare) FILTER (
               header NOT IN ('OEB01', 'OEA14')
               AND if(header = 'OEB03', whole IS NULL, moment IS NULL)
           ) AS bad_cells
    FROM parsed GROUP BY sheet_id, row_pos
)
SELECT sheet_id, row_pos, {FIELDS}, {PK} AS pk, bad_cells FROM lines
"""
