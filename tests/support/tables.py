"""Helpers for building input tables from Python rows and writing them to Parquet."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slipwatch.schema import TABLE_SCHEMAS

PROMISED_DATE = datetime(2024, 4, 20)

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def near_promise(days):
    """Return ``PROMISED_DATE`` offset by ``days``, or None if ``days`` is None."""
    return None if days is None else PROMISED_DATE + timedelta(days=days)


def line(line_no, scheduled=0, offline=-5, **fields):
    """Build an order line, at risk by default, with dates as day offsets from ``PROMISED_DATE``."""
    return {
        "order_no": "SO1",
        "line_no": line_no,
        "promised_date": PROMISED_DATE,
        "scheduled_date": near_promise(scheduled),
        "order_date": datetime(2024, 3, 1),
        "sales_id": "S01",
        "offline_date": near_promise(offline),
    } | fields


def march(day):
    return date(2024, 3, day)


def make_export(lines):
    """Build export rows by adding a 1-based ``row_pos`` to each order line."""
    return [row | {"row_pos": position} for position, row in enumerate(lines, start=1)]


def make_history(exports):
    """Flatten a ``{day: lines}`` mapping into export history rows."""
    return make_export(
        row | {"snapshot_date": day} for day, rows in exports.items() for row in rows
    )


def make_markers(days):
    """Build export markers with arrival times in the order of ``days``."""
    start = datetime(2024, 6, 1)
    return [
        {"snapshot_date": day, "arrived_at": start + timedelta(hours=hours)}
        for hours, day in enumerate(days)
    ]


def write_rows(path, table_name, rows):
    """Write one Parquet file with the schema of the named input table."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(Path(folder, f"{name}.parquet"), name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
