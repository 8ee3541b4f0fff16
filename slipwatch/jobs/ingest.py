"""Ingest workbooks and text sheets into typed tables and record validation errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size

from slipwatch.operators.calendar import export_days
from slipwatch.schema import FIELDS
from slipwatch.session import checkpoint, new_output_path
from slipwatch.sources.sinks import PartitionedTable, VersionedTable
from slipwatch.sources.tables import read_table
from slipwatch.sources.text_sheets import (
    find_missing_headers,
    detect_sheet_layouts,
    parse_sheet_rows,
)
from slipwatch.sources.workbooks import (
    WORKBOOK_ERRORS_SCHEMA,
    WORKBOOK_LINES_SCHEMA,
    load_workbooks,
)

SHEET_ERRORS_SCHEMA = "sheet_id bigint, row_pos bigint, column_name string, error string, cell_text string"


def workbook_errors_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of file, sheet, column and cell errors, partitioned by export day."""
    return PartitionedTable(spark, f"{output_dir}/errors", WORKBOOK_ERRORS_SCHEMA)


def ingest_workbooks(
    files: DataFrame, output_dir: str, sheet: int | str = 0, all_days: bool = False
) -> DataFrame:
    """Parse ``files`` into the ``lines/`` and ``errors/`` tables and return the lines written.

    ``files`` comes from the workbook table or from ``read_workbook_folder``; ``sheet`` is a sheet
    index or name. The partition of each export day in ``files`` is overwritten. Set ``all_days``
    when ``files`` covers the full history to also clear partitions that no longer have a file.
    """
    spark = files.sparkSession
    days = set(export_days(files))
    loaded = load_workbooks(files, sheet)
    errors_table = workbook_errors_table(spark, output_dir)
    lines_table = PartitionedTable(spark, f"{output_dir}/lines", WORKBOOK_LINES_SCHEMA)
    for table, df in ((errors_table, loaded.errors), (lines_table, loaded.lines)):
        table.replace(df, days | table.days() if all_days else days)
    return lines_table.read(days)


def conform_sheets(sheet_rows: DataFrame, output_dir: str) -> DataFrame:
    """Parse text sheet rows, writing missing columns and invalid cells to ``sheet_errors/``."""
    layouts = checkpoint(detect_sheet_layouts(sheet_rows))
    parsed_rows = checkpoint(parse_sheet_rows(sheet_rows, layouts))
    cell_errors = parsed_rows.select("sheet_id", "row_pos", inline("problems"))
    errors = cell_errors.unionByName(
        find_missing_headers(layouts), allowMissingColumns=True
    )
    errors_table = VersionedTable(
        parsed_rows.sparkSession, f"{output_dir}/sheet_errors", SHEET_ERRORS_SCHEMA
    )
    errors_table.write(errors.hint("rebalance"))
    return parsed_rows.withColumn("bad_cells", size("problems").cast("bigint")).drop(
        "problems"
    )


def workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first sheet of every workbook into one typed, keyed table of order lines.

    Headers must match exactly, and missing columns are filled with nulls. Line numbers and dates
    must be numeric cells. An unreadable file produces an error row and no lines.
    """
    files = read_table(spark, data_dir, "workbook_files")
    lines = ingest_workbooks(
        files, output_dir or new_output_path(spark, "ingest"), all_days=True
    )
    return lines.drop("sheet_index")


def workbook_named_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet: int | str = "orders",
) -> DataFrame:
    """Load order lines from the named sheet, regardless of its position in each workbook."""
    files = read_table(spark, data_dir, "workbook_files")
    lines = ingest_workbooks(
        files, output_dir or new_output_path(spark, "ingest"), sheet, all_days=True
    )
    return lines.select("file_id", "sheet_index", "row_pos", *FIELDS)


def ingest_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all workbooks and list unreadable files, missing columns and invalid cells.

    These errors would otherwise show up only as missing lines or nulls. Each invalid cell is
    reported with its row position and raw text.
    """
    files = read_table(spark, data_dir, "workbook_files")
    days = export_days(files)
    errors_table = workbook_errors_table(
        spark, output_dir or new_output_path(spark, "ingest")
    )
    errors_table.replace(load_workbooks(files).errors, errors_table.days().union(days))
    return errors_table.read(days).drop("snapshot_date")


def conform_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform text sheets with reordered, extra or missing columns to the typed, keyed schema.

    Redelivered rows are deduplicated. Numbers and dates that fail to parse become null and are
    counted in ``bad_cells``.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return conform_sheets(sheet_rows, output_dir or new_output_path(spark, "sheets"))
