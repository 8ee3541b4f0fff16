"""Parse spreadsheet cells into typed values. Invalid cells become null instead of raising."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    regexp_extract,
    replace,
    struct,
    when,
)

from slipwatch.functions.columns import conditional_array
from slipwatch.functions.times import SECONDS_PER_DAY
from slipwatch.schema import FIELD_TYPES, SHEET_HEADERS

_LINE_NUMBER_TEXT = r"\A(\d{1,18})(?:\.0+)?\z"
_TIMESTAMP_TEXT = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d(?: \d\d:\d\d:\d\d)?\z"

# Excel serial dates: the epoch, the offset of the 1904 date system, the serial of the nonexistent
# 1900-02-29 (Excel's leap year bug), and the serial range for years 1 to 9999.
_EXCEL_EPOCH = "1899-12-30"
_DATE1904_OFFSET_DAYS = 1_462
_LEAP_YEAR_BUG_SERIAL = 60
_FIRST_SERIAL, _END_SERIAL = -693_593, 2_958_466


def parse_line_number(text: Column) -> Column:
    """Parse a line number such as ``7`` or ``7.0`` as an integer."""
    return regexp_extract(text, _LINE_NUMBER_TEXT, 1).try_cast("bigint")


def parse_timestamp(text: Column) -> Column:
    """Parse ``2024-03-05`` or ``2024/03/05``, optionally followed by `` HH:mm:ss``."""
    normalized = replace(text, lit("/"), lit("-"))
    return when(text.rlike(_TIMESTAMP_TEXT), normalized.try_cast("timestamp_ntz"))


def parse_integer(raw_value: Column) -> Column:
    """Parse a numeric cell's raw text as an integer. Fractional values become null."""
    number = raw_value.try_cast("decimal(38, 18)")
    return when(number % 1 == 0, number.try_cast("bigint"))


def parse_excel_serial(raw_value: Column, date1904: Column) -> Column:
    """Parse a numeric cell's raw text as an Excel serial date, rounded to the nearest second."""
    serial = raw_value.try_cast("double")
    days = (
        when(date1904, serial + _DATE1904_OFFSET_DAYS)
        .when((serial >= 1) & (serial < _LEAP_YEAR_BUG_SERIAL), serial + 1)
        .otherwise(serial)
    )
    seconds = days * SECONDS_PER_DAY + 0.5
    in_range = (days >= _FIRST_SERIAL) & (seconds < _END_SERIAL * SECONDS_PER_DAY)
    elapsed = when(in_range, floor(seconds)) * expr("INTERVAL 1 SECOND")
    return lit(_EXCEL_EPOCH).cast("timestamp_ntz") + elapsed


def build_error_struct(
    error: Column | str, header: str | None = None, cell_text: Column | None = None
) -> Column:
    """Build the struct for one error table record."""
    return struct(
        lit(header).cast("string").alias("column_name"),
        lit(error).alias("error"),
        lit(cell_text).cast("string").alias("cell_text"),
    )


def missing_column_errors(header_matches: Mapping[str, Column]) -> Column:
    """Return an array with an error for each field whose entry in ``header_matches`` is null."""
    return conditional_array(
        (
            header_match.isNull(),
            build_error_struct("missing_column", SHEET_HEADERS[field]),
        )
        for field, header_match in header_matches.items()
    )


def invalid_cell_errors(cell_texts: Mapping[str, Column]) -> Column:
    """Return an array with an error for each non-string field whose non-null text parsed to null."""
    return conditional_array(
        (
            col(field).isNull() & text.isNotNull(),
            build_error_struct("bad_cell", SHEET_HEADERS[field], text),
        )
        for field, text in cell_texts.items()
        if FIELD_TYPES[field] != "string"
    )
