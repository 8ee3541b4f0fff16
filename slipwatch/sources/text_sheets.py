"""Parses order lines from sheets saved as text: one ``cells`` array per row, headers in row 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    inline,
    lit,
    nullif,
    trim,
    try_element_at,
    when,
)

from slipwatch.functions import cells
from slipwatch.functions.keys import line_key
from slipwatch.operators.joins import skew_safe_join
from slipwatch.schema import FIELD_TYPES, FIELDS, SHEET_HEADERS


def detect_sheet_layouts(sheet_rows_df: DataFrame) -> DataFrame:
    """Return one row per sheet with each header's first position in ``<field>_at``, or null."""

    def find_header(header: str) -> Column:
        position = nullif(array_position("cells", header), lit(0))
        return F.min(when(col("row_pos") == 0, position)).cast("int")

    positions = [
        find_header(header).alias(f"{field}_at")
        for field, header in SHEET_HEADERS.items()
    ]
    return sheet_rows_df.groupBy("sheet_id").agg(*positions)


def find_missing_headers(layouts_df: DataFrame) -> DataFrame:
    """Return one row for each expected header that is missing from a sheet."""
    errors = cells.missing_column_errors(
        {field: col(f"{field}_at") for field in FIELDS}
    )
    return layouts_df.select("sheet_id", inline(errors))


def parse_sheet_rows(sheet_rows_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Deduplicate data rows and parse each into seven typed fields, a key and its ``problems``."""
    deduped_df = sheet_rows_df.filter(col("row_pos") != 0).dropDuplicates(
        ["sheet_id", "row_pos"]
    )
    joined_df = skew_safe_join(
        deduped_df, layouts_df, ["sheet_id"], spread_by=["row_pos"]
    )
    text_df = joined_df.withColumns(
        {f"{field}_text": _get_cell_text(field) for field in FIELDS}
    )
    typed_df = text_df.withColumns({field: _parse_field(field) for field in FIELDS})
    errors = cells.invalid_cell_errors(
        {field: col(f"{field}_text") for field in FIELDS}
    )
    return typed_df.select(
        "sheet_id", "row_pos", *FIELDS, line_key().alias("pk"), errors.alias("problems")
    )


def _get_cell_text(field: str) -> Column:
    """Return a field's text, or null if missing or empty. Only numbers and dates are trimmed."""
    cell = try_element_at("cells", col(f"{field}_at"))
    return nullif(cell if FIELD_TYPES[field] == "string" else trim(cell), lit(""))


def _parse_field(field: str) -> Column:
    text = col(f"{field}_text")
    if FIELD_TYPES[field] == "string":
        return text
    if FIELD_TYPES[field] == "bigint":
        return cells.parse_line_number(text)
    return cells.parse_timestamp(text)
