"""Pre-ingestion checks on incoming workbooks and text sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    zeroifnull,
)

from slipwatch.functions.times import whole_seconds_between
from slipwatch.operators.joins import skew_safe_join
from slipwatch.schema import FIELDS, SHEET_HEADERS
from slipwatch.sources.tables import read_table
from slipwatch.sources.workbooks import compute_file_digests, scan_sheets


def workbook_scan(
    spark: SparkSession, data_dir: str, sheet: int | str = 0
) -> DataFrame:
    """Return the raw cell text under each expected header, for inspecting workbook contents."""
    records = scan_sheets(read_table(spark, data_dir, "workbook_files"), sheet)
    text_cols = [
        col("texts")[index].alias(SHEET_HEADERS[name])
        for index, name in enumerate(FIELDS)
    ]
    return records.filter(col("row_pos") > 0).select(
        "file_id", col("file_name").alias("source_file"), "row_pos", *text_cols
    )


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workbooks delivered more than once, whose rows the diff would drop as duplicates.

    Each duplicate is listed with its original, the earliest file to arrive with the same digest.
    """
    files = compute_file_digests(read_table(spark, data_dir, "workbook_files"))
    files = files.filter(col("digest").isNotNull())
    earliest = F.min(struct("arrived_at", "file_id", "snapshot_date")).alias("original")
    originals = files.groupBy("digest").agg(count("*").alias("copies"), earliest)
    duplicates = skew_safe_join(
        files, originals.filter(col("copies") > 1), ["digest"], spread_by=["file_id"]
    )
    return duplicates.filter(col("file_id") != col("original.file_id")).select(
        "file_id",
        "file_name",
        "snapshot_date",
        col("original.file_id").alias("original_file_id"),
        (col("snapshot_date") == col("original.snapshot_date")).alias("same_date"),
        whole_seconds_between("original.arrived_at", "arrived_at").alias(
            "delay_seconds"
        ),
    )


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit text sheets for schema drift, since a missing column would silently load as nulls.

    A row is ragged if its cell count differs from the sheet's header count, which is zero without a
    header row. Rows are pre-aggregated by width, so even a large sheet reduces to a few rows.
    """
    rows = read_table(spark, data_dir, "sheet_rows")
    is_header = col("row_pos") == 0
    empty_array = array().cast("array<string>")
    rows = rows.withColumn("cells", coalesce("cells", empty_array))
    header_rows = rows.filter(is_header).select(
        "sheet_id", col("cells").alias("headers")
    )
    width_counts = (
        rows.filter(~is_header)
        .select("sheet_id", "row_pos", size("cells").alias("width"))
        .distinct()
        .groupBy("sheet_id", "width")
        .count()
        .groupBy("sheet_id")
        .agg(
            F.sum("count").alias("data_rows"),
            map_from_entries(collect_list(struct("width", "count"))).alias(
                "rows_by_width"
            ),
        )
    )
    sheets = header_rows.distinct().join(width_counts, "sheet_id", "full")
    headers = coalesce("headers", empty_array)
    expected = list(SHEET_HEADERS.values())

    def count_matches(name: Column) -> Column:
        return size(F.filter(headers, lambda header: header == name))

    valid_row_count = zeroifnull(try_element_at("rows_by_width", size(headers)))
    return sheets.select(
        "sheet_id",
        col("headers").isNotNull().alias("has_header"),
        F.filter(lit(expected), lambda name: count_matches(name) == 0).alias(
            "missing_headers"
        ),
        F.filter(lit(expected), lambda name: count_matches(name) > 1).alias(
            "repeated_headers"
        ),
        F.filter(headers, lambda header: ~header.isin(expected)).alias("extra_headers"),
        zeroifnull("data_rows").alias("data_rows"),
        (zeroifnull("data_rows") - valid_row_count).alias("ragged_rows"),
    )
