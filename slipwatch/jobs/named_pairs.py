"""Compare workbook files by explicit path, as a single pair or in bulk."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, xxhash64

from slipwatch.functions.rules import LEAD_DAYS
from slipwatch.operators.diff import union_exports
from slipwatch.operators.joins import skew_safe_join
from slipwatch.operators.report import REPORT_LABELS, build_late_report
from slipwatch.session import checkpoint, create_local_df
from slipwatch.sources.files import StoragePath
from slipwatch.sources.folders import with_file_content
from slipwatch.sources.sinks import VersionedTable
from slipwatch.sources.workbooks import load_workbooks

NAMED_ERRORS_SCHEMA = "source_file string, row_pos bigint, column_name string, error string, cell_text string"

_PATH_COLUMNS = ("previous_path", "current_path")


def create_path_pairs(
    spark: SparkSession, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build the input of ``compare_named_workbooks`` from a few pairs of possibly relative paths."""
    rows = [
        [str(StoragePath(spark, path).qualified()) for path in pair] for pair in pairs
    ]
    return create_local_df(spark, rows, "previous_path string, current_path string")


def compare_named_workbooks(
    pairs: DataFrame, output_dir: str, sheet: int | str = 0, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Build the late-change report for each pair of ``previous_path`` and ``current_path``.

    Only the listed files are read, once each, regardless of name or extension. The result has the
    columns of ``pairs``, a ``status`` and the report columns. Each pair yields one ``reported`` row
    per report line, or a single ``quiet`` or ``unreadable`` row. A missing or corrupt file does not
    affect other pairs, and is recorded in ``file_errors/`` with all missing columns and bad cells.
    """
    previous_id, current_id = (xxhash64(path_col) for path_col in _PATH_COLUMNS)
    pairs = checkpoint(pairs.withColumn("_pair", xxhash64(previous_id, current_id)))
    pair_files = union_exports(
        *(
            pairs.select("_pair", col(path_col).alias("path"))
            for path_col in _PATH_COLUMNS
        )
    )
    pair_files = pair_files.distinct().withColumn("file_id", xxhash64("path"))

    distinct_files = pair_files.select(
        "file_id", "path", col("path").alias("file_name")
    ).distinct()
    undated_files = distinct_files.withColumn("snapshot_date", lit(None).cast("date"))
    loaded = load_workbooks(with_file_content(undated_files), sheet)
    errors_table = VersionedTable(
        pairs.sparkSession, f"{output_dir}/file_errors", NAMED_ERRORS_SCHEMA
    )
    errors_table.write(loaded.errors)

    failed_pair_files = skew_safe_join(
        pair_files, loaded.failed_files, ["file_id"], ["_pair"]
    )
    unreadable_pairs = checkpoint(
        failed_pair_files.select("_pair", lit(True).alias("_failed")).distinct()
    )
    readable_pair_files = pair_files.join(unreadable_pairs, "_pair", "left_anti").drop(
        "path"
    )
    pair_lines = skew_safe_join(
        loaded.lines, readable_pair_files, ["file_id"], ["row_pos"]
    )
    report = build_late_report(pair_lines, ["_pair"], lead_days=lead_days)

    reported = skew_safe_join(report, pairs, ["_pair"], ["row_no"]).withColumn(
        "status", lit("reported")
    )
    unreported = (
        pairs.join(report.select("_pair").distinct(), "_pair", "left_anti")
        .join(unreadable_pairs, "_pair", "left")
        .withColumn("status", when(col("_failed"), "unreadable").otherwise("quiet"))
    )
    columns = [
        *pairs.drop("_pair", "status").columns,
        "status",
        "row_no",
        *REPORT_LABELS,
    ]
    return reported.unionByName(unreported, allowMissingColumns=True).select(*columns)
