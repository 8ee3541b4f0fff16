"""Reads workbook files into a DataFrame, listing them on executors and loading content lazily."""

from datetime import date

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from slipwatch.operators.ranking import add_row_numbers
from slipwatch.session import checkpoint, create_local_df
from slipwatch.sources import storage
from slipwatch.sources.files import StoragePath

# Pickle the file reader by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(storage)

# Excel creates a lock file with this prefix next to an open workbook.
_LOCK_PREFIX = "~$"


def read_workbook_folder(
    spark: SparkSession, path: str, snapshot_date: date | None = None
) -> DataFrame:
    """Read one file of any name, or all .xlsx and .xlsm files recursively, like ``workbook_files``.

    A file's date is ``snapshot_date`` if given, else the last ``yyyy-MM-dd`` in its path, else its
    modification date. ``file_no`` orders each day's files by path. ``file_id`` is a hash of the
    path, so it is stable across runs.
    """
    root = StoragePath(spark, path).qualified()
    if not root.exists():
        raise FileNotFoundError(f"There is no workbook or folder {path}")
    file_name = substring_index("path", "/", -1)
    is_workbook = lower(file_name).rlike(r"\.xls[xm]\z") & ~file_name.startswith(
        _LOCK_PREFIX
    )
    arrived_at = col("modified_at").cast("timestamp_ntz")
    path_date = regexp_extract("path", r".*(\d{4}-\d\d-\d\d)", 1).try_cast("date")
    files_df = _list_files_recursively(spark, str(root)).where(
        is_workbook | (col("path") == str(root))
    )
    metadata_df = files_df.select(
        xxhash64("path").alias("file_id"),
        file_name.alias("file_name"),
        coalesce(lit(snapshot_date), path_date, arrived_at.cast("date")).alias(
            "snapshot_date"
        ),
        arrived_at.alias("arrived_at"),
        "path",
    )
    return with_file_content(add_row_numbers(metadata_df, ["path"], name="file_no"))


def with_file_content(files_df: DataFrame) -> DataFrame:
    """Add each file's ``content``, or null if its ``path`` is missing or access is denied.

    Filters on the other columns are applied before any file is opened.
    """
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.withColumn(
        "content", arrow_udf(storage.read_files, "binary")("path")
    )


def _list_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """Walk the tree breadth-first, listing each level's directories in parallel."""
    schema = from_arrow_schema(storage.ENTRY_FIELDS)
    dirs_df = create_local_df(spark, [(root,)], "path string")
    files_df = None
    while not dirs_df.isEmpty():
        repartitioned_df = dirs_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries_df = checkpoint(
            repartitioned_df.mapInArrow(storage.list_entries, schema)
        )
        dirs_df = entries_df.where("is_folder")
        new_files_df = entries_df.where(~col("is_folder"))
        files_df = (
            new_files_df if files_df is None else files_df.unionByName(new_files_df)
        )
    return files_df
