"""Reads the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slipwatch.operators.calendar import export_days
from slipwatch.operators.diff import union_exports
from slipwatch.schema import TABLE_SCHEMAS
from slipwatch.sizing import read_in_small_splits
from slipwatch.sources.files import StoragePath

# By default Spark ignores a file that is more than a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "365000d"

_ORDER_LINE_TABLES = ("previous_export", "current_export", "export_history")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Reorder and cast columns to ``schema``, dropping extra ones and null-filling missing ones."""
    return df.to(StructType.fromDDL(schema))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; other columns in the files are never read."""
    path = f"{data_dir}/{name}.parquet"
    schema = TABLE_SCHEMAS[name]
    if name in _ORDER_LINE_TABLES:
        return read_in_small_splits(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read an input table as a file stream with its declared schema, oldest file first.

    A micro-batch takes all new files unless limited by ``files_per_batch``. New files are detected
    by name, regardless of modification time.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if StoragePath(spark, path).is_folder():
        return reader.parquet(path)
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(path)
    # A file stream only accepts directories and glob patterns, so pass a single file as a glob.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_export_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the previous and current exports."""
    previous_df = read_table(spark, data_dir, "previous_export")
    return union_exports(previous_df, read_table(spark, data_dir, "current_export"))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored exports, including unfinished ones."""
    return read_table(spark, data_dir, "export_history")


def read_finished_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the dates of exports marked as finished, ascending. A finished export may be empty."""
    return export_days(read_table(spark, data_dir, "export_markers"))
