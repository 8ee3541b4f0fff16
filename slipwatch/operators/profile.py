"""Column profiling for any DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and non-null count, in one pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(df[name]).alias("non_null_count"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))
