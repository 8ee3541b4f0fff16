"""Deterministic deduplication.

These functions use aggregations instead of windows. Map-side aggregation reduces each task's rows
to one per key before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the entire first row per key, ordered by ``order_by``. Null keys compare equal."""
    return _deduplicate_by(df, key_cols, order_by, F.min)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the entire last row per key, ordered by ``order_by``. Null keys compare equal."""
    return _deduplicate_by(df, key_cols, order_by, F.max)


def keep_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the rows whose key occurs exactly once, dropping every row of a duplicated key."""
    value_aggs = [
        F.min(name).alias(name) for name in df.columns if name not in key_cols
    ]
    counts = df.groupBy(*key_cols).agg(count("*").alias("_copies"), *value_aggs)
    return counts.filter(col("_copies") == 1).select(*df.columns)


def _deduplicate_by(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(struct(*order_by, *value_cols)).alias("_row")
    )
    return deduplicated.select(*key_cols, "_row.*").select(*df.columns)
