"""Distributed row numbering and exact medians.

A window over a whole report, or over one high-volume salesperson, runs in a single task. These
functions range-partition the rows instead and exchange only each partition's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from slipwatch.functions.columns import ColumnOrName
from slipwatch.operators.joins import null_safe_join
from slipwatch.session import checkpoint


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 within each ``by`` group.

    ``order_by`` must define a total order, or tied rows are numbered non-deterministically.
    """
    sorted_df = _sort_into_ranges(df, [*by, *order_by])
    range_stats = sorted_df.groupBy(*by, "_range").agg(
        count("*").alias("_size"), F.min("_slot").alias("_first_slot")
    )
    if by:
        offset = _exclusive_running_sum("_size", by, "_range") - col("_first_slot")
        offsets = range_stats.select(*by, "_range", offset.alias("_shift"))
        with_offsets = null_safe_join(sorted_df, offsets, [*by, "_range"])
    else:
        with_offsets = sorted_df.withColumn(
            "_shift", _compute_range_offset(range_stats)
        )
    return with_offsets.select(
        (col("_slot") + col("_shift") + 1).alias(name), *df.columns
    )


def exact_median(
    df: DataFrame, value_col: str, by: Sequence[str], name: str
) -> DataFrame:
    """Return the exact median of the non-null values in each ``by`` group.

    Values are aggregated to counts before sorting, so a frequent value takes only one row.
    """
    value_counts = df.filter(col(value_col).isNotNull()).groupBy(*by, value_col).count()
    sorted_df = _sort_into_ranges(value_counts, [*by, value_col])
    range_stats = sorted_df.groupBy(*by, "_range").agg(F.sum("count").alias("_size"))
    range_stats = range_stats.withColumns(
        {
            "_before": _exclusive_running_sum("_size", by, "_range"),
            "_total": F.sum("_size").over(Window.partitionBy(*by)),
        }
    )
    median_ranges = range_stats.filter(_contains_median(col("_before"), col("_size")))
    ranked = null_safe_join(sorted_df, median_ranges, [*by, "_range"]).withColumn(
        "_lower",
        col("_before") + _exclusive_running_sum("count", [*by, "_range"], value_col),
    )
    median_rows = ranked.filter(_contains_median(col("_lower"), col("count")))
    return median_rows.groupBy(*by).agg(avg(value_col).alias(name))


def _sort_into_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and the row ID ``_slot``.

    Row IDs are consecutive within a partition. Range bounds are sampled, so the result is
    checkpointed to keep both IDs stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(id_cols))


def _compute_range_offset(range_stats: DataFrame) -> Column:
    """Return the offset from ``_slot`` to a global index. Collects one row per partition."""
    offsets, preceding_rows = {}, 0
    for range_id, size, first_slot in sorted(range_stats.collect()):
        offsets[range_id] = preceding_rows - first_slot
        preceding_rows += size
    literals = (
        f"{offsets.get(range_id, 0)}L"
        for range_id in range(max(offsets, default=0) + 1)
    )
    return expr(f"array({', '.join(literals)})")[col("_range")]


def _exclusive_running_sum(size_col: str, by: Sequence[str], order_by: str) -> Column:
    return F.sum(size_col).over(Window.partitionBy(*by).orderBy(order_by)) - col(
        size_col
    )


def _contains_median(preceding_rows: Column, size: Column) -> Column:
    return (2 * preceding_rows <= col("_total")) & (
        2 * (preceding_rows + size) >= col("_total")
    )
