"""Share one shuffle across aggregations on the same key while handling skew.

Data partitioned by a key needs no further shuffle for any grouping that includes that key. However,
repartitioning has no map-side combine, so partition sizes are counted first to detect skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from slipwatch.sizing import PARTITIONS_PER_SPLIT, count_input_splits

# A partition is skewed if its row count would exceed this multiple of the average.
MAX_SKEW_FACTOR = 2


def count_rows_per_partition(
    df: DataFrame, key_cols: Sequence[str], n_partitions: int
) -> list[int]:
    """Count the rows per partition of ``repartition(n_partitions, *key_cols)`` in one key scan."""
    counts = dict(df.groupBy(_partition_id(key_cols, n_partitions)).count().collect())
    return [counts.get(partition_id, 0) for partition_id in range(n_partitions)]


def split_skewed_partitions(
    df: DataFrame, key_cols: Sequence[str], row_counts: list[int]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of the balanced partitions and of the skewed ones (``None`` if no skew)."""
    threshold = MAX_SKEW_FACTOR * sum(row_counts) / len(row_counts)
    skewed_ids = [
        partition_id
        for partition_id, count in enumerate(row_counts)
        if count > threshold
    ]
    if not skewed_ids:
        return df, None
    is_skewed = _partition_id(key_cols, len(row_counts)).isin(skewed_ids)
    return df.filter(~is_skewed), df.filter(is_skewed)


def apply_with_shared_shuffle(
    df: DataFrame, key_cols: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by key and apply ``transform``, which must process each key independently.

    Rows of skewed partitions skip the repartition, so the aggregations in ``transform`` can combine
    them map-side and redistribute them.
    """
    row_counts = count_rows_per_partition(
        df, key_cols, count_input_splits(df) * PARTITIONS_PER_SPLIT
    )
    balanced_df, skewed_df = split_skewed_partitions(df, key_cols, row_counts)
    result = transform(balanced_df.repartition(len(row_counts), *key_cols))
    return result if skewed_df is None else result.unionByName(transform(skewed_df))


def _partition_id(key_cols: Sequence[str], n_partitions: int) -> Column:
    return pmod(F.hash(*key_cols), lit(n_partitions))
