"""Limits task size for order lines, which are much larger in memory than on disk.

Spark sizes tasks by compressed bytes. An order line is about 10 bytes in Parquet and about 170 in a
hash table or sort buffer, so a default-sized task that aggregates or sorts them needs gigabytes.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from slipwatch.session import create_local_df

# Maximum compressed input per task. A lower session setting takes precedence.
MAX_TASK_BYTES = 16 * 1024 * 1024

# Approximate ratio of shuffle size to Parquet size for order lines.
PARTITIONS_PER_SPLIT = 4

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITION_COUNT_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def read_in_small_splits(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet in splits of at most ``MAX_TASK_BYTES``. Row groups are never split.

    A scan takes its split size from the session that opened the files. A cloned session opens them
    to leave the config of ``spark`` unchanged, and the union binds the result back to ``spark``.
    """
    scan_session = _clone_session(spark)
    scan_session.conf.set(_SPLIT_SIZE_CONF, _get_task_bytes(spark, _SPLIT_SIZE_CONF))
    df = scan_session.read.schema(schema).parquet(path)
    return create_local_df(spark, [], df.schema.toDDL()).union(df)


def count_input_splits(df: DataFrame) -> int:
    """Return the number of tasks that read ``df``, with a minimum of one."""
    # With AQE enabled, counting the splits would execute any upstream shuffle.
    with disable_aqe(df.sparkSession):
        return max(1, df.select("*").rdd.getNumPartitions())


def disable_aqe(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable AQE. A checkpoint only retains its partitioning info with AQE off."""
    return _settings(spark, {"spark.sql.adaptive.enabled": False})


@contextmanager
def small_shuffle_tasks(source: DataFrame) -> Iterator[None]:
    """Target shuffle partitions of about ``MAX_TASK_BYTES`` within the context.

    AQE coalesces an aggregation's partitions but never splits them, so the initial partition count
    scales with the input splits of ``source``, the DataFrame read within the context.
    """
    spark = source.sparkSession
    default_count = int(
        spark.conf.get(
            _PARTITION_COUNT_CONF, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )
    overrides = {
        _PARTITION_COUNT_CONF: max(
            default_count, count_input_splits(source) * PARTITIONS_PER_SPLIT
        ),
        _PARTITION_SIZE_CONF: _get_task_bytes(spark, _PARTITION_SIZE_CONF),
    }
    with _settings(spark, overrides):
        yield


@contextmanager
def _settings(
    spark: SparkSession, overrides: Mapping[str, int | bool]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a new session with the current config of ``spark``."""
    # Creating a session rebinds ``RDD.toDF``, which must stay bound to the caller's session.
    original_to_df = RDD.toDF
    session = spark.newSession()
    RDD.toDF = original_to_df
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _get_task_bytes(spark: SparkSession, conf_key: str) -> int:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return min(parse_bytes(spark.conf.get(conf_key)), MAX_TASK_BYTES)
