"""Stage intermediate results in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from slipwatch.llm.batches import CHUNK_BYTES
from slipwatch.session import checkpoint, get_shared_dir
from slipwatch.sources.files import StoragePath

_LOW_RESOURCE_CONF = {
    # Without this, shuffle files stay on disk until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python keeps several copies of it in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark clean up its upstream shuffle files immediately."""
    with _low_resource_conf(df.sparkSession):
        return checkpoint(df.select("*"))


class Scratch(StoragePath):
    """Context manager providing a temporary directory for intermediate Parquet tables.

    Unlike checkpoints, these tables are compressed, support column pruning and have size
    statistics. The directory is deleted on exit, so ``materialize`` any result needed afterwards.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._storage.mkdirs(self._path)
        return self

    def __exit__(self, *_) -> None:
        self._storage.delete(self._path, True)

    def new_location(self) -> str:
        """Return an unused table path in the scratch directory."""
        return f"{self}/table-{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a temporary Parquet table and read it back."""
        path = self.new_location()
        with _low_resource_conf(self._spark):
            df.select("*").write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def _low_resource_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_LOW_RESOURCE_CONF``, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    try:
        for key, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
