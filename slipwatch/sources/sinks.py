"""Parquet sinks for job output. Writes are idempotent, so retries never duplicate rows."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from slipwatch.session import create_local_df
from slipwatch.sources.files import StoragePath

PartitionValue = date | int

BATCHES_PER_COMPACTION = 16


class PartitionedTable:
    """A plain partitioned Parquet table, written in whole date or batch partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by: str = "snapshot_date"
    ):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._by = by

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        selected = set(self.partitions())
        if partitions is not None:
            selected &= set(map(str, partitions))
        if not selected:
            return self._no_rows()
        base_path = str(self._folder)
        reader = self._spark.read.schema(self._schema).option("basePath", base_path)
        partition_paths = [
            f"{base_path}/{self._by}={value}" for value in sorted(selected)
        ]
        return reader.parquet(*partition_paths).select(*self._schema.names)

    def partitions(self) -> list[str]:
        """Return the values of all partitions written so far, as strings."""
        prefix = f"{self._by}="
        return [
            name[len(prefix) :]
            for name in self._folder.names()
            if name.startswith(prefix)
        ]

    def days(self) -> set[date]:
        """Return the partition dates of a date-partitioned table."""
        return set(map(date.fromisoformat, self.partitions()))

    def replace(self, df: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite ``partitions`` with ``df``, leaving other partitions unchanged.

        Spark's dynamic partition overwrite skips partitions that receive no rows, which would
        leave stale data. Those partitions are explicitly overwritten with an empty DataFrame.
        """
        if not partitions:
            return
        existing = set(self.partitions())
        existing_paths = [
            self._folder_of(value) for value in partitions if str(value) in existing
        ]
        files_before = [set(path.names()) for path in existing_paths]
        writer = df.select(*self._schema.names).write.partitionBy(self._by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            str(self._folder), "overwrite"
        )
        for path, old_files in zip(existing_paths, files_before):
            if set(path.names()) == old_files:
                self._no_rows().drop(self._by).write.parquet(str(path), "overwrite")

    def replace_one(self, df: DataFrame, partition: PartitionValue) -> None:
        """Overwrite one partition with ``df``, which may omit the partition column."""
        self.replace(df.withColumn(self._by, lit(partition)), [partition])

    def _folder_of(self, partition: PartitionValue) -> StoragePath:
        return self._folder / f"{self._by}={partition}"

    def _no_rows(self) -> DataFrame:
        return create_local_df(self._spark, [], self._schema.toDDL())


class DailyStateLog:
    """Streaming state, partitioned by date and then batch so a batch reads only its own dates."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._location = path
        self._columns = StructType.fromDDL(schema).names
        self._table = PartitionedTable(spark, path, f"{schema}, batch_id bigint")

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return self._table.read()

    def before(self, batch_id: int, days: Collection[date]) -> DataFrame:
        """Read the state that earlier batches wrote for ``days``, listing only those partitions."""
        return self._table.read(days).filter(col("batch_id") < batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. A replayed batch has the same dates and overwrites its earlier output."""
        batch_df = df.select(*self._columns, lit(batch_id).alias("batch_id"))
        writer = batch_df.write.partitionBy("snapshot_date", "batch_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._location, "overwrite"
        )


class VersionedTable:
    """A Parquet table that is rewritten to a new ``version=N`` directory on each change.

    A version is committed only once its ``_COMPLETE`` marker exists, so an interrupted write leaves
    the previous version readable. Cleanup of old versions is left to the storage retention policy.
    """

    _PREFIX, _MARKER = "version=", "_COMPLETE"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._schema = schema

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = (name for name in self._folder.names() if name.startswith(self._PREFIX))
        versions = sorted(
            (int(name.removeprefix(self._PREFIX)) for name in names), reverse=True
        )
        committed = (
            v for v in versions if (self._folder_of(v) / self._MARKER).exists()
        )
        return next(committed, -1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given or latest committed version. Return no rows before the first commit."""
        version = self.latest_version() if version is None else version
        if version < 0:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            str(self._folder_of(version))
        )

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the given or next version, overwriting any partial write."""
        path = self._folder_of(
            self.latest_version() + 1 if version is None else version
        )
        df.select(*StructType.fromDDL(self._schema).names).write.parquet(
            str(path), "overwrite"
        )
        (path / self._MARKER).touch()

    def _folder_of(self, version: int) -> StoragePath:
        return self._folder / f"{self._PREFIX}{version}"


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    Each micro-batch is written to ``changes/`` and merged on read. Changes are periodically
    compacted into ``base/``. ``merge`` reduces any rows to the table's form and must be
    associative: its result cannot depend on how rows were grouped in earlier merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._base = VersionedTable(spark, f"{path}/base", schema)
        self._changes = PartitionedTable(
            spark, f"{path}/changes", f"{schema}, batch_id bigint", by="batch_id"
        )
        self._merge = merge

    def read(self) -> DataFrame:
        """Read the table with all stored batches applied."""
        base_version = self._base.latest_version()
        pending = [
            batch
            for batch in map(int, self._changes.partitions())
            if batch > base_version
        ]
        df = self._base.read(base_version).unionByName(
            self._changes.read(pending).drop("batch_id")
        )
        part_count = len(pending) + (base_version >= 0)
        return self._merge(df).select(*df.columns) if part_count > 1 else df

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Batch IDs must increase; replaying the latest batch is idempotent."""
        self._changes.replace_one(self._merge(df), batch_id)
        if batch_id - self._base.latest_version() >= BATCHES_PER_COMPACTION:
            self._base.write(self.read(), batch_id)
