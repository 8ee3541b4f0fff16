"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark supports."""

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def qualified(self) -> "StoragePath":
        """Return the absolute path with its scheme, so that any node can resolve it."""
        return StoragePath(
            self._spark, self._storage.makeQualified(self._path).toString()
        )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, for non-Spark readers."""
        return self._storage.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._storage.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._storage.createNewFile(self._path)
