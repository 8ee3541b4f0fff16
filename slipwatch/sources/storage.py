"""Lists directories and reads files inside Spark tasks, treating all paths literally.

Spark's built-in file source cannot do this: it ignores names that start with ``_`` or ``.``, treats
brackets as glob patterns and skips empty files. Locations are either plain paths on a mount shared
by all executors, or HDFS, S3 or GCS URIs.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

ENTRY_FIELDS = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

_BYTES_PER_BATCH = 16 << 20


class FileSystemResolver:
    """Resolves locations to file systems, caching one connection per file system."""

    def __init__(self) -> None:
        self._by_root = {"": (fs.LocalFileSystem(), "")}

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for ``location`` and the path within it."""
        root = re.match(r"(\w+://[^/]*|file:)?", location)[0]
        if root not in self._by_root:
            self._by_root[root] = fs.FileSystem.from_uri(
                f"{root}/".replace("s3a:", "s3:")
            )
        filesystem, base_path = self._by_root[root]
        return filesystem, base_path.rstrip("/") + location.removeprefix(root)


def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the direct children of each directory in ``path``. A file yields its own entry."""
    resolver = FileSystemResolver()
    for location in (
        location for batch in batches for location in batch["path"].to_pylist()
    ):
        filesystem, path = resolver.locate(location)
        entries = {location: filesystem.get_file_info(path)}
        if not entries[location].is_file:
            children = filesystem.get_file_info(fs.FileSelector(path))
            entries = {f"{location}/{entry.base_name}": entry for entry in children}
        is_folder = [entry.type == fs.FileType.Directory for entry in entries.values()]
        modified_times = [entry.mtime for entry in entries.values()]
        yield pa.record_batch([list(entries), is_folder, modified_times], ENTRY_FIELDS)


def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the bytes at each location, or null if there is no file or access is denied."""
    resolver = FileSystemResolver()
    for locations in batches:
        contents, batch_bytes = [], 0
        for location in locations.to_pylist():
            contents.append(
                _read_file(*resolver.locate(location)) if location else None
            )
            if (
                batch_bytes := batch_bytes + len(contents[-1] or b"")
            ) >= _BYTES_PER_BATCH:
                yield pa.array(contents, pa.binary())
                contents, batch_bytes = [], 0
        if contents:
            yield pa.array(contents, pa.binary())


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
    """Read a file, returning None if there is no file at ``path`` or access is denied.

    Other errors, such as a lost connection, fail the task so that Spark retries it.
    """
    try:
        if not filesystem.get_file_info(path).is_file:
            return None
        with filesystem.open_input_file(path) as file:
            return file.read()
    except (FileNotFoundError, PermissionError):
        return None
