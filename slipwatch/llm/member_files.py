"""Files of gzip members, written by tasks and read back a member at a time by byte range."""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyarrow import fs
from pyspark import TaskContext


class GzipMemberWriter:
    """Writes one file under a hidden name, and names it by task and content when it is whole.

    So a task that is lost or run twice never changes a file which another attempt has reported.
    """

    def __init__(self, folder_uri: str, suffix: str, level: int = 4):
        self._storage, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._storage.create_dir(self._folder)
        self._unfinished = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._storage.open_output_stream(
            self._unfinished, buffer_size=1 << 20
        )
        self._suffix = suffix
        self._level = level
        self._digest = hashlib.sha256()
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a member and return its offset and length."""
        member = gzip.compress(data, self._level, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Close the file and return its name."""
        self._stream.close()
        name = f"{TaskContext.get().partitionId():05}-{self._digest.hexdigest()[:32]}{self._suffix}"
        self._storage.move(self._unfinished, f"{self._folder}/{name}")
        return name


def read_members(
    folder_uri: str, places: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """The content of the member at each ``(file, offset, length)``. Nothing else is read."""
    storage, folder = fs.FileSystem.from_uri(folder_uri)
    for name, in_file in groupby(places, itemgetter(0)):
        with storage.open_input_file(f"{folder}/{name}") as file:
            for _, offset, length in in_file:
                yield gzip.decompress(file.read_at(length, offset))
