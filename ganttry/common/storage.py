"""Small-file I/O and directory listing on any file system that Spark is configured to access."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path in any form that `spark.read` accepts."""

    spark: SparkSession
    path: str

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def matches(self) -> Iterator[Location]:
        """Yield the files and directories that match this path, which may be a glob pattern."""
        for status in self._files.globStatus(self._path) or ():
            yield Location(self.spark, status.getPath().toString())

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (path, size, modification time in ms) for each file at this path."""
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if status.isDirectory():
                yield from Location(self.spark, status.getPath().toString()).files()
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Write `content` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> bool:
        """Create this directory if it is missing, and return whether it now exists."""
        return self._files.mkdirs(self._path)

    def rename(self, target: str) -> None:
        if not self._files.rename(self._path, Location(self.spark, target)._path):
            raise OSError(f"Could not rename {self.path} to {target}")

    def discard(self) -> None:
        """Recursively delete this directory. Use only on directories the caller has just created."""
        self._files.delete(self._path, True)


def resolve_task_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `Location.qualified()` to a PyArrow file system and path for use in a Python task."""
    scheme, path = qualified_path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else qualified_path)
