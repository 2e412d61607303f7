"""Driver-side wrapper for the Hadoop FileSystem API, meant for listings and small files only."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_NONZERO_LENGTH_PATTERN = re.compile("; length=[1-9]")


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        if not (statuses := self._entries(pattern)):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in self._lines_of(paths)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        statuses = self._entries(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def empty_files(self, pattern: str) -> list[str]:
        """Return the paths of the zero-byte files that match a glob pattern."""
        if not (statuses := self._entries(pattern)):
            return []
        status_strings = self._lines_of(statuses)
        candidates = (
            statuses[i]
            for i, text in enumerate(status_strings)
            if not _NONZERO_LENGTH_PATTERN.search(text)
        )
        empty_statuses = (
            status for status in candidates if status.getLen() == 0 and status.isFile()
        )
        return [status.getPath().toString() for status in empty_statuses]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            io_utils = getattr(self.spark._jvm, "org.apache.commons.io.IOUtils")
            return io_utils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically via rename. Raise `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, destination: Folder, new_name: str) -> None:
        """Move a file or directory without overwriting an existing target."""
        target = destination._child(new_name)
        self._fs.mkdirs(destination._path)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(target.toString())

    def make_temporary(self, name: str) -> Folder:
        """Create a new subdirectory that is deleted when the application exits."""
        child = self / name
        if self._fs.exists(child._path):
            raise FileExistsError(child.uri)
        self._fs.mkdirs(child._path)
        self._fs.deleteOnExit(child._path)
        return child

    def _child(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def _entries(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def _lines_of(self, java_array) -> list[str]:
        """Convert a Java array to strings in bulk, avoiding a Py4J round trip per element."""
        scala_seq = getattr(self.spark._jvm, "scala.Predef").genericWrapArray(
            java_array
        )
        return scala_seq.mkString("\0").split("\0")
