"""Small-file operations using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. This class never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, relative: str) -> str:
        return f"{self.path}/{relative}"

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def size(self, relative: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(
            self._hadoop_path(self / relative)
        ).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the names of entries matching a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or ()

    def read_text(self, relative: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / relative))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative: str, text: str) -> None:
        self.create_bytes(relative, text.encode())

    def create_bytes(self, relative: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self / f"{relative}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        target_path = self._hadoop_path(self / relative)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self / relative)
