"""Paths on any file system that Spark supports: HDFS, an object store or a shared disk."""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StoragePath:
    """A thin wrapper around the Hadoop FileSystem API for the file operations that accompany Spark writes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._location}/{name}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme if the path has none."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._file_system.getFileStatus(self._path).getModificationTime() / 1000

    def stamp(self) -> tuple[float, int, int]:
        """Return the modification time, file count and total size in bytes."""
        summary = self._file_system.getContentSummary(self._path)
        return self.modified_at(), summary.getFileCount(), summary.getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_exclusively(self) -> bool:
        """Create an empty file, or return False if it already exists, so that only one concurrent caller succeeds."""
        try:
            self._file_system.create(self._path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def remove(self) -> None:
        """Recursively delete this path. Callers should only delete paths they created in the same run."""
        self._file_system.delete(self._path, True)
