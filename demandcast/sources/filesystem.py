"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, folder: str, prefix: str) -> list[str]:
        """List the names in a folder that start with ``prefix``. Filters in the JVM, as there may be millions."""
        escaped_prefix = re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{folder}/{prefix}")
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(f"{escaped_prefix}*")) or ()
        ]

    def signature(self, path: str) -> str:
        """Return a fingerprint (modification time, file count and size) that changes when the path is rewritten."""
        modified_at = self._fs.getFileStatus(self._path(path)).getModificationTime()
        summary = self._fs.getContentSummary(self._path(path))
        return f"{path} modified {modified_at}, {summary.getFileCount()} files, {summary.getLength()} bytes"

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def depth(self, path: str) -> int:
        """Return the number of path components below the root, resolving relative paths first."""
        return self._fs.makeQualified(self._path(path)).depth()

    def make_folder(self, path: str) -> None:
        """Create a folder, raising ``FileExistsError`` if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._made.add(path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def remove_own_folder(self, path: str) -> None:
        """Delete a folder created by this instance. Raises ``PermissionError`` for any other path."""
        self._require_own(path)
        self._fs.delete(self._path(path), True)
        self._made.remove(path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, content: str) -> None:
        self.write_bytes(path, content.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def _require_own(self, path: str) -> None:
        if path not in self._made:
            raise PermissionError(f"{path} was not created by this run")
