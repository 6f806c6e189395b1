"""Directory operations on any Hadoop-compatible file system accessible to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Existing contents are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self._locate(self.path)
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._locate(self.path)
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        file_system, path = self._locate(self.path)
        if not file_system.exists(path):
            return []
        # Fetch the listing as one string: a Py4J call per entry takes seconds on large directories.
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(file_system.listStatus(path))
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def size(self) -> int:
        """Return the total size of all files in bytes, including subdirectories."""
        file_system, path = self._locate(self.path)
        return file_system.getContentSummary(path).getLength()

    def publish(self, write_fn: Callable[[str], None]) -> bool:
        """Create the directory atomically unless it exists. Return whether it was created.

        ``write_fn`` populates a hidden sibling staging directory, which is then renamed to this
        path. Spark ignores hidden directories, so partial writes are never visible to readers.
        """
        file_system, path = self._locate(self.path)
        if file_system.exists(path):
            return False
        parent = file_system.makeQualified(path).getParent().toString()
        staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
        write_fn(staging_path)
        if not file_system.rename(self._locate(staging_path)[1], path):
            raise OSError(f"Could not rename {staging_path} to {self.path}")
        return True

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a temporary subdirectory and delete it on exit."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = self._locate(child.path)
        file_system.mkdirs(path)
        try:
            yield child
        finally:
            file_system.delete(path, True)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the directory."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small binary file in the directory."""
        file_system, path = self._locate(f"{self.path}/{name}")
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from the directory."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small binary file from the directory."""
        file_system, path = self._locate(f"{self.path}/{name}")
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self, location: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
