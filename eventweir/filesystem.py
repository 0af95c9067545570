"""File and directory operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory, using the same path format as ``spark.read``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._native = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._native.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def staging(self) -> Location:
        """Return a unique staging path under this directory, hidden from Spark's readers."""
        return self / f"_staging/{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self) -> Iterator[Location]:
        """Create a temporary subdirectory, and delete only that subdirectory on exit."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._native, True)

    def qualified(self) -> str:
        """Return the absolute path, adding the default file system's scheme if needed."""
        return self._system.makeQualified(self._native).toString()

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._native).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._native)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._native)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._native)

    def read_text(self) -> str:
        stream = self._system.open(self._native)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._native, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target`` in one rename. ``target`` must not exist."""
        self._system.mkdirs(target._native.getParent())
        if target.exists() or not self._system.rename(self._native, target._native):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self.path} to {target.path}")
