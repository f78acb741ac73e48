"""Read and write small metadata files on any file system available through Spark's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import ExitStack

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know Hadoop's default file system."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def new_scratch_path(self, exit_stack: ExitStack | None = None) -> str:
        """Return a path in a new temporary subfolder, deleted when ``exit_stack`` closes or, by default, on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        scratch_dir = self._entry(name)
        self._file_system.mkdirs(scratch_dir)
        if exit_stack is None:
            self._file_system.deleteOnExit(scratch_dir)
        else:
            exit_stack.callback(self._file_system.delete, scratch_dir, True)
        return f"{self.path}/{name}/rows"

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark, or an empty list if the folder does not exist."""
        return [status.getPath().getName() for status in self._listing()]

    def last_name(self) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        listing = self._listing()
        return listing[-1].getPath().getName() if listing else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        self.add_bytes(name, text.encode())

    def add_numbered(self, text: str) -> None:
        """Write a small UTF-8 file named with the next sequence number, which becomes the new ``last_name``."""
        self.add_text(f"{int(self.last_name() or 0) + 1:010d}", text)

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically, so readers never see partial content."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_in(f"{self.path}/{temp_name}", name)

    def move_in(self, source: str, name: str) -> None:
        """Move a file or folder into this folder as ``name``, which must not already exist."""
        if self.has(name) or not self._file_system.rename(
            self._hadoop_path(source), self._entry(name)
        ):
            raise FileExistsError(f"cannot move {source} to {self.path}/{name}")

    def _listing(self) -> Sequence[JavaObject]:
        return self._file_system.globStatus(self._entry("[^_.]*")) or []

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
