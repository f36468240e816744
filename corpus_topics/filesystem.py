"""File system utilities for accessing shared storage from the driver and from executor tasks."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Cache of the file systems opened by a task and their root paths, keyed by scheme and authority.
_CONNECTIONS: dict[str, tuple[FileSystem, str]] = {}


def resolve_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `SharedPath.uri` to a file system and path without a SparkSession.

    Tasks access storage through PyArrow, which supports local mounts, HDFS, S3, GCS and Azure.
    """
    scheme, authority, path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(/.*)", uri
    ).groups("")
    base_uri = f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
    if base_uri not in _CONNECTIONS:
        _CONNECTIONS[base_uri] = FileSystem.from_uri(base_uri)
    fs, root = _CONNECTIONS[base_uri]
    return fs, root.rstrip("/") + path


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = resolve_in_task(uri)
    return fs.open_input_file(path)


class SharedPath:
    """A path resolved using the SparkSession's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory. The path must exist."""
        return self._system.getFileStatus(self._path).isDirectory()

    def total_bytes(self, enough: float = math.inf) -> int:
        """Sum file sizes recursively, stopping early once the total reaches `enough` bytes."""
        files = self._system.listFiles(self._path, True)
        total = 0
        while total < enough and files.hasNext():
            total += files.next().getLen()
        return total

    def child_names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self.uri()}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._system.delete(self._path, True)
