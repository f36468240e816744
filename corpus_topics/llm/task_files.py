"""Helpers for writing custom-format files to shared storage from Spark tasks."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from corpus_topics.filesystem import SharedPath, resolve_in_task


def resolve_new_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder, which must not exist yet."""
    path = SharedPath(spark, folder)
    if path.exists():
        raise FileExistsError(
            f"{folder} exists already, and outputs are never overwritten"
        )
    return path.uri()


def partition_file_name(suffix: str) -> str:
    """Return the current task's output file name. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Each attempt writes a hidden temporary file and then renames it, so a failed or retried task
    leaves neither partial nor duplicate output.
    """
    fs, path = resolve_in_task(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
