"""Spark session utilities for checkpointing, shared scratch storage and the broadcast limit."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.filesystem import SharedPath

BROADCAST_LIMIT_SETTING = "spark.corpus_topics.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Each iteration sets its own partitioning, so adaptive execution would only split it into more
# jobs. Its result is materialized, so shuffle file cleanup need not wait for garbage collection.
ITERATIVE_JOB_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Paths of the intermediate results created in the innermost `releasing_intermediates` block.
_made: ContextVar[list[SharedPath] | None] = ContextVar("intermediates", default=None)


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether data of the given size is within the broadcast limit."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config defaults, without overriding keys already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder, which goes at exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    on_cluster = sc.master.partition("[")[0] != "local"
    if not folder:
        if on_cluster:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="corpus-topics-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if on_cluster and folder.startswith("file:"):
        warnings.warn(
            f"{folder} must be mounted at that path on every machine of the cluster"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (tracked_paths := _made.get()) is not None:
        folder = (
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        tracked_paths.append(SharedPath(rows.sparkSession, folder))
    return checkpointed


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the data that `materialize` and `ScratchTable` wrote inside the block.

    The block must write its results elsewhere, since its DataFrames may be unreadable afterwards.
    """
    tracked_paths: list[SharedPath] = []
    token = _made.set(tracked_paths)
    try:
        yield
    finally:
        _made.reset(token)
        for folder in tracked_paths:
            folder.remove()


def release_unused_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so Spark cleans up unused shuffle files before its 30-minute periodic GC."""
    spark.sparkContext._jvm.System.gc()


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent checksum of a DataFrame's rows."""
    return str(
        rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))).first()[0]
    )


class ScratchTable:
    """A temporary Parquet table in the shared folder, for state that each iteration replaces.

    Unlike a checkpoint, it gives the optimizer its actual size instead of an estimate that grows
    with every upstream join.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        path = new_scratch_path(spark, "scratch")
        rows.write.parquet(path)
        self._made = SharedPath(spark, path)
        if (tracked_paths := _made.get()) is not None:
            tracked_paths.append(self._made)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete this table's folder."""
        self._made.remove()
