"""Versioned outputs with atomic commits.

Each write goes to a new numbered subfolder and is committed by writing a small manifest. Readers
use the highest committed version, so a rerun replaces an output without ever exposing missing or
inconsistent data, and partial output from an interrupted run is never read. Each output supports
only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from corpus_topics.filesystem import SharedPath

MANIFEST = "_manifest.json"
DEFAULT_TABLE = "rows"


@dataclass(frozen=True)
class Snapshot:
    """A set of tables committed together, such as a model's term and document tables.

    Attributes:
        notes: Arbitrary JSON-serializable metadata recorded by the writer.
        id: A unique ID that distinguishes this snapshot even from a later one at the same path.
    """

    spark: SparkSession
    path: str
    notes: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def name(self) -> str:
        """The name of the snapshot's folder within its store."""
        return self.path.rpartition("/")[2]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        df.write.parquet(self.table_path(name))
        self.schemas[name] = df.schema.jsonValue()
        return self.read(name)

    def read(self, name: str = DEFAULT_TABLE) -> DataFrame:
        """Read a table using the schema it was written with."""
        return self.spark.read.schema(self.schema(name)).parquet(self.table_path(name))

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self.schemas[name])

    def table_path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.path}/{name}"


@dataclass(frozen=True)
class SnapshotStore:
    """A folder of versioned snapshots."""

    spark: SparkSession
    folder: str

    def history(self) -> Iterator[Snapshot]:
        """Yield the committed snapshots, newest first."""
        for name in map(_format_snapshot_name, sorted(self._numbers(), reverse=True)):
            if self._manifest(name).exists():
                yield self.open(name)

    def open(self, name: str) -> Snapshot:
        """Open a committed snapshot by name."""
        manifest = json.loads(self._manifest(name).read_text())
        return Snapshot(self.spark, f"{self.folder}/{name}", **manifest)

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        return next(self.history(), None)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or raise `FileNotFoundError` if there is none."""
        if (snapshot := self.latest()) is None:
            raise FileNotFoundError(f"{self.folder} holds no finished output")
        return snapshot

    @contextmanager
    def new(self, **notes: Any) -> Iterator[Snapshot]:
        """Yield a new snapshot to write to, and commit it if the block exits without an error."""
        name = _format_snapshot_name(max(self._numbers(), default=0) + 1)
        snapshot = Snapshot(self.spark, f"{self.folder}/{name}", notes)
        yield snapshot
        manifest = {
            "id": snapshot.id,
            "notes": snapshot.notes,
            "schemas": snapshot.schemas,
        }
        self._manifest(name).create_text(json.dumps(manifest))

    def _numbers(self) -> list[int]:
        names = SharedPath(self.spark, self.folder).child_names()
        return [int(name[1:]) for name in names if re.fullmatch("v[0-9]{6,}", name)]

    def _manifest(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{name}/{MANIFEST}")


def _format_snapshot_name(number: int) -> str:
    return f"v{number:06d}"


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Commit `df` as a table's current version and return a DataFrame that reads it back."""
    with SnapshotStore(df.sparkSession, folder).new() as snapshot:
        return snapshot.write(DEFAULT_TABLE, df)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of a table written by `publish`."""
    return SnapshotStore(spark, folder).current().read()
