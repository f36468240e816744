"""Merge-on-read tables whose write cost scales with the update size, not the table size.

Each update is written as its own small snapshot, or layer, and reads merge the layers. When there
are too many, the newest are compacted into one. A layer is included in a compaction only once the
newer layers total half its size, so each row is rewritten a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.filesystem import SharedPath
from corpus_topics.operators.ranking import first_per_group
from corpus_topics.sinks.snapshots import SnapshotStore, Snapshot


class MergeStrategy(Protocol):
    """A strategy for merging updates into a table's existing rows."""

    def __call__(self, base: DataFrame, updates: Sequence[DataFrame]) -> DataFrame:
        """Return `base` with one or more updates applied. Updates are ordered oldest first."""


@dataclass(frozen=True)
class UpsertByKey:
    """Upsert rows, keeping the latest row per key. Keys must be unique within each update."""

    key: str

    def __call__(self, base: DataFrame, updates: Sequence[DataFrame]) -> DataFrame:
        versioned = [df.withColumn("_update", F.lit(i)) for i, df in enumerate(updates)]
        all_updates = reduce(DataFrame.unionByName, versioned)
        latest = first_per_group(all_updates, self.key, [F.desc("_update")]).drop(
            "_update"
        )
        return base.join(all_updates, self.key, "anti").unionByName(latest)


@dataclass(frozen=True)
class SumByKey:
    """Sum the count columns by key, dropping rows whose counts are all zero."""

    keys: tuple[str, ...]

    def __call__(self, base: DataFrame, updates: Sequence[DataFrame]) -> DataFrame:
        count_cols = [name for name in base.columns if name not in self.keys]
        combined = reduce(DataFrame.unionByName, updates, base)
        totals = combined.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        return totals.filter(sum(F.abs(name) for name in count_cols) > 0)


def append(base: DataFrame, updates: Sequence[DataFrame]) -> DataFrame:
    """Union the updates with `base`. This is the merge strategy for append-only tables."""
    return reduce(DataFrame.unionByName, updates, base)


@dataclass(frozen=True)
class IncrementalTables:
    """A group of tables in one folder that are updated together atomically.

    Attributes:
        merges: The merge strategy for each table, keyed by table name.
        max_layers: The maximum number of layers that a read has to merge.
        prune: Delete layers written by this instance one update after they are compacted, which
            gives in-flight readers time to finish. Nothing else is ever deleted.
    """

    spark: SparkSession
    folder: str
    merges: Mapping[str, MergeStrategy]
    max_layers: int = 16
    prune: bool = False
    _written: dict[str, SharedPath] = field(
        default_factory=dict, init=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._output.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as happens when Spark replays it."""
        latest = self._output.latest()
        return latest is not None and batch_id <= latest.notes["batch_id"]

    def read(self, name: str) -> DataFrame:
        """Read a table's current state. Later updates do not affect the returned DataFrame."""
        layers = self._layers(self._output.current())
        return self._merged(name, [layer.read(name) for layer in layers])

    def update(self, batch_id: int = -1, **updates: DataFrame) -> None:
        """Atomically apply an update to every table. The first update creates the tables."""
        latest = self._output.latest()
        retained, to_compact = self._split(self._layers(latest) if latest else [])
        if self.prune:
            for name in self._written.keys() - {
                layer.name for layer in (*retained, *to_compact)
            }:
                self._written.pop(name).remove()
        metadata = {
            "beneath": [layer.name for layer in retained],
            "batch_id": max(batch_id, latest.notes["batch_id"]) if latest else batch_id,
        }
        with self._output.new(**metadata) as snapshot:
            for name in self.merges:
                layer_dfs = [layer.read(name) for layer in to_compact]
                snapshot.write(name, self._merged(name, [*layer_dfs, updates[name]]))
            snapshot_path = SharedPath(self.spark, snapshot.path)
            snapshot.notes["n_bytes"] = snapshot_path.total_bytes()
        if self.prune:
            self._written[snapshot.name] = snapshot_path

    def superseded(self) -> list[str]:
        """Return the paths of committed layers that are no longer referenced, from any writer."""
        active_names = {layer.name for layer in self._layers(self._output.current())}
        return [
            layer.path
            for layer in self._output.history()
            if layer.name not in active_names
        ]

    @property
    def _output(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.folder)

    def _layers(self, head: Snapshot) -> list[Snapshot]:
        """Return the active layers, oldest first. No other snapshots are ever read again."""
        return [*map(self._output.open, head.notes["beneath"]), head]

    def _split(self, layers: list[Snapshot]) -> tuple[list[Snapshot], list[Snapshot]]:
        """Split layers into those to retain and those to compact into the next update."""
        split_index = len(layers)
        sizes = [layer.notes["n_bytes"] for layer in layers]
        if split_index >= self.max_layers:
            split_index -= 1
            while split_index > 0 and sizes[split_index - 1] <= 2 * sum(
                sizes[split_index:]
            ):
                split_index -= 1
        return layers[:split_index], layers[split_index:]

    def _merged(self, name: str, layers: Sequence[DataFrame]) -> DataFrame:
        base, *updates = layers
        return (
            self.merges[name](base, updates).select(base.columns) if updates else base
        )
