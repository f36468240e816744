"""Validation and deduplication of the change feed, whose rows may be late, duplicated or invalid.

A change upserts or deletes the text at a path. For each path, the change with the latest
``changed_at`` wins, with ties broken by the highest ``change_id``. Arrival order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.operators.ranking import first_per_group

SAVE = "save"
DELETE = "delete"
VERSION_COLUMNS = ("changed_at", "change_id")


def is_save() -> Column:
    """Return a predicate that is true for save (upsert) changes."""
    return F.col("change_kind") == SAVE


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a path, a timestamp and a known change kind."""
    return changes.filter(_rejection_reason().isNull())


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes with a rejection ``reason``, deduplicated by ``change_id``."""
    rejected = changes.withColumn("reason", _rejection_reason()).dropna(subset="reason")
    return rejected.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each path."""
    newest_first = [F.desc(name) for name in VERSION_COLUMNS]
    return first_per_group(valid_changes(changes), "path", newest_first)


def pending_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest valid change for each path, unless the store is already up to date.

    The store keeps one row per path with its last applied version, including tombstones for deleted
    paths. This makes duplicate and stale changes no-ops.
    """
    version = F.struct(*VERSION_COLUMNS)
    latest = latest_changes(changes)
    applied = stored.filter(F.col("change_id").isNotNull()).select(
        "path", version.alias("stored")
    )
    # An inner join lets Spark broadcast a small feed instead of shuffling the store.
    stale_paths = (
        applied.join(latest, "path").filter(F.col("stored") >= version).select("path")
    )
    return latest.join(stale_paths, "path", "anti")


def saved_texts(changes: DataFrame) -> DataFrame:
    """Convert the saves in deduplicated changes to raw texts, using ``change_id`` as ``doc_id``."""
    return changes.filter(is_save()).select(
        F.col("change_id").alias("doc_id"), "path", "text"
    )


def latest_per_path(rows: DataFrame) -> DataFrame:
    """Deduplicate registry rows by path, keeping the one with the highest ``doc_id``."""
    return first_per_group(rows, "path", [F.desc("doc_id")])


def with_null_version(rows: DataFrame) -> DataFrame:
    """Set the version columns to null, so that any valid change supersedes these rows."""
    null_col = F.lit(None)
    return rows.withColumns(
        {"changed_at": null_col.cast("timestamp"), "change_id": null_col.cast("bigint")}
    )


def _rejection_reason() -> Column:
    kind = F.col("change_kind")
    return (
        F.when(F.col("path").isNull(), "no_path")
        .when(F.col("changed_at").isNull(), "no_time")
        .when(kind.isNull() | ~kind.isin(SAVE, DELETE), "unknown_kind")
    )
