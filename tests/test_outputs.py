"""Tests for snapshots and incrementally updated tables."""

import pytest
from pyspark.sql import functions as F

from corpus_topics.sinks.incremental import SumByKey, IncrementalTables, UpsertByKey
from corpus_topics.sinks.snapshots import (
    DEFAULT_TABLE,
    SnapshotStore,
    publish,
    read_published,
)
from tests.support.compare import assert_rows_equal


def test_republishing_replaces_table_and_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    first_df = publish(spark.range(1), str(tmp_path))
    publish(spark.range(5, 7), str(tmp_path))
    assert_rows_equal(read_published(spark, str(tmp_path)), [(5,), (6,)])
    assert_rows_equal(first_df, [(0,)])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_uncommitted_snapshot_is_never_read(spark, tmp_path):
    def write_without_commit():
        with pytest.raises(InterruptedError), SnapshotStore(
            spark, str(tmp_path)
        ).new() as snapshot:
            snapshot.write(DEFAULT_TABLE, spark.range(9, 10))
            raise InterruptedError

    write_without_commit()
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    write_without_commit()
    assert_rows_equal(read_published(spark, str(tmp_path)), [(0,)])


def test_reads_are_consistent_before_and_after_compaction(spark, tmp_path):
    merge_strategies = {"latest": UpsertByKey("key"), "sums": SumByKey(("key",))}
    tables = IncrementalTables(spark, str(tmp_path), merge_strategies, max_layers=3)
    expected_latest, expected_sums = {}, {}
    for batch_id, update in enumerate(
        [{"a": 1, "b": 2}, {"a": 5}, {"a": -6}, {"c": 3}, {"b": 4}]
    ):
        assert not tables.has_batch(batch_id)
        batch_df = spark.createDataFrame(update.items(), "key string, n long").coalesce(
            1
        )
        tables.update(batch_id, latest=batch_df, sums=batch_df)
        expected_latest |= update
        expected_sums |= {
            key: expected_sums.get(key, 0) + n for key, n in update.items()
        }
        assert tables.has_batch(batch_id)
        assert_rows_equal(tables.read("latest"), expected_latest.items())
        assert_rows_equal(
            tables.read("sums"), [(key, n) for key, n in expected_sums.items() if n]
        )


def test_small_updates_are_compacted_without_rewriting_large_base_layer(
    spark, tmp_path
):
    tables = IncrementalTables(
        spark, str(tmp_path), {"rows": UpsertByKey("id")}, max_layers=2
    )
    for version, n_rows in enumerate([20_000, 2, 1]):
        tables.update(
            rows=spark.range(0, n_rows, 1, 1).withColumn("version", F.lit(version))
        )
    assert SnapshotStore(spark, str(tmp_path)).current().notes["beneath"] == ["v000001"]
    assert_rows_equal(
        tables.read("rows").groupBy("version").count(), [(0, 19_998), (1, 1), (2, 1)]
    )


def test_pruning_removes_only_superseded_layers_of_the_same_run(spark, tmp_path):
    def open_tables(prune):
        return IncrementalTables(spark, str(tmp_path), {"rows": SumByKey(())}, 1, prune)

    increment_df = spark.range(1, 2, 1, 1)
    open_tables(prune=True).update(rows=increment_df)
    tables = open_tables(prune=True)
    for _ in range(4):
        tables.update(rows=increment_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000004",
        "v000005",
    ]
    assert tables.superseded() == [f"{tmp_path}/v000004", f"{tmp_path}/v000001"]
    assert_rows_equal(tables.read("rows"), [(5,)])
