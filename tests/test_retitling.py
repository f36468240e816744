"""Tests for applying new title rules to stored records. All paths and texts are synthetic."""

import pytest

from corpus_topics import cli
from corpus_topics.functions.titles import FILE_NAME
from corpus_topics.operators.documents import with_titles
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.queries.records import index_upsert, retitle_records
from corpus_topics.sinks.bulk_files import read_bulk_files
from corpus_topics.sinks.snapshots import SnapshotStore, read_published
from tests.support.compare import assert_rows_equal, collect_sorted_rows


def test_file_name_rule_requires_directory_and_extension(spark):
    expected = [
        ("/a/预算.v2.docx", 1, "预算.v2"),
        ("/a/..txt", 1, "."),
        ("/a/two\nlines.txt", 1, "two\nlines"),
        ("/a/.txt", 0, ""),
        ("/a.d/plain", 0, ""),
        ("/a/b.txt\n", 0, ""),
        ("/a/b.文本", 0, ""),
        ("loose.txt", 0, ""),
    ]
    paths_df = spark.createDataFrame([row[:1] for row in expected], "document string")
    assert_rows_equal(with_titles(paths_df, [FILE_NAME]), expected)


@pytest.mark.usefixtures("either_strategy")
def test_only_changed_titles_are_rewritten_and_exported(
    spark, odd_archive, tmp_path, monkeypatch
):
    store_dir = str(tmp_path)
    original_df = index_upsert(spark, odd_archive, store_dir)
    monkeypatch.delattr(Segmenter, "bags")

    result = retitle_records(spark, odd_archive, store_dir)
    reverted_df = result.withColumn("title", result.old_title).select(
        original_df.columns
    )
    assert collect_sorted_rows(reverted_df) == collect_sorted_rows(original_df)
    changed_rows = collect_sorted_rows(
        result.filter("title <> old_title").select(original_df.columns)
    )
    assert 0 < len(changed_rows) < original_df.count()
    assert (
        collect_sorted_rows(read_bulk_files(spark, f"{store_dir}/retitled"))
        == changed_rows
    )
    latest_snapshot = SnapshotStore(spark, store_dir).current()
    assert latest_snapshot.read("records").count() == len(changed_rows)

    retitled_rows = collect_sorted_rows(result.select(original_df.columns))
    assert (
        collect_sorted_rows(
            retitle_records(spark, odd_archive, store_dir).select(original_df.columns)
        )
        == retitled_rows
    )
    assert read_bulk_files(spark, f"{store_dir}/retitled").isEmpty()
    # Record versions are preserved, so replaying the change feed does not restore old titles.
    assert (
        collect_sorted_rows(index_upsert(spark, odd_archive, store_dir))
        == retitled_rows
    )
    assert SnapshotStore(spark, store_dir).current().id == latest_snapshot.id


def test_empty_registry_returns_no_records(spark, empty_archive):
    assert retitle_records(spark, empty_archive).isEmpty()


def test_cli_can_override_all_title_rules(spark, odd_archive, tmp_path):
    title_args = ["--no-built-in-titles", "--title-rule=(?s)..", "--title-noise=预"]
    path_args = [f"--tables={odd_archive}", f"--output={tmp_path}"]
    cli.main(["query", "retitle_records", *path_args, *title_args])
    records = read_published(spark, f"{tmp_path}/result").collect()
    assert records and all(
        row.title == row.content[:2].replace("预", "") for row in records
    )
