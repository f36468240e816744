"""Tests for incrementally syncing records with a folder of synthetic files."""

import os

from corpus_topics import cli
from corpus_topics.plans import folder_sync
from corpus_topics.plans.folder_sync import FolderSync, detect_file_changes
from corpus_topics.sinks.snapshots import SnapshotStore
from corpus_topics.sources.archive import Archive
from corpus_topics.sources.extraction import extract_texts
from corpus_topics.sources.word_files import read_lexicon_files
from tests.support.compare import assert_rows_equal


def collect_by_filename(df):
    return {path.rpartition("/")[2]: value for path, value in df.collect()}


def test_change_detection_uses_null_safe_digest_comparison(spark):
    previous = {
        "same": "1",
        "edited": "1",
        "lost": "1",
        "found": None,
        "barred": None,
        "gone": None,
    }
    current = {
        "same": "1",
        "edited": "2",
        "lost": None,
        "found": "1",
        "barred": None,
        "new": None,
    }
    schema = "path string, digest string"
    scan_dfs = [
        spark.createDataFrame(list(scan.items()), schema)
        for scan in (previous, current)
    ]
    changed = [(path, "changed") for path in ("edited", "lost", "found")]
    expected = [("new", "added"), ("gone", "removed"), *changed]
    assert_rows_equal(detect_file_changes(*scan_dfs).drop("digest"), expected)


def test_rescan_extracts_and_rewrites_only_changed_files(
    spark, odd_archive, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()
    texts = {
        "same.txt": "税务 ",
        "edited.txt": "发票 ",
        "emptied.txt": "预算 ",
        "gone.txt": "税务 ",
    }
    for name, text in {**texts, "broken.docx": "PK"}.items():
        (input_dir / name).write_text(text, encoding="gbk")
    (tmp_path / "lexicon").write_text("税务 n\n发票 n\n预算 n\n", encoding="utf-8")
    with SnapshotStore(spark, f"{tmp_path}/model").new() as snapshot:
        model = Archive(spark, odd_archive).saved_model().save(snapshot)
    paths = {
        "--input": "in",
        "--lexicon": "lexicon",
        "--model": "model",
        "--output": "out",
    }
    cli.main(
        [
            "sync-folder",
            *(f"{option}={tmp_path / name}" for option, name in paths.items()),
        ]
    )
    sync = FolderSync(
        spark, output_dir, read_lexicon_files(spark, f"{tmp_path}/lexicon"), model
    )
    assert collect_by_filename(sync.records().select("record_id", "title")) == texts

    # This edit preserves the file's size and modification time.
    original_stat = (input_dir / "edited.txt").stat()
    (input_dir / "edited.txt").write_text("预算 ", encoding="gbk")
    os.utime(
        input_dir / "edited.txt",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    (input_dir / "emptied.txt").write_text("")
    (input_dir / "gone.txt").unlink()
    (input_dir / "new.txt").write_text("发票 ", encoding="gbk")
    extracted_filenames = []

    def spy_extract_texts(files_df, formats):
        extracted_filenames.extend(
            collect_by_filename(files_df.select("path", "size_bytes"))
        )
        return extract_texts(files_df, formats)

    monkeypatch.setattr(folder_sync, "extract_texts", spy_extract_texts)
    assert collect_by_filename(sync.apply(str(input_dir))) == {
        "edited.txt": "changed",
        "emptied.txt": "changed",
        "gone.txt": "removed",
        "new.txt": "added",
    }
    assert sorted(extracted_filenames) == ["edited.txt", "emptied.txt", "new.txt"]
    expected_titles = {"same.txt": "税务 ", "edited.txt": "预算 ", "new.txt": "发票 "}
    assert (
        collect_by_filename(sync.records().select("record_id", "title"))
        == expected_titles
    )
    assert SnapshotStore(spark, f"{output_dir}/statistics").current().notes[
        "n_docs"
    ] == len(texts)

    last_snapshot_id = SnapshotStore(spark, f"{output_dir}/store").current().id
    assert sync.apply(str(input_dir)).isEmpty()
    assert SnapshotStore(spark, f"{output_dir}/store").current().id == last_snapshot_id
