"""Check that streaming jobs match batch results across micro-batches, restarts and replays."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.plans.saved_model import SavedModelTagger
from corpus_topics.plans.stores import RecordStore
from corpus_topics.queries.frequencies_sql import TERM_STATS_SQL
from corpus_topics.queries.records_sql import UPSERTED_RECORDS_SQL
from corpus_topics.sinks.incremental import IncrementalTables
from corpus_topics.sources.archive import Archive, read_table_stream
from corpus_topics.sources.folders import read_file_stream
from corpus_topics.streaming import term_stats
from corpus_topics.streaming.daily_topics import read_daily_topics, start_daily_topics
from corpus_topics.streaming.daily_topics_sql import DAILY_TOPICS_SQL
from corpus_topics.streaming.index_updates import start_index_updates
from corpus_topics.streaming.ingest import (
    read_ingested,
    start_ingest,
    extract_titles_and_content,
)
from corpus_topics.streaming.term_stats import read_term_stats, start_term_stats
from corpus_topics.topics.inference import TopicInference
from tests.support.archives import make_arrow_table, build_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
)


class MicroBatchFeeder:
    """Splits an edge-case table round-robin so adjacent rows land in different micro-batches."""

    def __init__(self, spark, table, tmp_path):
        self.spark = spark
        self.table = table
        self.inbox = tmp_path / "inbox"
        self.inbox.mkdir()

    def deliver(self, *batch_indices):
        for batch_index in batch_indices:
            batch = make_arrow_table(
                self.table, build_edge_case_tables()[self.table][batch_index::3]
            )
            pq.write_table(batch, self.inbox / f"{batch_index}.parquet")
        return read_table_stream(
            self.spark, self.table, str(self.inbox), files_per_batch=1
        )


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Return a runner that crashes a streaming job and then restarts it.

    The crash happens after the second micro-batch is written but before Spark commits it.
    """

    def run(feeder, start_query):
        start_query(feeder.deliver(2)).awaitTermination()
        original_update = IncrementalTables.update

        def update_then_fail(*args, **kwargs):
            original_update(*args, **kwargs)
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(IncrementalTables, "update", update_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                start_query(feeder.deliver(1)).awaitTermination()
        start_query(feeder.deliver(0)).awaitTermination()

    return run


def test_term_stats_match_batch_result_after_crash(
    spark, odd_archive, tmp_path, run_with_a_crash
):
    output_dir = str(tmp_path / "out")
    assert read_term_stats(spark, output_dir).isEmpty()
    feeder = MicroBatchFeeder(spark, "doc_tokens", tmp_path)
    run_with_a_crash(feeder, lambda tokens: start_term_stats(tokens, output_dir))
    assert_matches_sql(read_term_stats(spark, output_dir), TERM_STATS_SQL, odd_archive)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_term_stats_deduplicate_doc_term_pairs_without_state_store(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(term_stats, "MAX_BROADCAST_DOCUMENTS", broadcast_limit)
    batches = [
        [(1, 0, "tax"), (1, 1, "tax"), (5, 0, "tax"), (9, 0, "fee"), (None, 0, "fee")],
        [(7, 0, "x")],
        [(1, 2, "tax"), (1, 3, "fee"), (9, 1, "fee"), (9, 2, "tax"), (None, 1, "fee")],
    ]
    feeder = MicroBatchFeeder(spark, "doc_tokens", tmp_path)
    output_dir = str(tmp_path / "out")
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table("doc_tokens", rows),
            feeder.inbox / f"{batch_index}.parquet",
        )
        query = start_term_stats(feeder.deliver(), output_dir)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    assert_rows_equal(
        read_term_stats(spark, output_dir), [("fee", 5, 3), ("tax", 5, 3)]
    )


def test_daily_topics_match_batch_result_after_crash(
    spark, odd_archive, tmp_path, run_with_a_crash
):
    archive = Archive(spark, odd_archive)
    output_dir = str(tmp_path / "out")
    components = Segmenter(archive.lexicon()), TopicInference(archive.saved_model())
    feeder = MicroBatchFeeder(spark, "doc_changes", tmp_path)
    run_with_a_crash(
        feeder, lambda changes: start_daily_topics(changes, *components, output_dir)
    )
    assert_matches_sql(
        read_daily_topics(spark, output_dir), DAILY_TOPICS_SQL, odd_archive
    )


def test_index_updates_match_batch_result_after_crash(
    spark, odd_archive, tmp_path, run_with_a_crash
):
    tagger = SavedModelTagger.of_archive(Archive(spark, odd_archive))
    store = RecordStore(spark, str(tmp_path / "out"), tagger)
    feeder = MicroBatchFeeder(spark, "doc_changes", tmp_path)
    run_with_a_crash(feeder, lambda changes: start_index_updates(changes, store))
    assert_matches_sql(store.records(), UPSERTED_RECORDS_SQL, odd_archive)


def test_ingest_processes_files_exactly_once_and_ignores_uncommitted_output(
    spark, odd_archive, tmp_path
):
    feeder = MicroBatchFeeder(spark, "source_files", tmp_path)
    output_dir = tmp_path / "out"
    start_ingest(feeder.deliver(0, 1), str(output_dir)).awaitTermination()
    part_file = max((output_dir / "files").glob("part-*"), key=os.path.getsize)
    shutil.copy(part_file, output_dir / "files" / "part-of-a-lost-task.parquet")
    start_ingest(feeder.deliver(2), str(output_dir)).awaitTermination()

    ingested_rows = collect_sorted_rows(read_ingested(spark, str(output_dir)))
    assert ingested_rows == collect_sorted_rows(
        extract_titles_and_content(Archive(spark, odd_archive).table("source_files"))
    )
    assert (
        "file:/archive/b.d/letter.docx",
        "ok",
        "关于预算的函",
        "关于预算的函 预算会议 ",
    ) in ingested_rows
    assert all(row[2:] == ("", "") for row in ingested_rows if row[1] != "ok")


def test_file_stream_ingests_late_files_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "new.txt").write_text("new file")
    query = start_ingest(
        read_file_stream(spark, str(input_dir)), output_dir, interval="1 second"
    )
    try:
        query.processAllAvailable()
        old_file = tmp_path / "old.txt"
        old_file.write_text("old file")
        os.utime(old_file, (86_400, 86_400))
        os.link(old_file, input_dir / old_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        read_ingested(spark, output_dir).select("title"), [("new ",), ("old ",)]
    )
