"""Check that stores reach the same state regardless of change feed batching and order."""

import pytest

from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.plans.saved_model import SavedModelTagger
from corpus_topics.plans.stores import RecordStore, TermStatsStore, TextStore
from corpus_topics.queries import records_sql
from corpus_topics.queries.records import index_upsert, tag_changes, update_term_stats
from corpus_topics.sources.archive import Archive, read_table_stream
from corpus_topics.streaming.index_updates import start_index_updates
from tests.support.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def archive(spark, odd_archive):
    return Archive(spark, odd_archive)


def apply_out_of_order_and_replay(store, archive):
    """Apply the change feed out of order, then replay it in full.

    A delete arrives before the save it supersedes, and another save is overwritten by a later one.
    """
    changes_df = archive.table("doc_changes")
    store.apply(changes_df.filter("change_id IN (1, 5, 7, 13)"))
    store.apply(changes_df.filter("change_id NOT IN (1, 5, 7)"))
    store.apply(changes_df)


def test_text_store_handles_out_of_order_and_replayed_changes(spark, archive, tmp_path):
    store = TextStore(spark, str(tmp_path))
    store.initialize(archive.table("doc_texts"))
    apply_out_of_order_and_replay(store, archive)
    store.initialize(archive.table("doc_texts"))
    assert_matches_sql(store.texts(), records_sql.CHANGED_TEXTS_SQL, archive.folder)
    assert_rows_equal(
        store.quarantined().select("change_id", "reason"),
        [(11, "no_path"), (12, "no_time"), (13, "unknown_kind"), (14, "unknown_kind")],
    )


def test_record_store_handles_out_of_order_and_replayed_changes(
    spark, archive, tmp_path
):
    store = RecordStore(spark, str(tmp_path), SavedModelTagger.of_archive(archive))
    store.initialize()
    apply_out_of_order_and_replay(store, archive)
    assert_matches_sql(
        store.records(), records_sql.UPSERTED_RECORDS_SQL, archive.folder
    )


def test_existing_record_store_does_not_resegment_registry(
    spark, archive, tmp_path, monkeypatch
):
    def make_store():
        return RecordStore(spark, str(tmp_path), SavedModelTagger.of_archive(archive))

    make_store().initialize()
    segmented_doc_ids = []
    original_bags = Segmenter.bags

    def spy_bags(segmenter, df):
        segmented_doc_ids.append(sorted(row.doc_id for row in df.collect()))
        return original_bags(segmenter, df)

    monkeypatch.setattr(Segmenter, "bags", spy_bags)
    change_stream = read_table_stream(
        spark, "doc_changes", f"{archive.folder}/doc_changes*"
    )
    start_index_updates(change_stream, make_store()).awaitTermination()
    rerun_df = index_upsert(spark, archive.folder, str(tmp_path))
    assert_matches_sql(rerun_df, records_sql.UPSERTED_RECORDS_SQL, archive.folder)
    assert segmented_doc_ids == [[2, 7, 10]]


def test_tag_changes_reuses_persisted_statistics(spark, archive, tmp_path, monkeypatch):
    tag_changes(spark, archive.folder, str(tmp_path))
    monkeypatch.delattr(SavedModelTagger, "_corpus")
    rerun_df = tag_changes(spark, archive.folder, str(tmp_path))
    assert_matches_sql(rerun_df, records_sql.TAGGED_CHANGES_SQL, archive.folder)


def test_term_stats_store_segments_only_changed_texts(spark, archive, tmp_path):
    segmented_doc_ids = []

    class SpySegmenter(Segmenter):
        def bags(self, df, text="text"):
            segmented_doc_ids.append(sorted(row.doc_id for row in df.collect()))
            return super().bags(df, text)

    store = TermStatsStore(spark, str(tmp_path), SpySegmenter(archive.lexicon()))
    store.initialize(archive.table("doc_texts"))
    apply_out_of_order_and_replay(store, archive)
    assert segmented_doc_ids[1:] == [[1, 7], [2, 10]]

    rerun_df = update_term_stats(spark, archive.folder, str(tmp_path))
    assert_matches_sql(rerun_df, records_sql.UPDATED_TERM_STATS_SQL, archive.folder)
