"""Queries that build, update and export keywords and search records using the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.config import TaggingConfig, TitleSettings
from corpus_topics.functions.keywords import join_with_commas
from corpus_topics.functions.titles import (
    BRACKETED_NAME,
    BRACKETED_NOTICE,
    FILE_NAME,
    HANDLING_MARKINGS,
    SUBJECT_LINE,
)
from corpus_topics.operators import records
from corpus_topics.operators.changes import (
    latest_changes,
    rejected_changes,
    saved_texts,
)
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.plans.saved_model import SavedModelTagger
from corpus_topics.plans.stores import RecordStore, TermStatsStore, TextStore
from corpus_topics.runtime import new_scratch_path, materialize, releasing_intermediates
from corpus_topics.sinks.bulk_files import (
    DEFAULT_INDEX,
    RECORD_FIELDS,
    export_bulk_files,
    read_bulk_files,
)
from corpus_topics.sinks.search_server import (
    SearchServer,
    load_index,
    plan_load,
    require_accepted,
)
from corpus_topics.sinks.snapshots import publish
from corpus_topics.sources.archive import Archive

# Omits the two default rules that produce overlong or one-word titles. Brackets are not stripped.
STRICT_TITLES = TitleSettings(
    rules=(BRACKETED_NOTICE, SUBJECT_LINE, BRACKETED_NAME, FILE_NAME),
    noise=HANDLING_MARKINGS,
)


def merge_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each document's top terms and topic terms into up to eight non-overlapping keywords."""
    tags = _tagger(spark, data_dir).tags()
    return tags.select(
        "doc_id", "topic", join_with_commas("keywords").alias("keywords")
    )


def keyword_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's document count, office count and main topic for faceted browsing."""
    tags = _tagger(spark, data_dir, "office").tags()
    return records.keyword_facets(tags, "office").withColumnRenamed(
        "n_distinct", "n_offices"
    )


@releasing_intermediates()
def tag_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: TaggingConfig = TaggingConfig(),
) -> DataFrame:
    """Rebuild and write all records without retraining, e.g. after word lists or rules change."""
    tagged = SavedModelTagger.of_archive(
        Archive(spark, data_dir), config=config
    ).records()
    return publish(tagged, output or new_scratch_path(spark, "records"))


@releasing_intermediates()
def index_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    index: str = DEFAULT_INDEX,
) -> DataFrame:
    """Write each path's latest record to bulk files for a search index, and read them back."""
    output = output or new_scratch_path(spark, "export")
    export_bulk_files(_tagger(spark, data_dir).search_records(), output, index)
    return read_bulk_files(spark, output)


def index_live_load(
    spark: SparkSession,
    data_dir: str,
    host: str,
    port: int = SearchServer.port,
    index: str = DEFAULT_INDEX,
) -> DataFrame:
    """Send each path's latest record to a search server, and fail if any record is rejected."""
    search_records = _tagger(spark, data_dir).search_records()
    return require_accepted(load_index(search_records, SearchServer(host, port), index))


def index_dry_run(
    spark: SparkSession, data_dir: str, index: str = DEFAULT_INDEX
) -> DataFrame:
    """Report the size of each record that `index_live_load` would send, without sending it."""
    return plan_load(_tagger(spark, data_dir).search_records(), index)


def apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the registry's texts, merge the change feed into them, and return the result."""
    archive = Archive(spark, data_dir)
    store = TextStore(spark, output or new_scratch_path(spark, "text-store"))
    store.initialize(archive.table("doc_texts"))
    store.apply(archive.table("doc_changes"))
    return store.texts()


def invalid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated invalid changes with their rejection reasons, for the producer."""
    rejected = rejected_changes(Archive(spark, data_dir).table("doc_changes"))
    return rejected.select("change_id", "path", "change_kind", "reason")


def tag_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tag each path's latest saved text with the saved model and the registry's statistics.

    If `output` is set, the statistics are persisted there and later runs do not read the registry.
    """
    archive = Archive(spark, data_dir)
    latest_saves = materialize(
        saved_texts(latest_changes(archive.table("doc_changes")))
    )
    tagger = SavedModelTagger.of_archive(archive)
    tagged = (tagger.remembering(output) if output else tagger).tag_new(latest_saves)
    change_id = F.col("doc_id").alias("change_id")
    return tagged.select("path", change_id, "title", "keywords", "topic", "rate")


@releasing_intermediates()
def index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the search records, then apply the upserts and deletes from the change feed."""
    archive = Archive(spark, data_dir)
    store_dir = output or new_scratch_path(spark, "record-store")
    store = RecordStore(spark, store_dir, SavedModelTagger.of_archive(archive))
    store.initialize()
    store.apply(archive.table("doc_changes"))
    return store.records()


@releasing_intermediates()
def retitle_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    titles: TitleSettings = STRICT_TITLES,
    index: str = DEFAULT_INDEX,
) -> DataFrame:
    """Apply new title rules to the stored search records, and export those whose title changed.

    `output` is a record store as in `index_upsert`, initialized from the registry only if it is
    new. Bulk files are written to its ``retitled`` subdirectory. Returns all records, each with the
    ``rule_no`` that produced its current title and its ``old_title`` from before this run.
    """
    store_dir = output or new_scratch_path(spark, "record-store")
    store = RecordStore(spark, store_dir, _tagger(spark, data_dir))
    store.initialize()
    retitle_results = store.retitle(titles, f"{store_dir}/retitled", index).drop(
        "title"
    )
    retitled = store.records().join(retitle_results, "record_id")
    return retitled.select(
        "record_id", "document", "rule_no", "old_title", *RECORD_FIELDS[1:]
    )


@releasing_intermediates()
def update_term_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the registry's term statistics, then update them incrementally from the changed paths.

    ``old_df`` is a term's document frequency before any change.
    """
    archive = Archive(spark, data_dir)
    store_dir = output or new_scratch_path(spark, "term-store")
    store = TermStatsStore(spark, store_dir, Segmenter(archive.lexicon()))
    store.initialize(archive.table("doc_texts"))
    store.apply(archive.table("doc_changes"))
    return store.stats()


def _tagger(spark: SparkSession, data_dir: str, *columns: str) -> SavedModelTagger:
    return SavedModelTagger.of_archive(Archive(spark, data_dir), *columns)
