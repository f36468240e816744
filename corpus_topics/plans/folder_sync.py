"""Sync search records with a folder that has no change feed by diffing successive scans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.config import TaggingConfig
from corpus_topics.operators.corpus import Corpus
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.plans.arrivals import (
    IncrementalTagger,
    KeywordStatistics,
    validate_incremental_config,
)
from corpus_topics.plans.tagging import segment_and_persist
from corpus_topics.runtime import ScratchTable, releasing_intermediates
from corpus_topics.sinks.bulk_files import RECORD_FIELDS
from corpus_topics.sinks.incremental import IncrementalTables, UpsertByKey
from corpus_topics.sinks.snapshots import SnapshotStore, publish
from corpus_topics.sources.extraction import FileFormats, extract_texts
from corpus_topics.sources.folders import file_digests, scan_files
from corpus_topics.topics.model import TopicModel

ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"
UNCHANGED = "unchanged"


def detect_file_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the paths that differ between two scans, with the new ``digest`` and ``file_change``.

    Only content digests are compared, not sizes or timestamps. A file that was readable in only one
    scan counts as changed, and one that was unreadable in both counts as unchanged.
    """
    old = previous.select(
        "path", F.col("digest").alias("old_digest"), F.lit(True).alias("was_there")
    )
    new = current.select("path", "digest", F.lit(True).alias("is_there"))
    change_type = (
        F.when(F.col("was_there").isNull(), ADDED)
        .when(F.col("is_there").isNull(), REMOVED)
        .when(~F.col("digest").eqNullSafe(F.col("old_digest")), CHANGED)
    )
    diff = new.join(old, "path", "full").select(
        "path", "digest", change_type.alias("file_change")
    )
    return diff.dropna(subset="file_change")


@dataclass(frozen=True)
class FolderSync:
    """Maintains a file inventory and its search records, tagged with a fixed topic model.

    Each scan hashes every file, but only paths and digests are shuffled to diff against the last
    scan. Only added and changed files are extracted, segmented and written. Term statistics are
    frozen after the first scan, so a record changes only when its source file does.

    Attributes:
        output: Root folder of the store. Use the same lexicon, model and config on every run.
    """

    spark: SparkSession
    output: str
    lexicon: Lexicon
    model: TopicModel
    config: TaggingConfig = TaggingConfig()
    formats: FileFormats = FileFormats()

    def __post_init__(self) -> None:
        validate_incremental_config(self.config)

    @releasing_intermediates()
    def apply(self, source: str | DataFrame) -> DataFrame:
        """Sync the store with `source` and return each changed ``path`` with its ``file_change``.

        The inventory and records are updated atomically, so an interrupted run is safe to retry. A
        file gets a record if its text has at least one term in the model's vocabulary.

        Args:
            source: A glob of files or folders, or a DataFrame accepted by `extract_texts` with one
                row per path. Files missing from the source are treated as removed.
        """
        files = scan_files(self.spark, source) if isinstance(source, str) else source
        digests = file_digests(files)
        is_first_scan = not self._tables.exists()
        previous = digests.limit(0) if is_first_scan else self.files()
        changes = publish(
            detect_file_changes(previous, digests), f"{self.output}/changes"
        )
        if is_first_scan:
            self._update(changes, files, count_terms=True)
        elif not changes.isEmpty():
            upsert_paths = changes.filter(F.col("file_change") != REMOVED).select(
                "path"
            )
            self._update(
                changes, LookupTable.measure(upsert_paths, "path").join(files, "semi")
            )
        return changes.drop("digest")

    def files(self) -> DataFrame:
        """Return the files from the last scan, with their ``digest`` and extraction ``status``."""
        return self._tables.read("files").filter(F.col("status").isNotNull())

    def records(self) -> DataFrame:
        """Return the current records, with the file path as ``record_id``."""
        active_records = self._tables.read("records").filter(F.col("topic").isNotNull())
        return active_records.withColumnRenamed("path", "record_id")

    def report(self, changes: DataFrame) -> DataFrame:
        """Return each current or newly removed file with its ``file_change`` and record, if any.

        Args:
            changes: The result of the most recent `apply` call.
        """
        paths = self.files().select("path").join(changes, "path", "full")
        records = self.records().withColumnRenamed("record_id", "path")
        return paths.fillna({"file_change": UNCHANGED}).join(records, "path", "left")

    @property
    def _tables(self) -> IncrementalTables:
        merge_strategies = {
            "files": UpsertByKey("path"),
            "records": UpsertByKey("path"),
        }
        return IncrementalTables(self.spark, f"{self.output}/store", merge_strategies)

    def _update(
        self, changes: DataFrame, new_files: DataFrame, count_terms: bool = False
    ) -> None:
        """Upsert one row per change into each table. Removals are written as null tombstones."""
        extracted = extract_texts(new_files, self.formats).select(
            "path", "status", "text"
        )
        extracted = ScratchTable(extracted).rows
        texts = extracted.filter(F.col("status") == "ok").withColumn(
            "doc_id", F.col("path")
        )
        bags = segment_and_persist(
            texts.select("doc_id", "text"), self.lexicon, self.config
        )

        stats_store = SnapshotStore(self.spark, f"{self.output}/statistics")
        if count_terms:
            initial_stats = KeywordStatistics.of(
                Corpus.from_bags(bags), self.model, self.config.keywords
            )
            with stats_store.new() as snapshot:
                initial_stats.save(snapshot)
        statistics = KeywordStatistics.load(stats_store.current())

        tagged = IncrementalTagger(
            self.lexicon, self.model, statistics, self.config
        ).tag(texts, bags)
        records = tagged.select("path", *RECORD_FIELDS)
        self._tables.update(
            files=changes.select("path", "digest").join(
                extracted.drop("text"), "path", "left"
            ),
            records=changes.select("path").join(records, "path", "left"),
        )
