"""Persistent tables maintained incrementally from the change feed.

Each store tracks the version of the last change applied to each path, including deletes. Applying
a feed is therefore idempotent and order-independent, and only changed paths are reprocessed.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.config import TitleSettings
from corpus_topics.operators.changes import (
    VERSION_COLUMNS,
    with_null_version,
    is_save,
    latest_per_path,
    pending_changes,
    rejected_changes,
    saved_texts,
)
from corpus_topics.operators.corpus import BAG_COLUMNS, unpack_bags
from corpus_topics.operators.documents import drop_empty, with_titles
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.operators.weights import idf
from corpus_topics.plans.saved_model import SavedModelTagger
from corpus_topics.runtime import materialize, releasing_intermediates
from corpus_topics.sinks.bulk_files import (
    DEFAULT_INDEX,
    RECORD_FIELDS,
    write_bulk_files,
)
from corpus_topics.sinks.incremental import SumByKey, IncrementalTables, UpsertByKey
from corpus_topics.sinks.snapshots import SnapshotStore

# Stored bags are clustered by path hash so that a feed reads only the buckets for its paths.
NUM_PATH_BUCKETS = 2**14


class TextStore:
    """Stores the current raw text for each path and quarantines invalid changes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._texts = IncrementalTables(
            spark, f"{folder}/texts", {"texts": UpsertByKey("path")}
        )
        self._quarantine = IncrementalTables(
            spark, f"{folder}/quarantine", {"changes": UpsertByKey("change_id")}
        )

    def initialize(self, registry: DataFrame) -> None:
        """Bootstrap from the latest registry row per path, unless the store already exists."""
        if not self._texts.exists():
            texts = with_null_version(
                latest_per_path(registry.select("path", "doc_id", "text"))
            )
            self._texts.update(texts=texts.withColumn("deleted", F.lit(False)))

    def apply(self, changes: DataFrame) -> None:
        """Merge valid changes into the texts table and quarantine invalid ones."""
        self._quarantine.update(changes=rejected_changes(changes))
        updates = pending_changes(changes, self._texts.read("texts")).select(
            "path",
            F.lit(None).cast("bigint").alias("doc_id"),
            F.when(is_save(), F.col("text")).alias("text"),
            *VERSION_COLUMNS,
            (~is_save()).alias("deleted"),
        )
        self._texts.update(texts=updates)

    def texts(self) -> DataFrame:
        """Return the text of each non-deleted path, with its source ``doc_id`` or ``change_id``."""
        active_texts = self._texts.read("texts").filter(~F.col("deleted"))
        return active_texts.select("path", "doc_id", "change_id", "text")

    def quarantined(self) -> DataFrame:
        """Return all invalid changes seen so far, deduplicated, with their ``reason``."""
        return self._quarantine.read("changes")


class RecordStore:
    """Stores the current search record for each path.

    Registry statistics are persisted alongside the records, so the registry is read only during
    initialization. Later runs and stream restarts process only the changes.

    Args:
        prune: See `IncrementalTables`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tagger: SavedModelTagger,
        prune: bool = False,
    ) -> None:
        self.folder = folder
        self._tables = IncrementalTables(
            spark, folder, {"records": UpsertByKey("path")}, prune=prune
        )
        self._statistics_folder = f"{folder}/statistics"
        self._tagger = tagger

    @releasing_intermediates()
    def initialize(self) -> None:
        """Bootstrap from the tagger's registry records, unless the store already exists."""
        # Use a copy so that the caller's tagger does not cache intermediates released on exit.
        tagger = replace(self._tagger)
        tagger.remembering(self._statistics_folder)
        if not self._tables.exists():
            records = tagger.search_records().withColumnRenamed("record_id", "path")
            self._tables.update(records=with_null_version(records))

    @releasing_intermediates()
    def apply(self, changes: DataFrame) -> None:
        """Tag and upsert saved texts. A delete, or a save with no usable term, removes the record."""
        pending = materialize(pending_changes(changes, self._tables.read("records")))
        if not pending.isEmpty():
            tagged = self._change_tagger.tag_new(saved_texts(pending)).drop("doc_id")
            self._tables.update(records=_with_versions(tagged, pending))

    @releasing_intermediates()
    def retitle(
        self, settings: TitleSettings, export_dir: str, index: str = DEFAULT_INDEX
    ) -> DataFrame:
        """Recompute all titles from the stored fields and rewrite only the records that change.

        Changed records are also published as the current bulk files in `export_dir`. The export
        runs first, so an interruption cannot leave an unexported title in the store. Later changes
        still use the tagger's title rules.

        Returns:
            Each ``record_id`` with the matching ``rule_no``, its ``old_title`` and new ``title``.
        """
        stored_records = self._existing().withColumn("record_id", F.col("path"))
        with_old_titles = stored_records.withColumnRenamed("title", "old_title")
        retitled = with_titles(with_old_titles, settings.rules, settings.noise)
        with SnapshotStore(stored_records.sparkSession, export_dir).new() as snapshot:
            title_report = retitled.select("record_id", "rule_no", "old_title", "title")
            title_report = snapshot.write("titles", title_report)
            title_changes = title_report.filter(F.col("title") != F.col("old_title"))
            new_titles = LookupTable.measure(
                title_changes.select("record_id", "title"), "record_id"
            )
            updated_records = materialize(new_titles.join(stored_records.drop("title")))
            write_bulk_files(updated_records, snapshot, index)
        if new_titles.n_rows:
            self._tables.update(records=updated_records.drop("record_id"))
        return title_report

    def records(self) -> DataFrame:
        """Return the current records, with the path as ``record_id``."""
        return self._existing().select(F.col("path").alias("record_id"), *RECORD_FIELDS)

    def _existing(self) -> DataFrame:
        return self._tables.read("records").filter(F.col("topic").isNotNull())

    @cached_property
    def _change_tagger(self) -> SavedModelTagger:
        return replace(self._tagger).remembering(self._statistics_folder)


class TermStatsStore:
    """Maintains term counts and document frequencies for the current texts.

    Each path's bag of words is stored so that a change can subtract the old counts and add the new
    ones. Only new texts are segmented.
    """

    def __init__(self, spark: SparkSession, folder: str, segmenter: Segmenter) -> None:
        merge_strategies = {
            "bags": UpsertByKey("path"),
            "terms": SumByKey(("term",)),
            "corpus": SumByKey(()),
        }
        self._tables = IncrementalTables(spark, folder, merge_strategies)
        self._segmenter = segmenter

    @releasing_intermediates()
    def initialize(self, registry: DataFrame) -> None:
        """Bootstrap from the latest registry row per path, unless the store already exists."""
        if not self._tables.exists():
            bags = self._bags(
                latest_per_path(registry.select("doc_id", "path", "text"))
            )
            self._update(
                with_null_version(bags), bags.withColumn("sign", F.lit(1)), initial=True
            )

    @releasing_intermediates()
    def apply(self, changes: DataFrame) -> None:
        """Replace each changed path's contribution to the statistics."""
        bucket_ids = ", ".join(
            str(row[0]) for row in changes.select(_path_bucket()).distinct().collect()
        )
        stored_bags = self._tables.read("bags").filter(
            f"slot IN ({bucket_ids or 'NULL'})"
        )
        pending = materialize(pending_changes(changes, stored_bags))
        if not pending.isEmpty():
            new_bags = self._bags(saved_texts(pending))
            old_bags = stored_bags.filter(F.col("terms").isNotNull()).join(
                pending, "path", "semi"
            )
            deltas = new_bags.withColumn("sign", F.lit(1)).unionByName(
                materialize(old_bags.select(*new_bags.columns, F.lit(-1).alias("sign")))
            )
            self._update(_with_versions(new_bags, pending), deltas, initial=False)

    def stats(self) -> DataFrame:
        """Return ``n``, ``df``, ``old_df`` (at initialization) and ``idf`` for each current term."""
        n_docs = self._tables.read("corpus").agg(F.sum("n_docs")).first()[0] or 0
        current_terms = self._tables.read("terms").filter(F.col("df") > 0)
        return current_terms.withColumn("idf", idf(F.col("df"), n_docs))

    def _bags(self, texts: DataFrame) -> DataFrame:
        return materialize(
            self._segmenter.bags(drop_empty(texts)).select("path", *BAG_COLUMNS)
        )

    def _update(self, bags: DataFrame, deltas: DataFrame, initial: bool) -> None:
        """Upsert `bags`, and add or subtract each bag in `deltas` according to its ``sign``."""
        sign = F.col("sign")
        term_deltas = (
            unpack_bags(deltas)
            .groupBy("term")
            .agg(
                F.sum(sign * F.col("tf")).alias("n"),
                F.sum(sign).alias("df"),
                F.count_if(F.lit(initial)).alias("old_df"),
            )
        )
        bucketed = bags.withColumn("slot", _path_bucket())
        bags = bucketed.repartitionByRange("slot").sortWithinPartitions("slot")
        self._tables.update(
            bags=bags, terms=term_deltas, corpus=deltas.agg(F.sum(sign).alias("n_docs"))
        )


def _path_bucket() -> Column:
    return F.pmod(F.hash("path"), F.lit(NUM_PATH_BUCKETS))


def _with_versions(results: DataFrame, pending: DataFrame) -> DataFrame:
    """Return one versioned row per pending change, with nulls where its path has no result."""
    return pending.select("path", *VERSION_COLUMNS).join(results, "path", "left")
