"""Resumable end-to-end pipeline that turns a folder of files into search records."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.config import DEFAULT_NUM_BUCKETS, KeywordSettings, TaggingConfig
from corpus_topics.operators.corpus import (
    Corpus,
    suggest_stop_words,
    count_kept_and_dropped,
    term_totals,
)
from corpus_topics.operators.documents import prepare
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.ranking import number_rows
from corpus_topics.operators.records import build_records
from corpus_topics.operators.vocabulary import select_vocabulary, vectorize_corpus
from corpus_topics.plans.tagging import RECORD_COLUMNS, segment, tag_corpus
from corpus_topics.plans.training import TrainingSet
from corpus_topics.runtime import fingerprint, releasing_intermediates
from corpus_topics.sinks.bulk_files import DEFAULT_INDEX, write_bulk_files
from corpus_topics.sinks.snapshots import SnapshotStore, Snapshot
from corpus_topics.sources.extraction import (
    FileFormats,
    extract_texts,
    build_loss_report,
)
from corpus_topics.sources.folders import scan_files
from corpus_topics.topics.inspection import labels, topic_term_lists
from corpus_topics.topics.model import TopicModel

# Score document terms with feature hashing to keep the IDF table at a fixed size.
FOLDER_CONFIG = TaggingConfig(keywords=KeywordSettings(hash_width=DEFAULT_NUM_BUCKETS))
STOP_LIST_FOLDER = "list"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderPipeline:
    """A staged tagging pipeline. Each method runs one stage after its upstream dependencies.

    Each stage writes a snapshot to a subfolder of `output` and records its inputs and settings in
    the snapshot metadata. A completed stage with matching metadata is reused, so an interrupted run
    resumes, rerunning a completed one is a no-op, and a change recomputes only dependent stages.

    Attributes:
        source: A glob of files or folders, or a DataFrame accepted by `extract_texts`. Changes are
            detected by file size and modification time, and for a DataFrame also by content.
        documents_per_part: Number of documents per output part. Each part is a separate stage.
    """

    spark: SparkSession
    source: str | DataFrame
    lexicon: Lexicon
    output: str
    config: TaggingConfig = FOLDER_CONFIG
    formats: FileFormats = FileFormats()
    index: str = DEFAULT_INDEX
    documents_per_part: int = 100_000_000
    _stages: dict[str, Snapshot] = field(default_factory=dict, init=False, repr=False)

    def finish(self) -> DataFrame:
        """Run all remaining stages and return the records, read back from storage."""
        self.report()
        self.export()
        return self.write_records()

    def extract(self) -> Snapshot:
        """Write the ``texts`` table: the extraction status and text of every file."""

        def write(snapshot: Snapshot) -> None:
            snapshot.write("texts", extract_texts(self._files, self.formats))

        return self._stage(
            "extracted", write, self._files_fingerprint, self.formats.signature()
        )

    def number(self) -> Snapshot:
        """Write the ``documents`` table: files with text, with a 0-based ``doc_id`` in path order."""
        extracted = self.extract()

        def write(snapshot: Snapshot) -> None:
            texts = (
                extracted.read("texts")
                .filter(F.col("status") == "ok")
                .select("path", "text")
            )
            doc_ids = LookupTable.measure(
                number_rows(texts.select("path"), ["path"], "doc_id"), "path"
            )
            # Sort by doc_id so that reading one part can skip the other documents in each file.
            documents = doc_ids.join(texts).sortWithinPartitions("doc_id")
            snapshot.write("documents", prepare(documents))
            snapshot.notes["n_docs"] = doc_ids.n_rows

        return self._stage("numbered", write, extracted.id)

    def segment(self) -> Snapshot:
        """Write the ``terms`` table: bags of words, before suggested stop words are removed."""
        numbered = self.number()

        def write(snapshot: Snapshot) -> None:
            contents = numbered.read("documents").select("doc_id", "content")
            snapshot.write(
                "terms", segment(contents, self.lexicon, self.config, "content")
            )

        settings = (self.config.terms, self.config.weigh_readings)
        return self._stage(
            "segmented", write, numbered.id, self._lexicon_fingerprint, settings
        )

    def draft(self) -> Snapshot | None:
        """Store the drafted stop words, if the config asks for any.

        The table ``words`` has their frequencies, and ``sizes`` what each document keeps and loses.
        The subfolder ``list`` has them one per line, and can be given to later runs as a stop list.
        """
        if (percent := self.config.stop_percent) is None:
            return None
        segmented = self.segment()

        def write(snapshot: Snapshot) -> None:
            corpus = Corpus.from_bags(segmented.read("terms"))
            stop_words = snapshot.write("words", suggest_stop_words(corpus, percent))
            stop_words.select("term").write.text(snapshot.table_path(STOP_LIST_FOLDER))
            snapshot.write(
                "sizes",
                count_kept_and_dropped(corpus, LookupTable.measure(stop_words, "term")),
            )

        return self._stage("stop_words", write, segmented.id, percent)

    def build_corpus(self) -> Snapshot:
        """Write the ``vocabulary`` and ``vectors`` tables, excluding suggested stop words."""

        def write(snapshot: Snapshot) -> None:
            corpus = self._corpus()
            vocab_terms = select_vocabulary(
                term_totals(corpus.counts), self.config.vocabulary
            )
            vocabulary = LookupTable.measure(
                snapshot.write("vocabulary", vocab_terms), "term"
            )
            snapshot.write("vectors", vectorize_corpus(corpus, vocabulary))
            snapshot.notes["n_docs"] = self.number().notes["n_docs"]

        upstream = self.draft() or self.segment()
        return self._stage("corpus", write, upstream.id, self.config.vocabulary)

    def train(self) -> Snapshot:
        """Train and save the topic model, including the per-document topic mixtures."""

        def write(snapshot: Snapshot) -> None:
            result = self._training_set.fit(self.config.topics)
            result.model.save(snapshot)
            snapshot.notes["log_likelihood"] = result.log_likelihood()

        # Checkpoint settings do not affect the model, so they must not invalidate this stage.
        settings = replace(
            self.config.topics, checkpoint_dir=None, checkpoint_interval=1
        )
        return self._stage("model", write, self.build_corpus().id, settings)

    def report(self) -> Snapshot:
        """Write the ``summary``, ``labels`` and ``losses`` tables for monitoring the run."""
        trained = self.train()
        n_terms = self.config.keywords.topic_terms

        def write(snapshot: Snapshot) -> None:
            term_lists = topic_term_lists(TopicModel.load(trained).terms, n_terms)
            snapshot.write(
                "summary", self._training_set.summary(trained.notes["log_likelihood"])
            )
            snapshot.write("labels", labels(term_lists))
            snapshot.write("losses", build_loss_report(self.extract().read("texts")))

        return self._stage("reports", write, trained.id, n_terms)

    def tag(self) -> Snapshot:
        """Write the ``tags`` table: each document's topic and keywords, without its content."""
        trained = self.train()

        def write(snapshot: Snapshot) -> None:
            model = TopicModel.load(trained)
            snapshot.write("tags", tag_corpus(self._corpus(), model, self.config))

        settings = (self.config.keywords, self.config.keep_untagged)
        return self._stage("tags", write, trained.id, settings)

    def write_part(self, part: int) -> Snapshot:
        """Write the ``records`` table for one ``doc_id`` range, reading only those documents."""
        tagged = self.tag()
        part_size = self.documents_per_part

        def write(snapshot: Snapshot) -> None:
            in_part = F.col("doc_id").between(
                part * part_size, (part + 1) * part_size - 1
            )
            documents = self.number().read("documents").filter(in_part)
            records = build_records(documents, tagged.read("tags"), self.config.titles)
            record_id = F.col("path").alias("record_id")
            snapshot.write("records", records.select(record_id, *RECORD_COLUMNS))

        return self._stage(
            f"records/part-{part:05d}", write, tagged.id, part_size, self.config.titles
        )

    def write_records(self) -> DataFrame:
        """Write all parts and return their records, with the full file path as ``record_id``."""
        n_parts = math.ceil(
            self.build_corpus().notes["n_docs"] / self.documents_per_part
        )
        parts = [self.write_part(part) for part in range(max(1, n_parts))]
        paths = [part.table_path("records") for part in parts]
        return self.spark.read.schema(parts[0].schema("records")).parquet(*paths)

    def export(self) -> Snapshot:
        """Export the six-field records as bulk files for the search index."""
        records = self.write_records()

        def write(snapshot: Snapshot) -> None:
            write_bulk_files(records, snapshot, self.index)

        return self._stage(
            "export", write, self.tag().id, self.config.titles, self.index
        )

    @cached_property
    def _files(self) -> DataFrame:
        return (
            scan_files(self.spark, self.source)
            if isinstance(self.source, str)
            else self.source
        )

    @cached_property
    def _files_fingerprint(self) -> str:
        return fingerprint(self._files)

    @cached_property
    def _lexicon_fingerprint(self) -> str:
        return fingerprint(self.lexicon.entries.table)

    @cached_property
    def _training_set(self) -> TrainingSet:
        snapshot = self.build_corpus()
        vocabulary = LookupTable.measure(snapshot.read("vocabulary"), "term")
        return TrainingSet(
            snapshot.read("vectors"), vocabulary, snapshot.notes["n_docs"]
        )

    def _corpus(self) -> Corpus:
        """Load the corpus without suggested stop words. Only valid within the calling stage."""
        corpus = Corpus.from_bags(self.segment().read("terms"))
        stop_words = self.draft()
        return (
            corpus.without(LookupTable.measure(stop_words.read("words"), "term"))
            if stop_words
            else corpus
        )

    def _stage(
        self, name: str, write: Callable[[Snapshot], None], *inputs: object
    ) -> Snapshot:
        """Return a stage's snapshot, running the stage unless the latest one matches `inputs`."""
        if name not in self._stages:
            store = SnapshotStore(self.spark, f"{self.output}/{name}")
            snapshot = store.latest()
            if snapshot is not None and snapshot.notes["made_from"] == repr(inputs):
                logger.info("reusing %s", snapshot.path)
            else:
                with store.new(
                    made_from=repr(inputs)
                ) as snapshot, releasing_intermediates():
                    logger.info("writing %s", snapshot.path)
                    write(snapshot)
            self._stages[name] = snapshot
        return self._stages[name]
