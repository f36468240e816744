"""Tagging with a saved topic model, without any training."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import TaggingConfig
from corpus_topics.operators.changes import latest_per_path
from corpus_topics.operators.corpus import Corpus
from corpus_topics.operators.documents import prepare
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.records import build_records
from corpus_topics.plans.arrivals import (
    IncrementalTagger,
    KeywordStatistics,
    validate_incremental_config,
)
from corpus_topics.plans.tagging import segment_and_persist
from corpus_topics.sinks.bulk_files import RECORD_FIELDS
from corpus_topics.sinks.snapshots import SnapshotStore
from corpus_topics.sources.archive import Archive
from corpus_topics.topics.inspection import dominant_topics
from corpus_topics.topics.model import TopicModel


@dataclass(frozen=True)
class SavedModelTagger:
    """Tags both registry documents and new documents with the same model and IDF table.

    The registry is segmented lazily and at most once.

    Attributes:
        config: Tagging configuration. Vocabulary and training settings are ignored.
        stored_statistics: Precomputed statistics. If set, `tag_new` never reads the registry.
    """

    registry: DataFrame
    lexicon: Lexicon
    model: TopicModel
    config: TaggingConfig = TaggingConfig()
    stored_statistics: KeywordStatistics | None = None

    def __post_init__(self) -> None:
        validate_incremental_config(self.config)

    @classmethod
    def of_archive(
        cls,
        archive: Archive,
        *extra_columns: str,
        config: TaggingConfig = TaggingConfig(),
    ) -> SavedModelTagger:
        """Build a tagger from an archive's registry and model. `tags` retains any extra columns."""
        texts = archive.texts("path", *extra_columns)
        return cls(texts, archive.lexicon(), archive.saved_model(), config)

    @cached_property
    def statistics(self) -> KeywordStatistics:
        """The stored statistics if available, otherwise statistics computed from the registry."""
        settings = self.config.keywords
        return self.stored_statistics or KeywordStatistics.of(
            self._corpus, self.model, settings
        )

    def remembering(self, statistics_dir: str) -> SavedModelTagger:
        """Return a copy using the statistics in `statistics_dir`, saving them first if missing."""
        store = SnapshotStore(self.registry.sparkSession, statistics_dir)
        if store.latest() is None:
            with store.new() as snapshot:
                self.statistics.save(snapshot)
        return replace(self, stored_statistics=KeywordStatistics.load(store.current()))

    def tags(self) -> DataFrame:
        """Return the registry documents that have a topic in the model, with their term lists."""
        return self._with_keywords(self._saved_topics(), self._corpus.counts)

    def records(self) -> DataFrame:
        """Return ``doc_id`` and the six search record fields for each tagged registry document."""
        return self._records(self.registry, self.tags()).select(
            "doc_id", *RECORD_FIELDS
        )

    def search_records(self) -> DataFrame:
        """Return the latest tagged record for each path, with the path as ``record_id``."""
        tags = self._with_keywords(
            latest_per_path(self._saved_topics()), self._corpus.counts
        )
        record_id = F.col("path").alias("record_id")
        return self._records(self.registry, tags).select(record_id, *RECORD_FIELDS)

    def tag_new(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``path`` and the record fields for texts with an in-vocabulary term.

        Topics are inferred and the registry statistics are not updated, so a document's record is
        independent of the rest of its batch.
        """
        return self._arrivals.tag(texts).select("doc_id", "path", *RECORD_FIELDS)

    @cached_property
    def _arrivals(self) -> IncrementalTagger:
        return IncrementalTagger(self.lexicon, self.model, self.statistics, self.config)

    @cached_property
    def _corpus(self) -> Corpus:
        return Corpus.from_bags(
            segment_and_persist(self.registry, self.lexicon, self.config)
        )

    def _saved_topics(self) -> DataFrame:
        return self._corpus.documents.join(
            dominant_topics(self.model.documents), "doc_id"
        )

    def _with_keywords(
        self, doc_topics: DataFrame, term_counts: DataFrame
    ) -> DataFrame:
        return self.statistics.add_keywords(
            doc_topics, term_counts, self.config.keywords
        )

    def _records(self, texts: DataFrame, tags: DataFrame) -> DataFrame:
        return build_records(prepare(texts), tags, self.config.titles)
