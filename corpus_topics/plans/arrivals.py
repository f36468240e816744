"""Incremental tagging of new documents using only a trained model and term statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import KeywordSettings, TaggingConfig
from corpus_topics.operators.corpus import Corpus, unpack_bags
from corpus_topics.operators.documents import drop_empty, prepare
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.records import build_records, with_keywords
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.operators.weights import TfIdf, top_terms
from corpus_topics.plans.tagging import segment_and_persist
from corpus_topics.plans.training import TrainingSet
from corpus_topics.runtime import materialize, releasing_intermediates
from corpus_topics.sinks.snapshots import Snapshot
from corpus_topics.topics.inference import TopicInference
from corpus_topics.topics.inspection import topic_term_lists
from corpus_topics.topics.model import TopicModel


def validate_incremental_config(config: TaggingConfig) -> None:
    """Raise ValueError for settings that only apply to documents in the training corpus."""
    if config.keywords.hash_width is not None:
        raise ValueError("hash buckets cannot name the terms of texts that come later")
    if config.stop_percent is not None:
        raise ValueError(
            "stop words are drafted for training; put them on the stop list here"
        )


@dataclass(frozen=True)
class KeywordStatistics:
    """The corpus IDF and per-topic top terms needed to select keywords for new documents."""

    tfidf: TfIdf
    topic_lists: DataFrame

    @classmethod
    def of(
        cls, corpus: Corpus, model: TopicModel, settings: KeywordSettings
    ) -> KeywordStatistics:
        """Compute the statistics from a corpus and a topic model."""
        topic_lists = materialize(topic_term_lists(model.terms, settings.topic_terms))
        return cls(TfIdf.fit(corpus.counts, corpus.n_docs), topic_lists)

    @classmethod
    def load(cls, snapshot: Snapshot) -> KeywordStatistics:
        """Load the statistics from a snapshot written by `save`."""
        metadata = snapshot.notes
        sizes = metadata["n_terms"], metadata["n_term_bytes"]
        frequencies = LookupTable(
            snapshot.read("frequencies"), "term", *sizes, frequency="df"
        )
        return cls(TfIdf(frequencies, metadata["n_docs"]), snapshot.read("topic_lists"))

    def save(self, snapshot: Snapshot) -> None:
        """Write the statistics to a snapshot."""
        frequencies = self.tfidf.frequencies
        snapshot.write("frequencies", frequencies.table)
        snapshot.write("topic_lists", self.topic_lists)
        snapshot.notes.update(
            n_docs=self.tfidf.n_docs,
            n_terms=frequencies.n_rows,
            n_term_bytes=frequencies.n_bytes,
        )

    def add_keywords(
        self, doc_topics: DataFrame, term_counts: DataFrame, settings: KeywordSettings
    ) -> DataFrame:
        """Add the three term list columns to documents with a ``topic``, given their term counts."""
        doc_terms = top_terms(self.tfidf.score(term_counts), settings.own_terms)
        return with_keywords(doc_topics, doc_terms, self.topic_lists, settings)


@dataclass(frozen=True)
class IncrementalTagger:
    """Tags new documents without access to the training corpus.

    The model and statistics are fixed, so a document's record is independent of the rest of its
    batch.

    Attributes:
        config: Tagging configuration. Vocabulary and training settings are ignored.
    """

    lexicon: Lexicon
    model: TopicModel
    statistics: KeywordStatistics
    config: TaggingConfig = TaggingConfig()

    def __post_init__(self) -> None:
        validate_incremental_config(self.config)

    @classmethod
    def load(
        cls,
        snapshot: Snapshot,
        lexicon: Lexicon,
        config: TaggingConfig = TaggingConfig(),
    ) -> IncrementalTagger:
        """Load a tagger from a snapshot written by `train_for_arrivals`."""
        return cls(
            lexicon, TopicModel.load(snapshot), KeywordStatistics.load(snapshot), config
        )

    def tag(self, texts: DataFrame, bags: DataFrame | None = None) -> DataFrame:
        """Return a record for each document with at least one term in the model's vocabulary.

        Records include the term lists, the topic ``mixture`` and ``n_tokens``, the number of tokens
        the mixture was inferred from.

        Args:
            texts: DataFrame with ``path``, ``text`` and a unique ``doc_id`` of any type.
            bags: Persisted bags of words, if the texts have already been segmented.
        """
        if bags is None:
            bags = materialize(
                self._segmenter.bags(drop_empty(texts.select("doc_id", "text")))
            )
        doc_topics = self._inference.mixtures(bags).filter(F.col("n_tokens") > 0)
        tags = self.statistics.add_keywords(
            doc_topics, unpack_bags(bags), self.config.keywords
        )
        return build_records(
            prepare(texts), tags, self.config.titles, "n_tokens", "mixture"
        )

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self.lexicon, self.config.terms, self.config.weigh_readings)

    @cached_property
    def _inference(self) -> TopicInference:
        return TopicInference(self.model)


@releasing_intermediates()
def train_for_arrivals(
    texts: DataFrame, lexicon: Lexicon, config: TaggingConfig, snapshot: Snapshot
) -> None:
    """Train a topic model on ``doc_id`` and ``text`` rows and save it for incremental tagging.

    The snapshot contains the model with its optimizer and priors, the ``vocabulary``, the document
    count and the document frequencies.
    """
    validate_incremental_config(config)
    corpus = Corpus.from_bags(
        segment_and_persist(texts.select("doc_id", "text"), lexicon, config)
    )
    training_set = TrainingSet.of(corpus, config.vocabulary)
    model = training_set.fit(config.topics).model.save(snapshot)
    snapshot.write("vocabulary", training_set.vocabulary.table)
    KeywordStatistics.of(corpus, model, config.keywords).save(snapshot)
