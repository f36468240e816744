"""Training set preparation and topic model fitting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import TopicSettings, VocabularySettings
from corpus_topics.operators.corpus import Corpus, term_totals
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.tokens import extract_occurrences
from corpus_topics.operators.vocabulary import (
    build_vocabulary,
    select_vocabulary,
    vectorize_corpus,
    summarize_training_set,
    vectorize_tokens,
)
from corpus_topics.runtime import materialize
from corpus_topics.topics.em import fit_em
from corpus_topics.topics.evaluation import unigram_log_likelihood
from corpus_topics.topics.model import TopicModel
from corpus_topics.topics.online import fit_online, online_log_likelihood


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its log-likelihood.

    Attributes:
        log_likelihood: Returns the training log-likelihood. May need an extra pass over the data.
    """

    model: TopicModel
    log_likelihood: Callable[[], float]


@dataclass(frozen=True)
class TrainingSet:
    """Training input for the EM and online optimizers.

    Attributes:
        vectors: Persisted count vectors for documents with at least one vocabulary term.
        vocabulary: Lookup table mapping terms to the ids used in the vectors.
        n_docs: Number of documents in the corpus, including those without terms.
    """

    vectors: DataFrame
    vocabulary: LookupTable
    n_docs: int

    @classmethod
    def of(
        cls, corpus: Corpus, settings: VocabularySettings = VocabularySettings()
    ) -> TrainingSet:
        """Build a vocabulary from the corpus and vectorize its documents."""
        vocabulary = build_vocabulary(corpus, settings)
        return cls(
            materialize(vectorize_corpus(corpus, vocabulary)), vocabulary, corpus.n_docs
        )

    @classmethod
    def of_tokens(
        cls,
        tokens: DataFrame,
        lexicon: Lexicon,
        settings: VocabularySettings = VocabularySettings(),
    ) -> TrainingSet:
        """Build a training set from external segmenter tokens, persisting no token-level data."""
        totals = term_totals(extract_occurrences(tokens, lexicon))
        vocabulary = LookupTable.build(select_vocabulary(totals, settings), "term")
        vectors = materialize(vectorize_tokens(tokens, vocabulary))
        return cls(vectors.filter(F.size("term_ids") > 0), vocabulary, vectors.count())

    def fit(self, settings: TopicSettings = TopicSettings()) -> TrainingResult:
        """Fit a topic model with the configured optimizer."""
        if settings.optimizer == "online":
            model = fit_online(self.vectors, self.vocabulary, self.n_docs, settings)
            return TrainingResult(
                model,
                partial(online_log_likelihood, self.vectors, self.vocabulary, model),
            )
        result = fit_em(self.vectors, self.vocabulary, settings)
        return TrainingResult(result.model, lambda: result.log_likelihoods[-1])

    def summary(self, log_likelihood: float) -> DataFrame:
        """Return one row with ``n_docs``, ``n_terms``, ``n_tokens`` and ``avg_log_likelihood``."""
        sizes = summarize_training_set(self.vocabulary.table, self.n_docs)
        return sizes.withColumn(
            "avg_log_likelihood", self._per_document(log_likelihood)
        )

    def sweep(
        self, topic_counts: Sequence[int], settings: TopicSettings = TopicSettings()
    ) -> DataFrame:
        """Fit one model per topic count and compare each with the single-topic baseline."""
        results = (
            self.fit(replace(settings, n_topics=n_topics)) for n_topics in topic_counts
        )
        avg_log_likelihoods = F.array(
            *[self._per_document(result.log_likelihood()) for result in results]
        )
        scores = F.inline(F.arrays_zip(F.lit(list(topic_counts)), avg_log_likelihoods))
        return (
            self.summary(unigram_log_likelihood(self.vocabulary.table))
            .withColumnRenamed("avg_log_likelihood", "one_topic_value")
            .select("*", scores.alias("n_topics", "avg_log_likelihood"))
            .select(
                "n_topics",
                "n_docs",
                "n_tokens",
                "one_topic_value",
                "avg_log_likelihood",
            )
        )

    def _per_document(self, total: float) -> Column:
        return F.try_divide(F.lit(total), F.lit(self.n_docs))
