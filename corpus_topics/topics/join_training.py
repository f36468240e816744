"""Expectation-maximisation using joins and aggregations, for models too large to broadcast.

This produces the same counts as broadcast training and keeps both model tables distributed, but it
shuffles the rows of all but the most frequent terms in every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import Priors
from corpus_topics.functions.topic_counts import (
    scale_to_total,
    sum_per_topic,
    zero_counts,
)
from corpus_topics.runtime import ScratchTable
from corpus_topics.topics.evaluation import log_likelihood, join_model_probabilities
from corpus_topics.topics.model import TopicModel


class JoinTrainer:
    """Holds the state of one EM training run. Call `close` to release its resources."""

    def __init__(self, bags: DataFrame, start: TopicModel, priors: Priors) -> None:
        self._bags = bags
        self._tables: list[ScratchTable] = []
        self._use(TopicModel(start.terms, start.documents, priors))

    def log_likelihood(self) -> float:
        """Return the log-likelihood of the corpus under the current counts."""
        return self._pairs.agg(log_likelihood(self._model.n_topics)).first()[0]

    def iterate(self) -> None:
        """Run one EM iteration, updating the term and document counts simultaneously."""
        n_topics = self._model.n_topics
        weights = F.zip_with(
            "mixture", "probabilities", lambda p_topic, p_term: p_topic * p_term
        )
        expected_counts = self._pairs.withColumn(
            "split", scale_to_total(weights, F.col("tf"))
        )
        sums = sum_per_topic("split", n_topics).alias("topic_counts")

        observed_terms = expected_counts.groupBy("term").agg(sums)
        terms = self._model.terms.select("term").join(observed_terms, "term", "left")
        terms = terms.withColumn(
            "topic_counts", F.coalesce("topic_counts", zero_counts(n_topics))
        )
        tables = [
            ScratchTable(terms),
            ScratchTable(expected_counts.groupBy("doc_id").agg(sums)),
        ]
        self.close()
        self._tables = tables
        self._use(TopicModel(tables[0].rows, tables[1].rows, self._model.priors))

    def model(self) -> TopicModel:
        """Return the current model, which is valid until the next `iterate` or `close`."""
        return self._model

    def close(self) -> None:
        """Remove the scratch tables that store the current counts."""
        while self._tables:
            self._tables.pop().remove()

    def _use(self, model: TopicModel) -> None:
        self._model = model
        self._pairs = join_model_probabilities(self._bags, model, "inner")
