"""An optimizer-independent representation of a topic model as two tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import Priors, TopicSettings
from corpus_topics.functions.topic_counts import sum_per_topic, zero_counts
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.sinks.snapshots import Snapshot

# These match the model table names in an archive, so a saved model can be read as an archive.
TERMS_TABLE = "model_terms.parquet"
DOCUMENTS_TABLE = "model_docs.parquet"


@dataclass(frozen=True)
class TopicModel:
    """The term-topic and document-topic counts of a topic model.

    Attributes:
        terms: One row of ``term`` and ``topic_counts`` per vocabulary term.
        documents: One row of ``doc_id`` and ``topic_counts`` per training document.
        own_priors: The priors the model was trained with, if known.
        optimizer: The optimizer the model was trained with, ``em`` or ``online``.
    """

    terms: DataFrame
    documents: DataFrame
    own_priors: Priors | None = None
    optimizer: str = "em"

    @classmethod
    def load(cls, snapshot: Snapshot) -> TopicModel:
        """Load a model from a snapshot written by `save`."""
        terms = snapshot.read(TERMS_TABLE)
        documents = snapshot.read(DOCUMENTS_TABLE)
        return cls.of_tables(terms, documents, snapshot.notes)

    @classmethod
    def of_tables(
        cls, terms: DataFrame, documents: DataFrame, metadata: Mapping[str, Any]
    ) -> TopicModel:
        """Build a model from its two tables and any metadata written by `save`."""
        optimizer = metadata.get("optimizer", cls.optimizer)
        priors = metadata.get(f"{optimizer}_priors")
        return cls(terms, documents, priors and Priors(**priors), optimizer)

    def save(self, snapshot: Snapshot) -> TopicModel:
        """Write both tables to a snapshot, and return the model reloaded from it."""
        snapshot.write(TERMS_TABLE, self.terms.select("term", "topic_counts"))
        snapshot.write(DOCUMENTS_TABLE, self.documents.select("doc_id", "topic_counts"))
        snapshot.notes["optimizer"] = self.optimizer
        snapshot.notes[f"{self.optimizer}_priors"] = self.own_priors and asdict(
            self.own_priors
        )
        return self.load(snapshot)

    @cached_property
    def n_topics(self) -> int:
        """The number of topics, or the default if the model is empty."""
        size = F.size("topic_counts")
        row = self.terms.select(size).first() or self.documents.select(size).first()
        return row[0] if row else TopicSettings.n_topics

    @property
    def priors(self) -> Priors:
        """The training priors, or the defaults for the model's topic count and optimizer."""
        return (
            self.own_priors
            or TopicSettings(self.n_topics, optimizer=self.optimizer).priors
        )

    @property
    def topic_smoothing(self) -> float:
        """The pseudocount added to each term count. Online counts already include the prior."""
        return self.priors.topic_smoothing if self.optimizer == "em" else 0.0

    @property
    def document_smoothing(self) -> float:
        """The pseudocount added to a document's topic counts during inference."""
        return (
            self.priors.document_smoothing
            if self.optimizer == "em"
            else self.priors.document
        )

    @cached_property
    def term_lookup(self) -> LookupTable:
        """The term table as a lookup table with its measured size."""
        return LookupTable.measure(self.terms, "term")

    def term_probabilities(self) -> LookupTable:
        """Return each ``term`` with its smoothed per-topic ``probabilities``."""
        smoothing = self.topic_smoothing
        totals = self.terms.agg(sum_per_topic("topic_counts", self.n_topics)).first()[0]
        norms = F.lit(
            [(total or 0.0) + smoothing * self.term_lookup.n_rows for total in totals]
        )
        probs = F.zip_with(
            "topic_counts", norms, lambda count, norm: (count + smoothing) / norm
        )
        return self.term_lookup.narrowed(
            self.terms.select("term", probs.alias("probabilities"))
        )

    def with_document_counts(self, df: DataFrame) -> DataFrame:
        """Add each document's ``topic_counts``, using zeros for documents not in the model."""
        joined = df.join(
            self.documents.select("doc_id", "topic_counts"), "doc_id", "left"
        )
        counts = F.coalesce("topic_counts", zero_counts(self.n_topics))
        return joined.withColumn("topic_counts", counts)
