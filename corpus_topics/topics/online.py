"""LDA training with online variational Bayes."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpus_topics.config import TopicSettings
from corpus_topics.functions.topic_counts import zero_counts
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.vocabulary import decode_terms
from corpus_topics.runtime import materialize
from corpus_topics.topics.evaluation import corpus_log_likelihood
from corpus_topics.topics.model import TopicModel
from corpus_topics.topics.online_training import OnlineLDATrainer

BASE_BATCH_FRACTION = 0.05


def compute_batch_fraction(n_docs: int) -> float:
    """Return the fraction of documents to sample for each mini-batch.

    Adding 1 / n_docs keeps the expected batch size at one document or more.
    """
    return min(1.0, BASE_BATCH_FRACTION + 1 / n_docs)


def make_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector column via JSON, the only way that stays in the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[column.alias(name) for name, column in fields.items()]).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


def fit_online(
    vectors: DataFrame, vocabulary: LookupTable, n_docs: int, settings: TopicSettings
) -> TopicModel:
    """Fit topics on mini-batches with fixed priors, then infer each document's topic mixture.

    A document's topic counts are its mixture times its token count. Random initialization and
    mini-batch sampling depend only on the seed. The term and document tables both stay on the
    executors.
    """
    if vocabulary.n_rows == 0:
        counts = zero_counts(settings.n_topics).alias("topic_counts")
        terms = vocabulary.table.select("term", counts)
        documents = vectors.select("doc_id", counts)
        return TopicModel(terms, documents, settings.priors, "online")

    trainer = OnlineLDATrainer(
        vectors, vocabulary.n_rows, compute_batch_fraction(n_docs), settings
    )
    with closing(trainer):
        for iteration in range(settings.iterations):
            trainer.iterate(iteration)
        terms = materialize(decode_terms(trainer.terms().hint("merge"), vocabulary))
        return TopicModel(
            terms, materialize(trainer.documents()), settings.priors, "online"
        )


def online_log_likelihood(
    vectors: DataFrame, vocabulary: LookupTable, model: TopicModel
) -> float:
    """Return the log-likelihood of the training vectors under the fitted topics and mixtures.

    Expectation-maximisation reports the same metric, so the two optimizers can be compared.
    """
    terms = model.terms.join(vocabulary.table, "term")
    terms_by_id = materialize(
        terms.select(F.col("term_id").alias("term"), "topic_counts")
    )
    indexed_model = replace(model, terms=terms_by_id)
    return corpus_log_likelihood(
        vectors.withColumnRenamed("term_ids", "terms"), indexed_model
    )
