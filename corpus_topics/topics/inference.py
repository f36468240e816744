"""Topic inference for arbitrary documents, using only a model's term table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpus_topics.batches import (
    from_matrix,
    map_columns_in_batches,
    split_batches,
    to_matrix,
)
from corpus_topics.config import TopicSettings
from corpus_topics.functions.ordering import to_nine_decimals
from corpus_topics.functions.topic_counts import argmax_topic
from corpus_topics.operators.corpus import BAG_COLUMNS
from corpus_topics.runtime import materialize
from corpus_topics.topics.model import TopicModel
from corpus_topics.topics.numerics import (
    PAIRS_PER_SLICE,
    CountMatrix,
    smoothed_probabilities,
)

INFERRED_COLUMNS = "n_tokens bigint, topic_counts array<double>"

# Approximate number of term-topic probabilities a block needs if its documents share no terms.
CELLS_PER_BLOCK = 2**24


class TopicInference:
    """Runs the EM update on each document independently, from zero counts and with fixed topics.

    A model within the broadcast limit is broadcast once and needs no shuffle. For a larger model,
    each block of documents is joined to the terms it contains, so that the row of a frequent term
    is shuffled once per block rather than once per document.
    """

    def __init__(
        self, model: TopicModel, iterations: int = TopicSettings.iterations
    ) -> None:
        self._model = model
        self._iterations = iterations
        self._shared = None
        if model.term_lookup.is_small:
            table = model.terms.toArrow()
            counts = to_matrix(table["topic_counts"], model.n_topics)
            probabilities = smoothed_probabilities(counts, model.topic_smoothing)
            sc = model.terms.sparkSession.sparkContext
            self._shared = sc.broadcast((table["term"].combine_chunks(), probabilities))

    def topic_counts(self, bags: DataFrame) -> DataFrame:
        """Replace each bag with its in-vocabulary ``n_tokens`` and inferred ``topic_counts``."""
        if self._shared is None:
            return self._by_join(materialize(bags))
        return self._by_broadcast(bags)

    def mixtures(self, bags: DataFrame) -> DataFrame:
        """Replace each bag with ``n_tokens``, its topic ``mixture``, ``topic`` and ``rate``.

        ``topic`` has the largest share to nine decimals, with ties going to the highest index.
        ``rate`` is its share. The last three are null if a document has no in-vocabulary terms.
        """
        counts = F.col("topic_counts")
        n_tokens = F.col("n_tokens")
        shares = F.when(
            n_tokens > 0, F.transform(counts, lambda count: count / n_tokens)
        )
        return (
            self.topic_counts(bags)
            .withColumn("mixture", shares)
            .withColumn("_rounded", F.transform("mixture", to_nine_decimals))
            .withColumn("topic", argmax_topic(F.col("_rounded")))
            .withColumn("rate", F.get("mixture", F.col("topic")))
            .drop("topic_counts", "_rounded")
        )

    def topics(self, bags: DataFrame) -> DataFrame:
        """Return the result of `mixtures` without the ``mixture`` column."""
        return self.mixtures(bags).drop("mixture")

    def _by_broadcast(self, bags: DataFrame) -> DataFrame:
        broadcast_topics = self._shared
        iterations = self._iterations
        smoothing = self._model.document_smoothing

        def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in split_batches(batches, "terms", PAIRS_PER_SLICE):
                yield batch, _infer_batch(
                    batch, *broadcast_topics.value, smoothing, iterations
                )

        return map_columns_in_batches(
            bags, BAG_COLUMNS, INFERRED_COLUMNS, infer_partition
        )

    def _by_join(self, bags: DataFrame) -> DataFrame:
        n_topics = self._model.n_topics
        iterations = self._iterations
        smoothing = self._model.document_smoothing
        base_schema = bags.drop(*BAG_COLUMNS).schema
        schema = StructType([*base_schema, *StructType.fromDDL(INFERRED_COLUMNS)])

        def infer_block(documents: pa.Table, terms: pa.Table) -> pa.Table:
            (batch,) = documents.combine_chunks().to_batches()
            topics = terms["term"].combine_chunks(), to_matrix(
                terms["probabilities"], n_topics
            )
            inferred = _infer_batch(batch, *topics, smoothing, iterations)
            return pa.table(
                [*batch.select(base_schema.names).columns, *inferred],
                names=schema.names,
            )

        n_pairs = bags.agg(F.zeroifnull(F.sum(F.size("terms")))).first()[0]
        n_cores = bags.sparkSession.sparkContext.defaultParallelism
        block_id = F.pmod(
            F.xxhash64("doc_id"), max(n_cores, n_pairs * n_topics // CELLS_PER_BLOCK)
        )
        block_terms = bags.select(
            block_id.alias("_block"), F.explode("terms").alias("term")
        ).distinct()
        terms = self._model.term_probabilities().join(block_terms).groupBy("_block")
        documents = bags.withColumn("_block", block_id).groupBy("_block")
        return documents.cogroup(terms).applyInArrow(infer_block, schema)


def _infer_batch(
    bags: pa.RecordBatch,
    known_terms: pa.Array,
    probabilities: np.ndarray,
    smoothing: float,
    iterations: int,
) -> list[pa.Array]:
    """Compute the `INFERRED_COLUMNS` for a batch."""
    matrix = CountMatrix.of_bags(bags, known_terms)
    counts = matrix.infer(probabilities, smoothing, iterations)
    return [pa.array(matrix.n_tokens.astype(np.int64)), from_matrix(counts)]
