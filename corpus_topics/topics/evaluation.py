"""Metrics for how well a model's topics fit a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import split_batches, to_matrix
from corpus_topics.functions.topic_counts import scale_to_total
from corpus_topics.operators.corpus import unpack_bags
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.topics.model import TopicModel
from corpus_topics.topics.numerics import (
    PAIRS_PER_SLICE,
    CountMatrix,
    smoothed_probabilities,
)

# The ranks of a topic's terms that occur in a document are encoded as a bitmask in one bigint.
MAX_COHERENCE_TERMS = 63


def join_model_probabilities(bags: DataFrame, model: TopicModel, how: str) -> DataFrame:
    """Return document-term pairs with ``tf``, the smoothed ``mixture`` and ``probabilities``.

    An 'inner' join drops out-of-vocabulary terms; a 'left' join keeps them with null probabilities.
    """
    return model.term_probabilities().join(
        unpack_bags(_with_mixtures(bags, model)), how
    )


def log_likelihood(n_topics: int) -> Column:
    """Return an aggregate that sums log-probabilities over `join_model_probabilities` rows."""
    probability = F.expr(
        " + ".join(f"mixture[{t}] * probabilities[{t}]" for t in range(n_topics))
    )
    return F.coalesce(F.sum(F.col("tf") * F.log(probability)), F.lit(0.0))


def corpus_log_likelihood(bags: DataFrame, model: TopicModel) -> float:
    """Compute the log-likelihood of the corpus, ignoring out-of-vocabulary terms.

    Models within the broadcast limit use matrix products on whole bags, which avoids exploding
    them into a row with two arrays for every document-term pair.
    """
    n_topics = model.n_topics
    if not model.term_lookup.is_small:
        return (
            join_model_probabilities(bags, model, "inner")
            .agg(log_likelihood(n_topics))
            .first()[0]
        )

    table = model.terms.toArrow()
    sc = bags.sparkSession.sparkContext
    counts = to_matrix(table["topic_counts"], n_topics)
    topics = table["term"].combine_chunks(), smoothed_probabilities(
        counts, model.topic_smoothing
    )
    broadcast_topics = sc.broadcast(topics)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_terms, probabilities = broadcast_topics.value
        for batch in split_batches(batches, "terms", PAIRS_PER_SLICE):
            matrix = CountMatrix.of_bags(batch, known_terms)
            batch_sum = matrix.log_likelihood(
                probabilities, to_matrix(batch["mixture"], n_topics)
            )
            yield pa.record_batch({"part": [batch_sum]})

    try:
        partial_sums = _with_mixtures(bags, model).mapInArrow(
            score_batches, "part double"
        )
        return partial_sums.agg(F.sum("part")).first()[0] or 0.0
    finally:
        broadcast_topics.destroy()


def evaluate_fit(bags: DataFrame, model: TopicModel) -> DataFrame:
    """Return one row of document, known and unknown token counts and log-likelihood per doc."""
    is_known = F.col("probabilities").isNotNull()

    def count_tokens(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("tf"))), F.lit(0))

    n_docs = F.lit(bags.count()).cast("bigint")
    return join_model_probabilities(bags, model, "left").agg(
        n_docs.alias("n_docs"),
        count_tokens(is_known).alias("n_tokens"),
        count_tokens(~is_known).alias("n_unknown_tokens"),
        F.try_divide(log_likelihood(model.n_topics), n_docs).alias(
            "avg_log_likelihood"
        ),
    )


def unigram_log_likelihood(vocabulary: DataFrame) -> float:
    """Compute the corpus log-likelihood under a unigram model, the baseline for topic models."""
    n = F.col("n")
    return (
        vocabulary.agg(F.sum(n * F.log(n)) - F.sum(n) * F.log(F.sum(n))).first()[0]
        or 0.0
    )


def coherence(counts: DataFrame, top_terms: DataFrame, n_terms: int) -> DataFrame:
    """Compute each topic's mean of ln((df_ab + 1) / df_a) over its top terms a ranked before b.

    This is the UMass coherence of Mimno et al. (2011). Pairs whose first term occurs in no document
    are excluded from the mean and from ``n_pairs``. To avoid generating term pairs per document,
    each document is reduced to one bitmask per topic, and the bitmasks are counted.
    """
    if n_terms > MAX_COHERENCE_TERMS:
        raise ValueError(
            f"coherence takes at most {MAX_COHERENCE_TERMS} terms per topic"
        )
    term_ranks = top_terms.groupBy("term").agg(
        F.collect_list("topic").alias("topic"),
        F.collect_list("term_rank").alias("term_rank"),
    )
    rank_lookup = LookupTable.build(term_ranks, "term")
    masks = (
        rank_lookup.join(counts)
        .select("doc_id", F.inline(F.arrays_zip("topic", "term_rank")))
        .groupBy("doc_id", "topic")
        .agg(F.bit_or(F.expr("shiftleft(1L, term_rank - 1)")).alias("mask"))
        .groupBy("topic", "mask")
        .count()
    )

    def mask_bit(position: Column) -> Column:
        return F.getbit("mask", position)

    cooccurrences = F.array(
        *[F.sum(mask_bit(F.lit(b)) * F.col("count")) for b in range(n_terms)]
    )
    pairs = (
        masks.withColumn("a", F.explode(F.lit(list(range(n_terms)))))
        .filter(mask_bit(F.col("a")) == 1)
        .groupBy("topic", "a")
        .agg(F.sum("count").alias("df_a"), cooccurrences.alias("together"))
        .select("topic", "a", "df_a", F.posexplode("together").alias("b", "df_ab"))
        .filter(F.col("a") < F.col("b"))
    )
    # Every top term is a candidate for b, so the left join also retains topics with no pairs.
    b_terms = rank_lookup.table.select(F.inline(F.arrays_zip("topic", "term_rank")))
    b_terms = b_terms.select("topic", (F.col("term_rank") - 1).alias("b"))
    score = F.log((F.col("df_ab") + 1) / F.col("df_a"))
    return (
        b_terms.join(pairs, ["topic", "b"], "left")
        .groupBy("topic")
        .agg(F.count(score).alias("n_pairs"), F.avg(score).alias("coherence"))
    )


def _with_mixtures(bags: DataFrame, model: TopicModel) -> DataFrame:
    # An online model's document counts already include the prior.
    has_prior = F.lit(model.optimizer == "online") & (F.col("topic_counts")[0] > 0)
    smoothing = F.when(has_prior, 0.0).otherwise(model.document_smoothing)
    mixture = scale_to_total(
        F.transform("topic_counts", lambda count: count + smoothing), 1.0
    )
    return (
        model.with_document_counts(bags)
        .withColumn("mixture", mixture)
        .drop("topic_counts")
    )
