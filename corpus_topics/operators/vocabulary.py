"""Build an indexed vocabulary and encode documents as sparse count vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_topics.config import VocabularySettings
from corpus_topics.operators.corpus import (
    ROWS_PER_TASK,
    Corpus,
    estimate_num_partitions,
    term_totals,
)
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.ranking import number_rows
from corpus_topics.operators.vectors import encode_bags, aggregate_vectors

# Vocabularies up to this size are selected with a per-task top-k heap; larger ones use a full sort.
MAX_TOP_K = 500_000


def select_vocabulary(
    totals: DataFrame, settings: VocabularySettings = VocabularySettings()
) -> DataFrame:
    """Return the most frequent terms as ``term``, 0-based ``term_id`` and ``n``.

    Ties are broken by code point order, including at the size limit.
    """
    eligible_terms = totals.filter(F.col("n") >= settings.min_count)
    if settings.size is not None and settings.size <= MAX_TOP_K:
        top_terms = eligible_terms.orderBy(*_frequency_order()).limit(settings.size)
        row_number = F.row_number().over(Window.orderBy(*_frequency_order()))
        indexed_terms = top_terms.withColumn("term_id", row_number - 1)
    else:
        indexed_terms = number_rows(eligible_terms, _frequency_order(), "term_id")
        if settings.size is not None:
            indexed_terms = indexed_terms.filter(F.col("term_id") < settings.size)
    return indexed_terms.select("term", F.col("term_id").cast("int"), "n")


def build_vocabulary(
    corpus: Corpus, settings: VocabularySettings = VocabularySettings()
) -> LookupTable:
    """Materialize the corpus vocabulary as a lookup table keyed by ``term``."""
    return LookupTable.build(
        select_vocabulary(term_totals(corpus.counts), settings), "term"
    )


def vocabulary_coverage(totals: DataFrame) -> DataFrame:
    """Index all terms by descending frequency and add their cumulative share of occurrences."""
    indexed_terms = number_rows(
        totals, _frequency_order(), "term_id", running_sum_of="n"
    )
    coverage = F.col("running_sum") / indexed_terms.agg(F.sum("n")).scalar()
    return indexed_terms.select("term", "term_id", "n", coverage.alias("coverage"))


def count_vectors(counts: DataFrame, vocabulary: LookupTable) -> DataFrame:
    """Return ascending ``term_ids`` and ``term_counts`` for documents with a vocabulary term.

    Vector length is bounded by the vocabulary size, regardless of document length.
    """
    return aggregate_vectors(vocabulary.join(counts))


def vectorize_corpus(corpus: Corpus, vocabulary: LookupTable) -> DataFrame:
    """Return a corpus's `count_vectors`. Bags are not exploded if the vocabulary is broadcast."""
    if corpus.bags is not None and vocabulary.is_small:
        return encode_bags(corpus.bags, vocabulary.table)
    return count_vectors(corpus.counts, vocabulary)


def vectorize_tokens(tokens: DataFrame, vocabulary: LookupTable) -> DataFrame:
    """Build `count_vectors` for all documents in a token table in one scan, keeping empty ones."""
    encoded_tokens = vocabulary.join(
        tokens.select("doc_id", F.col("token").alias("term")), "left"
    )
    n_partitions = estimate_num_partitions(tokens, tokens.count(), ROWS_PER_TASK)
    return aggregate_vectors(
        encoded_tokens.withColumn("tf", F.lit(1).cast("bigint")), n_partitions
    )


def with_vectors(documents: DataFrame, vectors: DataFrame) -> DataFrame:
    """Left join each document's vector, using an empty vector if it has no vocabulary term."""
    coalesced_cols = {
        name: F.coalesce(name, F.array()) for name in ("term_ids", "term_counts")
    }
    return documents.join(vectors, "doc_id", "left").withColumns(coalesced_cols)


def decode_terms(rows: DataFrame, vocabulary: LookupTable) -> DataFrame:
    """Replace ``term_id`` with ``term``. Assumes a bounded number of rows per term."""
    return (
        vocabulary.table.select("term", "term_id").join(rows, "term_id").drop("term_id")
    )


def summarize_training_set(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Return one row with the training set's ``n_docs``, ``n_terms`` and ``n_tokens``.

    Only occurrences of vocabulary terms count as tokens.
    """
    return vocabulary.agg(
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        F.count("*").alias("n_terms"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"),
    )


def _frequency_order() -> list[Column]:
    return [F.desc("n"), F.asc("term")]
