"""Term frequency and vocabulary queries over the external segmenter's tokens.

A term here is any token of two or more code points, with no normalization applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.operators import vocabulary as vocabularies
from corpus_topics.operators.corpus import Corpus, term_totals
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.sketches import estimate_distinct, estimate_frequent_terms
from corpus_topics.operators.tokens import extract_occurrences
from corpus_topics.runtime import new_scratch_path, materialize
from corpus_topics.sinks.snapshots import publish
from corpus_topics.sources.archive import Archive


def term_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a table with the number of occurrences of each term."""
    return publish(
        _load_term_totals(spark, data_dir),
        output or new_scratch_path(spark, "term-counts"),
    )


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 30,000 most frequent terms and assign ids in descending frequency order."""
    return vocabularies.select_vocabulary(_load_term_totals(spark, data_dir))


def full_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by frequency, with the cumulative token coverage at each rank."""
    return vocabularies.vocabulary_coverage(_load_term_totals(spark, data_dir))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as a sparse count vector over the vocabulary."""
    vocab_lookup = LookupTable.build(vocabulary(spark, data_dir), "term")
    vectors = vocabularies.vectorize_tokens(
        Archive(spark, data_dir).tokens(), vocab_lookup
    )
    return vectors.select(
        "doc_id", F.lit(vocab_lookup.n_rows).alias("width"), "term_ids", "term_counts"
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, distinct terms, vocabulary terms and in-vocabulary tokens."""
    n_docs = Corpus.from_tokens(Archive(spark, data_dir).tokens()).n_docs
    totals = materialize(_load_term_totals(spark, data_dir))
    n_distinct = totals.agg(F.count("*")).scalar().alias("n_distinct_terms")
    summary = vocabularies.summarize_training_set(
        vocabularies.select_vocabulary(totals), n_docs
    )
    return summary.select("n_docs", n_distinct, "n_terms", "n_tokens")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms and document-term pairs, for sizing a training run."""
    return estimate_distinct(extract_occurrences(Archive(spark, data_dir).tokens()))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms in fixed memory, as stop word candidates."""
    return estimate_frequent_terms(
        extract_occurrences(Archive(spark, data_dir).tokens())
    )


def _load_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_totals(extract_occurrences(Archive(spark, data_dir).tokens()))
