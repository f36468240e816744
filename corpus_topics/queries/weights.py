"""Queries for TF-IDF scores and top terms over tokens, hash buckets and raw texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.operators import buckets, weights
from corpus_topics.operators.corpus import Corpus, term_stats
from corpus_topics.operators.records import rank_own_terms
from corpus_topics.operators.tokens import (
    extract_occurrences_with_nulls,
    extract_occurrences,
)
from corpus_topics.plans.tagging import segment_and_persist
from corpus_topics.sources.archive import UNKNOWN_OFFICE, Archive

TERMS_PER_OFFICE = 15


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each token with two or more code points."""
    corpus = Corpus.from_tokens(Archive(spark, data_dir).tokens())
    idf = weights.idf(F.col("df"), corpus.n_docs).alias("idf")
    return term_stats(corpus.counts).select("term", "df", idf)


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF score of each term in each segmented document."""
    corpus = Corpus.from_tokens(Archive(spark, data_dir).tokens()).materialized()
    return weights.tfidf_scores(corpus).select("doc_id", "term", "tf", "score")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four terms by TF-IDF for each segmented document."""
    return _top_terms(
        Corpus.from_tokens(Archive(spark, data_dir).tokens()).materialized()
    )


def text_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four nouns and adjectives by TF-IDF for each raw Chinese text."""
    archive = Archive(spark, data_dir)
    return _top_terms(
        Corpus.from_bags(segment_and_persist(archive.texts(), archive.lexicon()))
    )


def spaced_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four words by TF-IDF for each text in a space-delimited language."""
    texts = Archive(spark, data_dir).table("documents")
    return _top_terms(Corpus.from_spaced_texts(texts).materialized())


def office_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 terms by TF-IDF for each issuing office."""
    archive = Archive(spark, data_dir)
    texts = archive.texts("office").fillna({"office": UNKNOWN_OFFICE})
    corpus = Corpus.from_bags(segment_and_persist(texts, archive.lexicon()))
    ranked = weights.group_top_terms(corpus, "office", TERMS_PER_OFFICE)
    return ranked.select("office", "term_rank", "term", F.col("tf").alias("n"), "score")


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF per document and hash bucket; feature hashing needs no vocabulary."""
    scores = buckets.hashed_tf_idf(
        extract_occurrences_with_nulls(Archive(spark, data_dir).tokens())
    )
    return scores.select("doc_id", "bucket", "tf", "score")


def bucket_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each non-empty hash bucket back to a term, and count the terms that collide in it."""
    return buckets.bucket_names(extract_occurrences(Archive(spark, data_dir).tokens()))


def hashed_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four hash buckets by TF-IDF, mapped back to terms."""
    ranked = buckets.hashed_top_terms(
        extract_occurrences_with_nulls(Archive(spark, data_dir).tokens())
    )
    return ranked.select("doc_id", "term_rank", "bucket", "term", "score")


def collapsed_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate `hashed_top_terms` by document and score, leaving more room for topic terms."""
    return weights.collapse_ties(hashed_top_terms(spark, data_dir))


def hash_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms and occurrences mislabeled by hash collisions at each of four hash widths."""
    return buckets.collision_report(
        extract_occurrences(Archive(spark, data_dir).tokens())
    )


def _top_terms(corpus: Corpus) -> DataFrame:
    return rank_own_terms(corpus).select("doc_id", "term_rank", "term", "score")
