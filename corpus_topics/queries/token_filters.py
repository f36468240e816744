"""Queries that filter tokens from an external segmenter and support word list maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpus_topics.operators import tokens
from corpus_topics.operators.corpus import Corpus, term_stats, high_doc_frequency_terms
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.sources.archive import Archive


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each document's tokens, preserving order and duplicates."""
    archive = Archive(spark, data_dir)
    word_lists = Lexicon.parse(list_lines=archive.table("word_lists"))
    return tokens.remove_stop_words(archive.tokens(), word_lists)


def tag_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each token's part-of-speech tag, using '-' for unknown words."""
    archive = Archive(spark, data_dir)
    lexicon = Lexicon.parse(lexicon_lines=archive.table("lexicon_lines"))
    return tokens.tag_parts_of_speech(archive.tokens(), lexicon)


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's nouns and adjectives, excluding stop words and single characters."""
    archive = Archive(spark, data_dir)
    return tokens.filter_terms(archive.tokens(), archive.lexicon())


def term_filter_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three part-of-speech filters by how much of the corpus each retains."""
    archive = Archive(spark, data_dir)
    return tokens.compare_filters(archive.tokens(), archive.lexicon())


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words dropped only because they are missing from the lexicon, with their counts."""
    archive = Archive(spark, data_dir)
    stats = term_stats(Corpus.from_tokens(archive.tokens()).counts)
    return tokens.find_unknown_words(stats, archive.lexicon())


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List retained terms that occur in at least 5% of documents, making topics less distinct."""
    archive = Archive(spark, data_dir)
    return high_doc_frequency_terms(
        Corpus.from_tokens(archive.tokens(), archive.lexicon())
    )
