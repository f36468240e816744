"""Queries that parse the word lists and use them to segment the registry's texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.operators.corpus import term_totals, unpack_bags
from corpus_topics.operators.documents import drop_empty
from corpus_topics.operators.lexicon import Lexicon, parse_lexicon, parse_word_lists
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.sources.archive import Archive


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lexicon into one part-of-speech tag per word, skipping malformed lines."""
    return parse_lexicon(Archive(spark, data_dir).table("lexicon_lines"))


def read_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw stop word list and user dictionary into their distinct words."""
    return parse_word_lists(Archive(spark, data_dir).table("word_lists"))


def segment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each document into words, using forward maximum matching for Han text."""
    archive = Archive(spark, data_dir)
    return Segmenter(archive.lexicon()).segments(drop_empty(archive.texts()))


def segment_with_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each document, choosing the best segmentation where dictionary words overlap.

    A number is merged with its measure word, as in 2021年 or 三千元.
    """
    archive = Archive(spark, data_dir)
    return Segmenter(archive.lexicon(), weigh_readings=True).segments(
        drop_empty(archive.texts())
    )


def kept_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nouns and adjectives, the input to keywords and topic modeling."""
    archive = Archive(spark, data_dir)
    return Segmenter(archive.lexicon()).terms(drop_empty(archive.texts()))


def user_dictionary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms whose counts change when segmentation uses the user dictionary."""
    archive = Archive(spark, data_dir)
    texts = drop_empty(archive.texts())
    lexicon = archive.lexicon()

    def count_terms(lexicon_variant: Lexicon, count_col: str) -> DataFrame:
        return term_totals(
            unpack_bags(Segmenter(lexicon_variant).bags(texts))
        ).withColumnRenamed("n", count_col)

    baseline_counts = count_terms(lexicon.without_user_words(), "n_without")
    joined_counts = (
        count_terms(lexicon, "n_with").join(baseline_counts, "term", "full").fillna(0)
    )
    return joined_counts.filter(F.col("n_with") != F.col("n_without"))
