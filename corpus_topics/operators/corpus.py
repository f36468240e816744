"""A corpus represented as document-term counts, and statistics derived from those counts."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import TermFilter
from corpus_topics.functions.text import tokenize_words
from corpus_topics.operators.documents import drop_empty
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.tokens import extract_occurrences
from corpus_topics.runtime import materialize

BAG_COLUMNS = ("terms", "term_counts")

# An aggregation task holds one entry per document and term. Spark sizes partitions by compressed
# bytes, which greatly underestimates this, so they are sized here by text bytes or row count.
TEXT_BYTES_PER_TASK = 16 * 2**20
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Corpus:
    """Documents and their term counts, independent of how they were tokenized.

    Attributes:
        documents: One row per ``doc_id``. Documents with no terms are included and count towards
            the corpus size.
        counts: One row of ``doc_id``, ``term`` and ``tf`` per distinct term in each document.
        bags: The same counts as per-document arrays, if the corpus was built from bags.
    """

    documents: DataFrame
    counts: DataFrame
    bags: DataFrame | None = None

    @classmethod
    def from_tokens(
        cls,
        tokens: DataFrame,
        lexicon: Lexicon | None = None,
        term_filter: TermFilter = TermFilter(),
    ) -> Corpus:
        """Build a corpus from an external segmenter's tokens, filtered by `extract_occurrences`."""
        counts = sum_term_frequencies(extract_occurrences(tokens, lexicon, term_filter))
        return cls(tokens.select("doc_id").distinct(), counts)

    @classmethod
    def from_bags(cls, bags: DataFrame) -> Corpus:
        """Build a corpus from bags of words. Extra columns are kept on `documents` and `counts`."""
        return cls(bags.drop(*BAG_COLUMNS), unpack_bags(bags), bags)

    @classmethod
    def from_spaced_texts(
        cls, texts: DataFrame, min_length: int = TermFilter.min_length
    ) -> Corpus:
        """Build a corpus from raw texts in languages with space-delimited words."""
        documents = drop_empty(texts)
        # Repartition before exploding, since a text is several times smaller than its word rows.
        # The per-document aggregation then needs no further shuffle.
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
        num_partitions = estimate_num_partitions(texts, n_bytes, TEXT_BYTES_PER_TASK)
        words = documents.repartition(num_partitions, "doc_id").select(
            "doc_id", F.explode(tokenize_words(F.col("text"), min_length)).alias("term")
        )
        counts = words.groupBy("doc_id", "term").agg(F.count("*").alias("tf"))
        return cls(documents.select("doc_id"), counts)

    def materialized(self) -> Corpus:
        """Return a copy with the counts materialized, for jobs that read them repeatedly."""
        return replace(self, counts=materialize(self.counts))

    def without(self, stop_words: LookupTable) -> Corpus:
        """Return a copy with the given terms removed from every document."""
        return replace(self, counts=stop_words.join(self.counts, "anti"), bags=None)

    @cached_property
    def n_docs(self) -> int:
        """The number of documents."""
        return self.documents.count()


def unpack_bags(bags: DataFrame) -> DataFrame:
    """Explode the ``terms`` and ``term_counts`` arrays into rows of ``term`` and ``tf``."""
    pairs = F.inline(F.arrays_zip(*BAG_COLUMNS)).alias("term", "tf")
    return bags.select("*", pairs).drop(*BAG_COLUMNS)


def bag_size() -> Column:
    """Return the total number of term occurrences in a bag or vector."""
    return F.aggregate("term_counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def aggregate_per_document(
    rows: DataFrame, key: str, *aggregates: Column, sized_by: DataFrame | None = None
) -> DataFrame:
    """Aggregate rows by document and `key`, repartitioning to bound the size of each partition.

    Each document stays in one partition unless it exceeds `ROWS_PER_TASK`, in which case it is
    salted by a hash of `key`. Pass `sized_by` to compute document sizes from a cheaper DataFrame
    with the same ``doc_id`` column.
    """
    doc_sizes = (rows if sized_by is None else sized_by).groupBy("doc_id").count()
    skewed_hash = F.when(F.col("count") > ROWS_PER_TASK, F.xxhash64("doc_id"))
    n_rows, skewed_hashes = doc_sizes.agg(
        F.sum("count"), F.collect_list(skewed_hash)
    ).first()
    partition_keys = ["doc_id"]
    if skewed_hashes:
        rows = rows.withColumn(
            "_part", F.when(F.xxhash64("doc_id").isin(skewed_hashes), F.hash(key))
        )
        partition_keys.append("_part")
    repartitioned = rows.repartition(
        estimate_num_partitions(rows, n_rows, ROWS_PER_TASK), *partition_keys
    )
    return repartitioned.groupBy(*partition_keys, key).agg(*aggregates).drop("_part")


def sum_term_frequencies(
    counts: DataFrame, key: str = "term", sized_by: DataFrame | None = None
) -> DataFrame:
    """Sum ``tf`` per document and `key`. See `aggregate_per_document` for `sized_by`."""
    return aggregate_per_document(
        counts, key, F.sum("tf").alias("tf"), sized_by=sized_by
    )


def term_totals(counts: DataFrame) -> DataFrame:
    """Return each term's total count ``n``. `counts` may have multiple rows per document and term."""
    return counts.groupBy("term").agg(F.sum("tf").alias("n"))


def term_stats(counts: DataFrame, key: str = "term") -> DataFrame:
    """Return each term's total count ``n`` and document frequency ``df``."""
    return counts.groupBy(key).agg(F.sum("tf").alias("n"), F.count("*").alias("df"))


def high_doc_frequency_terms(corpus: Corpus, min_percent: int = 5) -> DataFrame:
    """Return the terms found in at least `min_percent` of documents, with their ``doc_share``."""
    stats = term_stats(corpus.counts).filter(
        F.col("df") * 100 >= corpus.n_docs * min_percent
    )
    return stats.withColumn("doc_share", F.col("df") / corpus.n_docs)


def suggest_stop_words(corpus: Corpus, min_percent: int) -> DataFrame:
    """Return the `high_doc_frequency_terms`, requiring at least two documents even in a tiny corpus."""
    return high_doc_frequency_terms(corpus, min_percent).filter(F.col("df") >= 2)


def count_kept_and_dropped(corpus: Corpus, stop_words: LookupTable) -> DataFrame:
    """Count the occurrences that removing `stop_words` would keep and drop.

    Returns ``n_kept`` and ``n_dropped`` for each document with at least one term.
    """
    flags = stop_words.narrowed(stop_words.table.withColumn("goes", F.lit(True)))
    is_dropped = F.col("goes").isNotNull()
    tf = F.col("tf")
    return (
        flags.join(corpus.counts, "left")
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(is_dropped, 0).otherwise(tf)).alias("n_kept"),
            F.sum(F.when(is_dropped, tf).otherwise(0)).alias("n_dropped"),
        )
    )


def estimate_num_partitions(
    rows: DataFrame, size: int | None, size_per_task: int
) -> int:
    """Return the partition count needed to stay within `size_per_task`, and at least one per core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil((size or 0) / size_per_task))
