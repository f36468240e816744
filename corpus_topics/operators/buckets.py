"""TF-IDF with feature hashing, where the number of buckets is independent of vocabulary size.

The input counts may contain multiple rows per document and term. A row with a null term only
records that the document exists. If `n_docs` is omitted, it is computed from the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import DEFAULT_NUM_BUCKETS, KeywordSettings
from corpus_topics.functions.hashing import term_bucket
from corpus_topics.operators.corpus import sum_term_frequencies, term_totals
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.weights import TfIdf, top_terms
from corpus_topics.runtime import materialize

CANDIDATE_BUCKET_COUNTS = (2**16, 2**18, 2**20, 2**22)


def term_buckets(
    counts: DataFrame, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Return each distinct ``term`` with its total count ``n`` and ``bucket``, hashing it once."""
    totals = term_totals(counts.filter(F.col("term").isNotNull()))
    return totals.withColumn("bucket", term_bucket(F.col("term"), num_buckets))


def bucket_names(
    counts: DataFrame, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Label each non-empty bucket with its first ``term`` by code point, and count its terms."""
    buckets = term_buckets(counts, num_buckets).groupBy("bucket")
    return buckets.agg(F.min("term").alias("term"), F.count("*").alias("n_terms"))


def hashed_tf_idf(
    counts: DataFrame, n_docs: int | None = None, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> DataFrame:
    """Return ``doc_id``, ``bucket``, ``tf`` and the TF-IDF ``score`` per document and bucket.

    Terms are hashed map-side, so no task has to hold or sort vocabulary-sized data.
    """
    bucket = F.when(F.col("term").isNotNull(), term_bucket(F.col("term"), num_buckets))
    bucketed = counts.select("doc_id", bucket.alias("bucket"), "tf")
    aggregated = materialize(sum_term_frequencies(bucketed, "bucket", sized_by=counts))
    if n_docs is None:
        n_docs = aggregated.select("doc_id").distinct().count()
    hashed = aggregated.filter(F.col("bucket").isNotNull())
    return TfIdf.fit(hashed, n_docs, "bucket").score(hashed)


def hashed_top_terms(
    counts: DataFrame,
    n_docs: int | None = None,
    n: int = KeywordSettings.own_terms,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Return each document's top `n` buckets, each labelled with a ``term``.

    After a hash collision, the label may be a term that the document does not contain.
    """
    top_buckets = top_terms(hashed_tf_idf(counts, n_docs, num_buckets), n, key="bucket")
    return LookupTable.build(
        bucket_names(counts, num_buckets).drop("n_terms"), "bucket"
    ).join(top_buckets)


def collision_report(
    counts: DataFrame, widths: Sequence[int] = CANDIDATE_BUCKET_COUNTS
) -> DataFrame:
    """Report hash collisions for each ``width`` (number of buckets).

    Counts the non-empty buckets, and the terms and tokens whose bucket is labelled with a different
    term. Terms are hashed only once, so every width must divide the largest.
    """
    max_width = max(widths)
    if any(max_width % width for width in widths):
        raise ValueError(f"every width must divide {max_width}")
    width_col = F.explode(F.lit(list(widths))).alias("width")
    hashed = term_buckets(counts, max_width)
    buckets = (
        hashed.select("*", width_col)
        .groupBy("width", F.col("bucket") % F.col("width"))
        .agg(
            F.lit(1).alias("n_buckets"),
            (F.count("*") - 1).alias("n_hidden_terms"),
            (F.sum("n") - F.min_by("n", "term")).alias("n_hidden_tokens"),
        )
    )
    metrics = ("n_buckets", "n_hidden_terms", "n_hidden_tokens")
    totals = buckets.groupBy("width").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    all_widths = counts.sparkSession.range(1, numPartitions=1).select(width_col)
    return all_widths.join(totals, "width", "left").fillna(0)
