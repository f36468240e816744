"""Summaries of a model's topics: their top terms and the documents they dominate.

These operators take a model's tables, so they work on both saved and newly trained models. The size
of what they broadcast scales with the number of topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpus_topics.config import KeywordSettings
from corpus_topics.functions.keywords import join_with_commas
from corpus_topics.functions.ordering import to_nine_decimals
from corpus_topics.functions.text import has_text
from corpus_topics.functions.topic_counts import has_topic, argmax_topic, total
from corpus_topics.operators.ranking import collect_ranked_terms, top_per_group

RATE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The rank error of an approximate quantile is at most 0.1% of the topic's documents.
QUANTILE_ACCURACY = 1_000


def describe(model_terms: DataFrame, n: int = KeywordSettings.topic_terms) -> DataFrame:
    """Return each topic's top `n` terms by positive count, with a 1-based ``term_rank``.

    ``weight`` is the term's unsmoothed share of the topic.
    """
    counts = _positive_counts(model_terms)
    # Hash each topic's terms into n buckets. At least n terms reach the smallest bucket maximum,
    # so it is a safe threshold for pruning candidates before the sort.
    buckets = counts.groupBy("topic", F.pmod(F.hash("term"), n)).agg(
        F.max("count").alias("heaviest"), F.sum("count").alias("count")
    )
    threshold = F.when(F.count("*") == n, F.min("heaviest")).otherwise(0)
    stats = buckets.groupBy("topic").agg(
        threshold.alias("floor"), F.sum("count").alias("total")
    )
    candidates = counts.join(F.broadcast(stats), "topic").filter(
        F.col("count") >= F.col("floor")
    )
    ranked = top_per_group(
        candidates, "topic", [F.desc("count"), "term"], n, "term_rank"
    )
    weight = F.col("count") / F.col("total")
    return ranked.select("topic", "term_rank", "term", weight.alias("weight"))


def topic_term_lists(
    model_terms: DataFrame, n: int = KeywordSettings.topic_terms
) -> DataFrame:
    """Return each ``topic`` with its ``topic_terms`` array, in descending order of weight."""
    return collect_ranked_terms(describe(model_terms, n), "topic", "topic_terms")


def labels(term_lists: DataFrame) -> DataFrame:
    """Return each ``topic`` with its terms as a comma-separated ``label``."""
    return term_lists.select("topic", join_with_commas("topic_terms").alias("label"))


def with_dominant_topic(model_docs: DataFrame) -> DataFrame:
    """Add the ``topic`` with the largest count and its share ``rate``, dropping all-zero rows."""
    counts = F.col("topic_counts")
    dominant_cols = {
        "topic": argmax_topic(counts),
        "rate": F.array_max(counts) / total(counts),
    }
    return model_docs.filter(has_topic(counts)).withColumns(dominant_cols)


def dominant_topics(model_docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``topic`` and ``rate`` from `with_dominant_topic`."""
    return with_dominant_topic(model_docs).select("doc_id", "topic", "rate")


def build_topic_catalog(topic_labels: DataFrame, doc_topics: DataFrame) -> DataFrame:
    """Add to each label the number of documents the topic dominates and their mean rate."""
    stats = doc_topics.groupBy("topic").agg(
        F.count("*").alias("n_docs"), F.avg("rate").alias("mean_rate")
    )
    return topic_labels.join(F.broadcast(stats), "topic", "left").fillna({"n_docs": 0})


def rate_quantiles(doc_topics: DataFrame) -> DataFrame:
    """Return each topic's document count and approximate rate quantiles, via mergeable sketches."""
    quantiles = F.percentile_approx(
        "rate", list(RATE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [quantiles[i].alias(name) for i, name in enumerate(RATE_QUANTILES)]
    return doc_topics.groupBy("topic").agg(F.count("*").alias("n_docs"), *quantile_cols)


def top_documents_per_topic(doc_topics: DataFrame, n: int) -> DataFrame:
    """Return each topic's top `n` documents by rate, with a 1-based ``doc_rank``."""
    order = [to_nine_decimals(F.col("rate")).desc(), "doc_id"]
    return top_per_group(doc_topics, "topic", order, n, "doc_rank")


def topic_shares(doc_topics: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the distribution of documents over topics within each group.

    The window runs after aggregation, so even the largest group has only one row per topic.
    """
    stats = doc_topics.groupBy(*group_cols, "topic").agg(
        F.count("*").alias("n_docs"), F.avg("rate").alias("mean_rate")
    )
    share = F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy(*group_cols))
    return stats.select(
        *group_cols, "topic", "n_docs", share.alias("doc_share"), "mean_rate"
    )


def match_topics(term_lists: DataFrame, saved_terms: DataFrame) -> DataFrame:
    """Return each new topic's label and the ``saved_topic`` where its terms have the largest share.

    That share is the ``affinity``. If it is 0 for every saved topic, ``saved_topic`` is null.
    """
    top_terms = F.broadcast(
        term_lists.select("topic", F.explode("topic_terms").alias("term"))
    )
    saved_counts = _positive_counts(saved_terms).withColumnRenamed(
        "topic", "saved_topic"
    )
    totals = F.broadcast(
        saved_counts.groupBy("saved_topic").agg(F.sum("count").alias("total"))
    )
    affinity = (F.col("shared") / F.col("total")).alias("affinity")
    matches = (
        saved_counts.join(top_terms, "term")
        .groupBy("topic", "saved_topic")
        .agg(F.sum("count").alias("shared"))
        .join(totals, "saved_topic")
        .groupBy("topic")
        .agg(F.max(F.struct(affinity, "saved_topic")).alias("best"))
        .select("topic", "best.saved_topic", "best.affinity")
    )
    return (
        labels(term_lists)
        .join(F.broadcast(matches), "topic", "left")
        .fillna({"affinity": 0.0})
    )


def untagged_reasons(texts: DataFrame, model_docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in either table that would be untagged, with the first ``reason``."""
    text_flags = texts.select("doc_id", has_text(F.col("text")).alias("has_text"))
    topic_flags = model_docs.select(
        "doc_id", has_topic(F.col("topic_counts")).alias("has_topic")
    )
    reason = (
        F.when(F.col("has_text").isNull(), "no_document")
        .when(~F.col("has_text"), "empty_text")
        .when(F.col("has_topic").isNull(), "not_in_model")
        .when(~F.col("has_topic"), "zero_counts")
    )
    joined = text_flags.join(topic_flags, "doc_id", "full")
    return joined.select("doc_id", reason.alias("reason")).dropna(subset="reason")


def _positive_counts(model_terms: DataFrame) -> DataFrame:
    counts = model_terms.select(
        "term", F.posexplode("topic_counts").alias("topic", "count")
    )
    return counts.filter(F.col("count") > 0)
