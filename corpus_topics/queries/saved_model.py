"""Queries that inspect the archive's saved topic model and apply it to the current texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_topics.config import KeywordSettings
from corpus_topics.functions.dates import utc_date
from corpus_topics.operators.corpus import unpack_bags
from corpus_topics.operators.documents import drop_empty, prepare, with_titles
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.plans.tagging import segment_and_persist
from corpus_topics.sources.archive import UNKNOWN_OFFICE, Archive
from corpus_topics.topics import evaluation, inspection
from corpus_topics.topics.inference import TopicInference

DOCUMENTS_PER_TOPIC = 10


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 15 terms of each saved topic, with their normalized weights."""
    return inspection.describe(Archive(spark, data_dir).table("model_terms"))


def dominant_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dominant topic and its proportion of the saved topic counts."""
    return inspection.dominant_topics(Archive(spark, data_dir).table("model_docs"))


def topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each saved topic with a readable label and the number of documents it is dominant in."""
    term_lists = inspection.topic_term_lists(
        Archive(spark, data_dir).table("model_terms")
    )
    return inspection.build_topic_catalog(
        inspection.labels(term_lists), dominant_topics(spark, data_dir)
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the dominant-topic proportion per topic, to assess tag confidence."""
    return inspection.rate_quantiles(dominant_topics(spark, data_dir))


def topic_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles of each topic's ten most representative documents, for manual labeling."""
    texts = Archive(spark, data_dir).table("doc_texts")
    doc_topics = dominant_topics(spark, data_dir).join(
        drop_empty(texts), "doc_id", "semi"
    )
    # Rank first, so only the top documents per topic are broadcast, cleaned and titled.
    top_docs = F.broadcast(
        inspection.top_documents_per_topic(doc_topics, DOCUMENTS_PER_TOPIC)
    )
    titled = with_titles(prepare(texts.join(top_docs, "doc_id")))
    return titled.select("topic", "doc_rank", "doc_id", "rate", "title")


def office_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic distribution per office and UTC year, using year 0 for missing dates."""
    year = F.year(utc_date(F.col("modified_at"))).alias("doc_year")
    metadata = (
        Archive(spark, data_dir).table("doc_texts").select("doc_id", "office", year)
    )
    filled_metadata = metadata.fillna({"office": UNKNOWN_OFFICE, "doc_year": 0})
    topics = filled_metadata.join(dominant_topics(spark, data_dir), "doc_id")
    return inspection.topic_shares(topics, "office", "doc_year")


def untagged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned model rows and documents that would silently get no record, with reasons."""
    archive = Archive(spark, data_dir)
    return inspection.untagged_reasons(
        archive.table("doc_texts"), archive.table("model_docs")
    )


def model_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's log-likelihood and out-of-vocabulary count on the current texts."""
    archive = Archive(spark, data_dir)
    bags = segment_and_persist(archive.texts(), archive.lexicon())
    return evaluation.evaluate_fit(bags, archive.saved_model())


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each saved topic's coherence from the document co-occurrence of its label terms."""
    archive = Archive(spark, data_dir)
    topic_terms = inspection.describe(archive.table("model_terms"))
    return evaluation.coherence(
        unpack_bags(_bags(archive)), topic_terms, KeywordSettings.topic_terms
    )


def infer_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer topics from the saved model's term counts alone, including for unseen documents."""
    archive = Archive(spark, data_dir)
    topics = TopicInference(archive.saved_model()).topics(_bags(archive))
    return topics.filter(F.col("n_tokens") > 0)


def _bags(archive: Archive) -> DataFrame:
    return Segmenter(archive.lexicon()).bags(drop_empty(archive.texts()))
