"""Queries that clean and number the registry's texts and extract their titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpus_topics.operators.documents import (
    clean_documents,
    number_documents,
    prepare,
    title_rule_usage,
    with_titles,
)
from corpus_topics.sources.archive import Archive


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blank lines and whitespace before line breaks, and drop texts that end up empty."""
    return clean_documents(Archive(spark, data_dir).texts())


def prepare_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the documents in path order, and add their first line and single-line content."""
    numbered = number_documents(Archive(spark, data_dir).texts("path"))
    return prepare(numbered).select(
        "doc_id", "doc_no", "document", "first_line", "content"
    )


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's title with the first matching rule, and strip handling markings."""
    return _load_titled_documents(spark, data_dir).select("doc_id", "rule_no", "title")


def title_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each title rule is used, and how often its title is blank or overlong."""
    return title_rule_usage(_load_titled_documents(spark, data_dir))


def _load_titled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_titles(prepare(Archive(spark, data_dir).texts("path")))
