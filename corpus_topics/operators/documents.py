"""Document preprocessing: text cleaning, numbering and title extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.functions.paths import strip_file_scheme
from corpus_topics.functions.text import clean_text, first_line, flatten_lines, has_text
from corpus_topics.functions.titles import (
    TITLE_NOISE,
    TITLE_RULES,
    TitleRule,
    first_matching_rule,
    extract_title,
    strip_noise,
)
from corpus_topics.operators.ranking import number_rows
from corpus_topics.runtime import materialize


def drop_empty(texts: DataFrame) -> DataFrame:
    """Drop the rows whose ``text`` would be empty after cleaning."""
    return texts.filter(has_text(F.col("text")))


def clean_documents(texts: DataFrame) -> DataFrame:
    """Clean ``text`` and drop the rows that end up empty."""
    return drop_empty(texts).withColumn("text", clean_text(F.col("text")))


def number_documents(texts: DataFrame) -> DataFrame:
    """Drop empty texts and assign a zero-based ``doc_no``, ordered by ``path`` and ``doc_id``.

    Only those two columns are sorted and materialized, not the texts.
    """
    keys = materialize(drop_empty(texts).select("path", "doc_id"))
    return texts.join(number_rows(keys, keys.columns, "doc_no").drop("path"), "doc_id")


def prepare(texts: DataFrame) -> DataFrame:
    """Clean the texts and replace ``text`` with ``document``, ``first_line`` and one-line ``content``."""
    derived_columns = {
        "document": strip_file_scheme(F.col("path")),
        "first_line": first_line(F.col("text")),
        "content": flatten_lines(F.col("text")),
    }
    return clean_documents(texts).withColumns(derived_columns).drop("text")


def with_titles(
    documents: DataFrame,
    rules: Sequence[TitleRule] = TITLE_RULES,
    noise_patterns: Sequence[str] = TITLE_NOISE,
) -> DataFrame:
    """Add the ``title`` extracted by the first matching rule, and that rule's ``rule_no``."""
    with_rule_no = documents.withColumn("rule_no", first_matching_rule(rules))
    title = strip_noise(extract_title(F.col("rule_no"), rules), noise_patterns)
    return with_rule_no.withColumn("title", title)


def title_rule_usage(titled_docs: DataFrame) -> DataFrame:
    """Report how often each title rule is applied and how often its title is blank or too long.

    A title is too long if it is longer than the document's first line.
    """
    length = F.length("title")
    trimmed_length = F.length(F.trim("title"))
    return titled_docs.groupBy("rule_no").agg(
        F.count("*").alias("n_docs"),
        F.count_if(trimmed_length == 0).alias("n_blank"),
        F.count_if(trimmed_length > F.length("first_line")).alias("n_longer"),
        F.avg(length).alias("mean_chars"),
        F.max(length).cast("bigint").alias("max_chars"),
    )
