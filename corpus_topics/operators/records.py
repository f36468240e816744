"""Select keywords from document and topic terms, and build the output records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.config import KeywordSettings, TitleSettings
from corpus_topics.functions.keywords import (
    join_with_commas,
    empty_term_array,
    select_keywords,
)
from corpus_topics.operators.buckets import hashed_top_terms
from corpus_topics.operators.corpus import Corpus
from corpus_topics.operators.documents import with_titles
from corpus_topics.operators.ranking import collect_ranked_terms
from corpus_topics.operators.weights import collapse_ties, tfidf_scores, top_terms

TERM_LIST_COLUMNS = ("own_terms", "topic_terms", "keywords")


def rank_own_terms(
    corpus: Corpus, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Return each document's top terms by TF-IDF, scored exactly or with feature hashing."""
    if settings.hash_width is None:
        return top_terms(tfidf_scores(corpus), settings.own_terms)
    return hashed_top_terms(
        corpus.counts, corpus.n_docs, settings.own_terms, settings.hash_width
    )


def with_keywords(
    doc_topics: DataFrame,
    ranked_terms: DataFrame,
    topic_terms: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Add the ``own_terms`` and ``topic_terms`` arrays, and the ``keywords`` selected from them.

    Args:
        doc_topics: One row per ``doc_id``, with a nullable ``topic``.
        ranked_terms: Each document's top terms, with ``term_rank``.
        topic_terms: One row per ``topic``, with its ``topic_terms``.
        settings: The maximum number of keywords, and whether to collapse terms with tied scores.
    """
    if settings.collapse_ties:
        ranked_terms = collapse_ties(ranked_terms)
    candidates = F.concat("own_terms", "topic_terms")
    return (
        doc_topics.join(
            collect_ranked_terms(ranked_terms, "doc_id", "own_terms"), "doc_id", "left"
        )
        .join(F.broadcast(topic_terms), "topic", "left")
        .withColumns(
            {
                name: F.coalesce(name, empty_term_array())
                for name in ("own_terms", "topic_terms")
            }
        )
        .withColumn("keywords", select_keywords(candidates, settings.max_keywords))
    )


def flatten_tags(tags: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, the comma-separated term lists, ``topic``, ``rate`` and `extra_cols`."""
    term_list_cols = [join_with_commas(name).alias(name) for name in TERM_LIST_COLUMNS]
    return tags.select("doc_id", *term_list_cols, "topic", "rate", *extra_cols)


def build_records(
    documents: DataFrame,
    tags: DataFrame,
    title_settings: TitleSettings = TitleSettings(),
    *extra_cols: str,
) -> DataFrame:
    """Add titles to the documents and inner join them to the output of `flatten_tags`.

    Content is by far the widest column, so this join runs last and is the only one to shuffle it.
    """
    titled_docs = with_titles(documents, title_settings.rules, title_settings.noise)
    return titled_docs.join(flatten_tags(tags, *extra_cols), "doc_id")


def keyword_facets(tags: DataFrame, facet_col: str) -> DataFrame:
    """Return each keyword's ``n_docs``, ``n_distinct`` values of `facet_col` and ``main_topic``.

    Both breakdowns use one grouping sets aggregation, which reduces skew by spreading a frequent
    keyword over many groups.
    """
    keywords = tags.select(F.explode("keywords").alias("keyword"), "topic", facet_col)
    grouping_sets = [["keyword", "topic"], ["keyword", facet_col]]
    counts = keywords.groupingSets(grouping_sets, "keyword", "topic", facet_col).agg(
        F.when(F.grouping("topic") == 0, F.count("*")).alias("n_in_topic")
    )
    return counts.groupBy("keyword").agg(
        F.sum("n_in_topic").alias("n_docs"),
        F.count(facet_col).alias("n_distinct"),
        F.max(F.struct("n_in_topic", "topic"))["topic"].alias("main_topic"),
    )
