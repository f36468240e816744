"""Batch tagging: train a topic model on a table of texts, then tag every document."""

from __future__ import annotations

from pyspark.sql import DataFrame

from corpus_topics.config import TaggingConfig
from corpus_topics.operators.corpus import Corpus, suggest_stop_words
from corpus_topics.operators.documents import drop_empty, prepare
from corpus_topics.operators.lexicon import Lexicon
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.records import (
    TERM_LIST_COLUMNS,
    build_records,
    rank_own_terms,
    with_keywords,
)
from corpus_topics.operators.segmentation import Segmenter
from corpus_topics.plans.training import TrainingSet
from corpus_topics.runtime import materialize
from corpus_topics.topics.inspection import dominant_topics, topic_term_lists
from corpus_topics.topics.model import TopicModel

RECORD_COLUMNS = (
    "doc_id",
    "document",
    "title",
    *TERM_LIST_COLUMNS,
    "topic",
    "rate",
    "content",
)


def segment(
    texts: DataFrame, lexicon: Lexicon, config: TaggingConfig, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with its bag-of-words representation."""
    return Segmenter(lexicon, config.terms, config.weigh_readings).bags(texts, text_col)


def segment_and_persist(
    texts: DataFrame, lexicon: Lexicon, config: TaggingConfig = TaggingConfig()
) -> DataFrame:
    """Segment non-empty texts and materialize the bags of words to avoid recomputing them."""
    return materialize(segment(drop_empty(texts), lexicon, config))


def tag_corpus(
    corpus: Corpus, model: TopicModel, config: TaggingConfig = TaggingConfig()
) -> DataFrame:
    """Return each document's topic, rate and term lists, using a model trained on this corpus."""
    doc_topics = dominant_topics(model.documents)
    if config.keep_untagged:
        doc_topics = corpus.documents.select("doc_id").join(
            doc_topics, "doc_id", "left"
        )
    topic_lists = topic_term_lists(model.terms, config.keywords.topic_terms)
    doc_terms = rank_own_terms(corpus, config.keywords)
    return with_keywords(doc_topics, doc_terms, topic_lists, config.keywords)


def train_and_tag(corpus: Corpus, config: TaggingConfig = TaggingConfig()) -> DataFrame:
    """Remove suggested stop words if configured, train a topic model and apply `tag_corpus`."""
    if config.stop_percent is not None:
        stop_words = suggest_stop_words(corpus, config.stop_percent)
        corpus = corpus.without(LookupTable.build(stop_words, "term"))
    result = TrainingSet.of(corpus, config.vocabulary).fit(config.topics)
    return tag_corpus(corpus, result.model, config)


def tag_table(
    texts: DataFrame, lexicon: Lexicon, config: TaggingConfig = TaggingConfig()
) -> DataFrame:
    """Build records from a table of ``doc_id``, ``path`` and Chinese or mixed-script ``text``."""
    corpus = Corpus.from_bags(
        segment_and_persist(texts.select("doc_id", "text"), lexicon, config)
    )
    documents = prepare(texts.select("doc_id", "path", "text"))
    records = build_records(documents, train_and_tag(corpus, config), config.titles)
    return records.select(*RECORD_COLUMNS)
