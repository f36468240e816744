"""Tests that EM transfers term counts between executors only, in rows of bounded size."""

from contextlib import closing

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_topics.config import TopicSettings
from corpus_topics.runtime import materialize
from corpus_topics.topics import blocks
from corpus_topics.topics.broadcast_training import BroadcastTrainer
from corpus_topics.topics.em import continue_em
from corpus_topics.topics.model import TopicModel
from tests.support.topic_checks import reference_em_step

SETTINGS = TopicSettings(n_topics=512, iterations=1, doc_prior=1.5, topic_prior=1.2)
N_TERMS = 3 * blocks.terms_per_range(SETTINGS.n_topics) + 7
TERM_TOPIC_COUNTS = {
    term: (term + np.arange(SETTINGS.n_topics)) % 5.0 for term in range(N_TERMS)
}

# No document contains a term from the third of the four term ranges.
BAGS_OF_WORDS = {1: {0: 2, 600: 1}, 2: {600: 3, N_TERMS - 1: 4}}


@pytest.fixture(scope="module")
def bags(spark):
    rows = [
        (doc_id, list(bag), list(bag.values())) for doc_id, bag in BAGS_OF_WORDS.items()
    ]
    schema = "doc_id long, terms array<long>, term_counts array<long>"
    return materialize(spark.createDataFrame(rows, schema).coalesce(1))


@pytest.fixture(scope="module")
def start(spark):
    topics = F.sequence(F.lit(0), F.lit(SETTINGS.n_topics - 1))
    counts = F.transform(topics, lambda topic: (F.col("id") + topic) % 5.0).alias(
        "topic_counts"
    )
    terms_df = materialize(
        spark.range(0, N_TERMS, 1, 2).select(F.col("id").alias("term"), counts)
    )
    return TopicModel(terms_df, terms_df.withColumnRenamed("term", "doc_id").limit(0))


def test_training_never_collects_term_counts_to_driver(bags, start, monkeypatch):
    original_to_arrow = type(bags).toArrow
    collected_tables = []

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(bags), "toArrow", spy_to_arrow)
    model = continue_em(bags, start, SETTINGS).model
    assert sum(table.nbytes for table in collected_tables) < 20 * N_TERMS

    expected = reference_em_step(BAGS_OF_WORDS, TERM_TOPIC_COUNTS, {}, 0.5, 0.2)[0]
    terms, counts = zip(*sorted(model.terms.collect()))
    assert list(terms) == list(TERM_TOPIC_COUNTS)
    np.testing.assert_allclose(counts, [expected[term] for term in terms], rtol=1e-9)


def test_row_size_is_bounded_by_message_size(bags, start):
    with closing(BroadcastTrainer(bags, start, SETTINGS.priors)) as trainer:
        table = trainer._blocks_with_term_counts().toArrow()
    max_row_bytes = max(table.take([i]).nbytes for i in range(len(table)))
    assert max_row_bytes < 1.1 * 8 * blocks.CELLS_PER_MESSAGE
    assert len(table["keys"].drop_null()) == 1
