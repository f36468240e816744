"""Tests for the online LDA log-likelihood against a hand-computed value."""

from math import log

import pytest

from corpus_topics.operators.lookup import LookupTable
from corpus_topics.topics import evaluation
from corpus_topics.topics.model import TopicModel
from corpus_topics.topics.online import online_log_likelihood

# The topics are (1/4, 3/4) and (3/5, 2/5). Document 2 is not in the model, so its mixture is uniform.
EXPECTED_LOG_LIKELIHOOD = (
    3 * log(0.75 / 4 + 0.25 * 0.6) + log(0.75 * 0.75 + 0.25 * 0.4) + 2 * log(1.15 / 2)
)


@pytest.fixture
def fitted(spark):
    def make_df(rows, columns):
        return spark.sql(f"SELECT * FROM VALUES {rows} AS t({columns})")

    vectors_df = make_df(
        "(1L, array(0, 1), array(3L, 1L)), (2L, array(1), array(2L)), (3L, array(), array())",
        "doc_id, term_ids, term_counts",
    )
    vocabulary = LookupTable.measure(
        make_df("('tax', 0), ('fee', 1)", "term, term_id"), "term"
    )
    terms_df = make_df(
        "('tax', array(1D, 3D)), ('fee', array(3D, 2D))", "term, topic_counts"
    )
    documents_df = make_df("(1L, array(3D, 1D))", "doc_id, topic_counts")
    return (
        vectors_df,
        vocabulary,
        TopicModel(terms_df, documents_df, optimizer="online"),
    )


def test_small_model_is_evaluated_without_exploding_bags_of_words(fitted, monkeypatch):
    monkeypatch.setattr(evaluation, "unpack_bags", None)
    assert online_log_likelihood(*fitted) == pytest.approx(
        EXPECTED_LOG_LIKELIHOOD, rel=1e-12
    )


def test_model_over_broadcast_limit_has_same_log_likelihood(fitted, no_broadcast):
    assert online_log_likelihood(*fitted) == pytest.approx(
        EXPECTED_LOG_LIKELIHOOD, rel=1e-12
    )
