"""Tests for distributed online LDA training against a NumPy reference implementation."""

import math
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest

from corpus_topics.config import TopicSettings
from corpus_topics.runtime import default_settings, materialize
from corpus_topics.topics import online_training
from corpus_topics.topics.numerics import exp_digamma
from corpus_topics.topics.online_training import OnlineLDATrainer, is_in_mini_batch

RNG = np.random.default_rng(3)
SETTINGS = TopicSettings(n_topics=4, optimizer="online", doc_prior=0.1, topic_prior=0.3)
N_TERMS, FRACTION = 41, 0.25
VECTORS = {
    doc_id: (
        np.sort(RNG.choice(38, 1 + doc_id, replace=False)),
        RNG.integers(1, 9, 1 + doc_id),
    )
    for doc_id in range(30)
}


def digamma(x):
    shifted = x + 100
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - 1 / (12 * shifted**2)
        + 1 / (120 * shifted**4)
    )
    return series - (1 / np.add.outer(x, np.arange(100))).sum(axis=-1)


def reference_inference(topics, ids, tf):
    """Return a document's topic mixture and the expected topic counts of each of its terms."""
    exp_elog_beta = np.exp(digamma(topics[ids]) - digamma(topics.sum(axis=0)))
    gamma = np.ones(4)
    mean_change = math.inf
    while True:
        topic_counts = exp_elog_beta * np.exp(digamma(gamma) - digamma(gamma.sum()))
        topic_counts *= (tf / topic_counts.sum(axis=1))[:, None]
        if mean_change <= 1e-3:
            return gamma / gamma.sum(), topic_counts
        gamma, previous_gamma = topic_counts.sum(axis=0) + 0.1, gamma
        mean_change = np.abs(gamma - previous_gamma).mean()


def collect_as_matrix(df):
    return np.array([counts for _, counts in sorted(df.collect())])


def test_exp_digamma_is_accurate_for_small_and_large_inputs():
    x = np.geomspace(1 / 300, 1e9, 200)
    assert exp_digamma(x) == pytest.approx(np.exp(digamma(x)), rel=1e-8, abs=0)
    assert exp_digamma(np.ones(1)) == pytest.approx(math.exp(-np.euler_gamma), rel=1e-8)


@pytest.mark.parametrize("split", [False, True])
def test_training_matches_reference_with_and_without_model_sharding(
    spark, monkeypatch, split
):
    if split:
        monkeypatch.setattr(online_training, "CELLS_PER_SHARD", 60)
        monkeypatch.setattr(online_training, "MAX_CELLS_PER_TASK", 160)
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"} if split else {}
    rows = [
        (doc_id, ids.tolist(), tf.tolist()) for doc_id, (ids, tf) in VECTORS.items()
    ]
    schema = "doc_id long, term_ids array<int>, term_counts array<long>"
    vectors_df = materialize(spark.createDataFrame(rows, schema).coalesce(2))

    trainer = OnlineLDATrainer(vectors_df, N_TERMS, FRACTION, SETTINGS)
    with closing(trainer), default_settings(spark, arrow_conf):
        topics = collect_as_matrix(trainer.terms())
        for iteration in range(2):
            trainer.iterate(iteration)
            target = np.full((N_TERMS, 4), 0.3)
            mini_batch = vectors_df.filter(
                is_in_mini_batch(iteration, FRACTION, SETTINGS.seed)
            ).collect()
            assert 0 < len(mini_batch) < 30
            for ids, tf in (VECTORS[row.doc_id] for row in mini_batch):
                target[ids] += reference_inference(topics, ids, tf)[1] * 30 / 8
            topics += (1025 + iteration) ** -0.51 * (target - topics)
        assert collect_as_matrix(trainer.terms()) == pytest.approx(topics, rel=1e-6)
        expected_counts = [
            reference_inference(topics, ids, tf)[0] * tf.sum()
            for ids, tf in VECTORS.values()
        ]
        assert collect_as_matrix(trainer.documents()) == pytest.approx(
            np.array(expected_counts), rel=1e-5
        )


def test_empty_mini_batch_leaves_topics_unchanged(spark):
    columns = "id AS doc_id", "array(0) AS term_ids", "array(2L) AS term_counts"
    with closing(
        OnlineLDATrainer(spark.range(3).selectExpr(*columns), 1, 0.0, SETTINGS)
    ) as trainer:
        terms_before = trainer.terms().collect()
        trainer.iterate(0)
        assert trainer.terms().collect() == terms_before


def test_task_input_contains_no_null_arrays(spark):
    def count_nulls(batches, totals, prior):
        for batch in batches:
            n_nulls = batch["terms"].null_count + batch["term_counts"].null_count
            yield pa.record_batch({"n_rows": [len(batch)], "n_nulls": [n_nulls]})

    columns = "id AS doc_id", "array(0, 1) AS term_ids", "array(2L, 1L) AS term_counts"
    with closing(
        OnlineLDATrainer(spark.range(3).selectExpr(*columns), 2, 1.0, SETTINGS)
    ) as trainer:
        counts_df = trainer._under_topics(
            trainer._bags, count_nulls, "n_rows long, n_nulls long"
        )
        assert tuple(counts_df.groupBy().sum().first()) == (3 + 2, 0)
