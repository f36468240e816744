"""Tests for toxicity scoring on held-out data and injected sentences with synthetic insults."""

import numpy as np
import pytest

from corpus_topics.llm import noisy_or
from corpus_topics.llm.queries import toxicity_scores
from corpus_topics.llm.tables import read_table
from corpus_topics.llm.toxicity import ToxicitySettings, train_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_random_text,
)
from tests.support.compare import assert_rows_equal

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def planted(spark):
    insults = [f"You blorg{suffix}! " for suffix in ("", "s", "ish", "er")]
    texts = [
        f"{generate_random_text(doc_id, 24, 200)} {insults[doc_id // 4 % 4] * (doc_id % 4 == 0)}You {generate_random_text(-doc_id, 24, 200)}"
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (0, 1), (999, 1)]
    return documents(spark, enumerate(texts)), spark.createDataFrame(
        labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(planted):
    return train_toxicity(*planted)


def test_detects_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = f"😀 {generate_random_text(1, 48_000, 200)} "
    toxic_text = f"{clean_text}«BLORGEST» of all?\nGoodbye."
    toxic_row, clean_row = model.score(
        documents(spark, enumerate([toxic_text, clean_text]))
    ).collect()
    (sentence,) = toxic_row.sentences
    assert toxic_text[sentence.start : sentence.end] == "«BLORGEST» of all?\n"
    assert 1 - toxic_row.score == pytest.approx(
        (1 - clean_row.score) * (1 - sentence.score)
    )
    assert (
        toxic_row.score > 0.9 and clean_row.score < 0.05 and clean_row.sentences == []
    )


def test_sentence_scores_combine_by_noisy_or(spark, model):
    docs_df = documents(spark, enumerate(["", "Blorg.", "Blorg. Blorg."]))
    empty, one_insult, two_insults = model.score(docs_df).collect()
    assert len(two_insults.sentences) == 2
    assert (1 - two_insults.score) * (1 - empty.score) == pytest.approx(
        (1 - one_insult.score) ** 2
    )


def test_edge_case_rows_get_leak_probability_and_are_kept(odd_docs, no_docs, model):
    scored_df = model.score(odd_docs)
    leak_probability = float(noisy_or.hazard_to_probability(model.leak))
    assert_rows_equal(
        scored_df.select("doc_id", "score"),
        [(row[0], leak_probability) for row in EDGE_CASE_ROWS],
    )
    assert_extra_columns_preserved(scored_df, "score", "sentences")
    assert_rows_equal(model.drop_toxic(odd_docs), odd_docs.collect())
    assert model.score(no_docs).collect() == []


def test_training_is_partition_invariant_and_supports_sampling(planted, model):
    docs_df, labels_df = planted
    assert (
        train_toxicity(docs_df.repartition(5), labels_df).weights.tolist()
        == model.weights.tolist()
    )
    sampled_model = train_toxicity(
        docs_df, labels_df, ToxicitySettings(sample_documents=100)
    )
    assert (
        sampled_model.leak != model.leak
        and sampled_model.drop_toxic(docs_df).count() == 300
    )


@pytest.mark.parametrize("labels", [[], [(5, 0)], [(1, 1), (2, 0), (5, 0), (8, 0)]])
def test_model_trained_on_uninformative_labels_drops_no_rows(spark, odd_docs, labels):
    model = train_toxicity(odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.drop_toxic(odd_docs).count() == len(EDGE_CASE_ROWS)


def test_gradient_matches_finite_differences():
    arrays = [0, 1, 1, 2, 0], [0, 0, 1, 2, 2], [0, 0, 1], [True, False, True]
    bags = noisy_or.Bags(*map(np.array, arrays))
    params = np.array([1.5, 2.0, 0.5, -2.0])
    loss, gradient = noisy_or.loss_and_gradient(bags, params, 0.3)
    perturbed_losses = [
        noisy_or.loss_and_gradient(bags, params + 1e-7 * unit, 0.3)[0]
        for unit in np.eye(4)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-5
    )


def test_held_out_recall_and_precision_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.8 * sum(row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
