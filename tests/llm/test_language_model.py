"""Tests for the language model: exact counts, normalization, and gains on held-out texts."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow.parquet as pq
import pytest

from corpus_topics.llm.language_model import ModelSettings, train_language_model
from corpus_topics.llm.maxent import ContextFeature, MaxEntModel, TokenBatch
from corpus_topics.llm.queries import language_model_scores
from tests.llm.support import EDGE_CASE_ROWS, documents, tokenize_words
from tests.support.compare import assert_rows_equal

END_TOKEN = None


def reference_unigram_scores(training_texts, rows):
    counts = Counter(
        token for text in training_texts for token in [*tokenize_words(text), END_TOKEN]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*tokenize_words(text), END_TOKEN]]
        score = sum(log10((n + 0.1) / total) for n in token_counts)
        yield doc_id, len(token_counts), sum(n > 0 for n in token_counts), score


def test_baseline_matches_reference_and_model_beats_it_on_held_out_texts(
    spark, small_archive
):
    table = pq.read_table(f"{small_archive}/documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"]))
    train_docs = {
        doc_id: text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    }
    scores = language_model_scores(spark, small_archive)
    baseline_scores = scores.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_rows_equal(
        baseline_scores, reference_unigram_scores(train_docs.values(), rows)
    )

    held_out = scores.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == set(table["doc_id"]) - train_docs.keys()
    assert held_out[0].train_tokens == sum(
        len(tokenize_words(text)) + 1 for text in train_docs.values()
    )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.2 * sum(row.n_tokens for row in held_out)


@pytest.mark.parametrize("head_words", [3, 2**18])
def test_untrained_model_matches_baseline_on_edge_cases(odd_docs, head_words):
    model = train_language_model(
        odd_docs, ModelSettings(epochs=0, head_words=head_words)
    )
    rows = sorted(model.score(odd_docs).collect(), key=lambda row: row.base_score)
    expected = reference_unigram_scores(
        [text for _, text, _ in EDGE_CASE_ROWS], EDGE_CASE_ROWS
    )
    assert [row[1:4] for row in rows] == [
        pytest.approx(row[1:]) for row in sorted(expected, key=lambda row: row[3])
    ]
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], rel=1e-3
    )
    n_slots = model.n_distinct + model.outputs.n_shared
    assert model.maxent.masses.sum() == pytest.approx(model.n_tokens + 0.1 * n_slots)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(no_docs, odd_docs):
    model = train_language_model(no_docs)
    assert model.score(no_docs).isEmpty()
    rows = model.score(odd_docs).collect()
    assert all(row.n_known == 0 and -np.inf < row.score < 0 for row in rows)


def test_distributed_training_learns_word_order(spark):
    words = [f"w{i}" for i in range(20)]
    model = train_language_model(
        documents(spark, enumerate([" ".join(words * 20)] * 200))
    )
    docs = documents(spark, enumerate([" ".join(words), " ".join(reversed(words))]))
    forward, backward = model.score(docs).orderBy("doc_id").collect()
    assert backward.score < backward.base_score < forward.score - 15


def test_skip_features_learn_non_adjacent_context_and_probabilities_sum_to_one():
    outputs = np.random.default_rng(1).integers(0, 16, (20_000, 3))
    outputs[:, 2] = outputs[:, 0]

    def make_token_batch(trigrams):
        flat = trigrams.ravel()
        return TokenBatch(flat.astype(np.uint64), flat, np.arange(len(flat)) % 3)

    def predict_third_token_probs(feature):
        model = MaxEntModel.unigram([feature], np.ones((4, 4)), 12)
        model.train(make_token_batch(outputs), 1.0)
        candidates = np.array([[5, 9, last] for last in range(16)])
        return 10 ** model.log10_probabilities(make_token_batch(candidates))[2::3]

    adjacent_probs = predict_third_token_probs(ContextFeature((1,)))
    skip_probs = predict_third_token_probs(ContextFeature((2,)))
    assert [adjacent_probs.sum(), skip_probs.sum()] == pytest.approx([1, 1], abs=1e-5)
    assert adjacent_probs[5] < 0.2 and skip_probs[5] > 0.8
