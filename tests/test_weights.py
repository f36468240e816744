"""Test TF-IDF, vocabulary selection and count vectors against hand-computed values and Spark ML."""

from math import log

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import functions as F

from corpus_topics.config import VocabularySettings
from corpus_topics.operators.buckets import collision_report, term_buckets
from corpus_topics.operators.corpus import Corpus, term_totals
from corpus_topics.operators.vocabulary import (
    MAX_TOP_K,
    build_vocabulary,
    select_vocabulary,
    count_vectors,
    summarize_training_set,
)
from corpus_topics.operators.weights import collapse_ties, tfidf_scores, top_terms
from corpus_topics.topics.online import make_sparse_vector
from tests.support.compare import assert_rows_equal, get_query_plan

DOCUMENTS = {
    1: "tax tax invoice audit",
    2: "tax refund refund",
    3: "tax budget ledger permit quota salary",
    4: "x",
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (doc, pos, token)
        for doc in DOCUMENTS
        for pos, token in enumerate(DOCUMENTS[doc].split())
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id long, token_no int, token string")
    return Corpus.from_tokens(tokens_df).materialized()


def test_top_terms_include_empty_document_in_idf_and_break_ties_by_term(corpus):
    rare_idf, common_idf = log(5 / 2), log(5 / 4)
    tied_terms = ["budget", "ledger", "permit", "quota"]
    assert_rows_equal(
        top_terms(tfidf_scores(corpus)).select("doc_id", "term_rank", "term", "score"),
        [
            *[
                (1, 1, "audit", rare_idf),
                (1, 2, "invoice", rare_idf),
                (1, 3, "tax", 2 * common_idf),
            ],
            *[(2, 1, "refund", 2 * rare_idf), (2, 2, "tax", common_idf)],
            *[(3, rank, term, rare_idf) for rank, term in enumerate(tied_terms, 1)],
        ],
    )


def test_collapse_ties_keeps_last_term_per_score(corpus):
    assert_rows_equal(
        collapse_ties(top_terms(tfidf_scores(corpus))).select(
            "doc_id", "term_rank", "term"
        ),
        [
            (1, 1, "invoice"),
            (1, 2, "tax"),
            (2, 1, "refund"),
            (2, 2, "tax"),
            (3, 1, "quota"),
        ],
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (VocabularySettings(3), "tax refund audit"),
        (VocabularySettings(min_count=2), "tax refund"),
        (VocabularySettings(MAX_TOP_K + 1, min_count=2), "tax refund"),
        (
            VocabularySettings(None),
            "tax refund audit budget invoice ledger permit quota salary",
        ),
    ],
)
def test_vocabulary_ids_are_ordered_by_frequency_then_term(corpus, settings, expected):
    vocabulary_df = select_vocabulary(term_totals(corpus.counts), settings)
    assert_rows_equal(
        vocabulary_df.select("term_id", "term"), enumerate(expected.split())
    )


def test_summary_counts_only_in_vocabulary_tokens(corpus):
    vocabulary = build_vocabulary(corpus, VocabularySettings(3))
    assert_rows_equal(
        summarize_training_set(vocabulary.table, corpus.n_docs), [(4, 3, 7)]
    )


def test_count_vectors_and_tfidf_scores_match_spark_ml(spark, corpus):
    vocabulary = build_vocabulary(corpus)
    terms = [row.term for row in vocabulary.table.orderBy("term_id").collect()]
    docs_df = spark.createDataFrame(
        [(doc, text.split()) for doc, text in DOCUMENTS.items()]
    )
    counts_df = CountVectorizerModel.from_vocabulary(terms, "_2", "counts").transform(
        docs_df
    )
    tfidf_rows = (
        IDF(inputCol="counts", outputCol="scores")
        .fit(counts_df)
        .transform(counts_df)
        .collect()
    )

    vector_col = make_sparse_vector(len(terms), F.col("term_ids"), F.col("term_counts"))
    vectors = dict(
        count_vectors(corpus.counts, vocabulary).select("doc_id", vector_col).collect()
    )
    assert vectors == {
        row[0]: row.counts for row in tfidf_rows if row.counts.numNonzeros()
    }
    assert_rows_equal(
        tfidf_scores(corpus).select("doc_id", "term", "score"),
        [
            (row[0], terms[index], float(score))
            for row in tfidf_rows
            for index, score in zip(row.scores.indices, row.scores.values)
        ],
    )


def test_collision_report_rejects_non_divisible_bucket_counts(corpus):
    with pytest.raises(ValueError, match="divide"):
        collision_report(corpus.counts, [1000, 1024])


def test_terms_are_hashed_after_aggregation(corpus):
    plan = get_query_plan(term_buckets(corpus.counts))
    assert plan.index("java_method") > plan.rindex("Exchange")
