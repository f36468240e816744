"""Tests for building count vectors from an external segmenter's tokens."""

from corpus_topics.operators import vocabulary
from corpus_topics.operators.lookup import LookupTable
from tests.support.compare import assert_rows_equal, get_shuffle_columns

TOKENS = [
    (1, "tax"),
    (2, "of"),
    (1, "fee"),
    (3, None),
    (1, "tax"),
    (4, "fee"),
    (1, "of"),
]


def make_two_term_lookup(spark):
    vocabulary_df = spark.sql(
        "SELECT * FROM VALUES ('fee', 0), ('tax', 1) AS t(term, term_id)"
    )
    return LookupTable.measure(vocabulary_df, "term")


def test_tokens_are_aggregated_before_shuffle(spark):
    tokens_df = spark.createDataFrame(TOKENS, "doc_id long, token string")
    result = vocabulary.vectorize_tokens(tokens_df, make_two_term_lookup(spark))
    assert get_shuffle_columns(result) == [["doc_id", "term_ids", "term_counts"]]
    assert_rows_equal(
        result, [(1, [0, 1], [1, 2]), (2, [], []), (3, [], []), (4, [0], [1])]
    )


def test_partition_count_scales_with_token_count(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "ROWS_PER_TASK", 50)
    n_tasks = spark.sparkContext.defaultParallelism + 1
    tokens_df = spark.range(50 * n_tasks).selectExpr("id AS doc_id", "'tax' AS token")
    assert (
        vocabulary.vectorize_tokens(
            tokens_df, make_two_term_lookup(spark)
        ).rdd.getNumPartitions()
        == n_tasks
    )
