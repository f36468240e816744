"""Test that count vectors are built without shuffling one row per document-term pair."""

import random
from collections import Counter

from corpus_topics.operators import vectors
from corpus_topics.operators.corpus import Corpus
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.vocabulary import vectorize_corpus, count_vectors
from corpus_topics.runtime import default_settings
from tests.support.compare import assert_rows_equal, get_query_plan, get_shuffle_columns

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}


def test_counts_are_shuffled_as_vectors(spark):
    terms_df = spark.range(3).selectExpr("string(id) AS term", "int(2 - id) AS term_id")
    counts_df = spark.range(8).selectExpr(
        "id DIV 4 AS doc_id", "string(id % 4) AS term", "id + 1 tf"
    )
    result_df = count_vectors(counts_df, LookupTable.measure(terms_df, "term"))
    assert get_shuffle_columns(result_df) == [["doc_id", "term_ids", "term_counts"]]
    assert_rows_equal(result_df, [(0, [0, 1, 2], [3, 2, 1]), (1, [0, 1, 2], [7, 6, 5])])


def test_bags_are_vectorized_without_explode_within_broadcast_limit(
    spark, either_strategy
):
    terms_df = spark.sql(
        "SELECT * FROM VALUES ('tax', 1), ('fee', 0) AS t(term, term_id)"
    )
    rows = [
        (1, ["tax", "of", "fee"], [2, 9, 1]),
        (2, ["of"], [1]),
        (3, [], []),
        (4, ["tax"], [5]),
    ]
    schema = "doc_id long, terms array<string>, term_counts array<long>"
    corpus = Corpus.from_bags(spark.createDataFrame(rows, schema))
    vocabulary = LookupTable.measure(terms_df, "term")
    result_df = vectorize_corpus(corpus, vocabulary)
    assert ("Generate" not in get_query_plan(result_df)) == vocabulary.is_small
    assert_rows_equal(result_df, [(1, [0, 1], [1, 2]), (4, [1], [5])])

    excluded_terms = LookupTable.measure(
        terms_df.filter("term = 'tax'").select("term"), "term"
    )
    assert_rows_equal(
        vectorize_corpus(corpus.without(excluded_terms), vocabulary), [(1, [0], [1])]
    )


def test_counts_for_duplicate_keys_are_summed_across_partitions_and_batches(spark):
    choice = random.Random(1).choice
    doc_ids = [None, -5, 2**62, *range(9)]
    term_ids = [None, 2**31 - 1, *range(20)]
    rows = [
        (choice(doc_ids), choice(term_ids), choice([1, 2**40])) for _ in range(400)
    ] + [(77, None, 1)]
    counts_by_doc = {doc_id: Counter() for doc_id, _, _ in rows}
    for doc_id, term_id, tf in rows:
        counts_by_doc[doc_id].update({} if term_id is None else {term_id: tf})
    expected = [
        (doc_id, sorted(bag), [bag[t] for t in sorted(bag)])
        for doc_id, bag in counts_by_doc.items()
    ]

    counts_df = spark.createDataFrame(
        rows, "doc_id long, term_id int, tf long"
    ).repartition(5)
    with default_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_rows_equal(vectors.aggregate_vectors(counts_df), expected)


def test_document_spanning_multiple_slices_is_merged_into_one_vector(spark):
    slice_size = vectors.ENTRIES_PER_SLICE
    counts_df = spark.range(0, 3 * slice_size, 1, 1).selectExpr(
        "1L doc_id", "int(id % 3) term_id", "1L tf"
    )
    assert_rows_equal(
        vectors.aggregate_vectors(counts_df), [(1, [0, 1, 2], [slice_size] * 3)]
    )
