"""Tests for joins and ranking on skewed data where one hot key has a third of the rows."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from corpus_topics.operators import corpus
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.ranking import number_rows, top_per_group
from corpus_topics.runtime import BROADCAST_LIMIT_SETTING
from tests.support.compare import assert_rows_equal, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows split equally among one hot key, null keys and evenly distributed keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 'k0' WHEN 1 THEN concat('k', id % 100) END")
    return spark.range(3_000).withColumn("key", key)


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_regular_join(spark, skewed, either_strategy, how):
    lookup_df = spark.range(60).select(
        F.expr("concat('k', id) AS key"), F.col("id").alias("value")
    )
    joined_df = LookupTable.measure(lookup_df, "key").join(skewed, how, hot_keys=5)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_broadcast_depends_on_byte_size_not_row_count(spark, skewed, no_broadcast):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1000")

    def get_join_plan(value):
        lookup_df = spark.range(1).select(
            F.lit("k0").alias("key"), value.alias("value")
        )
        return get_query_plan(LookupTable.build(lookup_df, "key").join(skewed))

    assert "SortMergeJoin" not in get_join_plan(F.lit("short"))
    assert "SortMergeJoin" in get_join_plan(F.lit("long" * 300))
    assert "SortMergeJoin" in get_join_plan(F.array_repeat(F.lit(0.0), 200))


def test_number_rows_splits_hot_key_across_range_partitions(skewed, many_partitions):
    numbered_df = number_rows(
        skewed, ["key", F.desc("id")], "number", running_sum_of="id"
    )
    assert "SinglePartition" not in get_query_plan(numbered_df)

    sorted_rows = sorted(skewed.collect(), key=lambda row: (row.key or "", -row.id))
    running_sums = accumulate(row.id for row in sorted_rows)
    assert_rows_equal(
        numbered_df,
        [
            (*row, i, total)
            for i, (row, total) in enumerate(zip(sorted_rows, running_sums))
        ],
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, "key", [F.desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_rows_equal(top_df.filter("key = 'k0'"), [(2997, "k0", 1), (2994, "k0", 2)])


def test_term_count_partitions_scale_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(corpus, "TEXT_BYTES_PER_TASK", 1_100)
    n_docs = 300 * spark.sparkContext.defaultParallelism
    texts_df = spark.range(n_docs).selectExpr("id AS doc_id", "'tax fee tax' AS text")
    counts_df = corpus.Corpus.from_spaced_texts(texts_df).materialized().counts
    assert (
        max(n for _, n in counts_df.groupBy(F.spark_partition_id()).count().collect())
        < 300
    )
    assert_rows_equal(
        counts_df.groupBy("term", "tf").count(),
        [("fee", 1, n_docs), ("tax", 2, n_docs)],
    )


def test_term_count_partitions_scale_with_token_count_and_split_long_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "ROWS_PER_TASK", 200)
    doc_id_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 12 END AS doc_id"
    tokens_df = spark.range(600 * spark.sparkContext.defaultParallelism)
    tokens_df = tokens_df.selectExpr(doc_id_expr, "id DIV 6 AS term", "1L AS tf")
    counts_df = corpus.sum_term_frequencies(tokens_df)
    assert (
        max(n for _, n in counts_df.groupBy(F.spark_partition_id()).count().collect())
        < 200
    )
    assert_rows_equal(
        counts_df.fillna(-2),
        tokens_df.fillna(-2).groupBy("doc_id", "term").count().collect(),
    )
