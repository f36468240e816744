"""Tests for tiled top-k vector search against a brute-force reference implementation."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_topics.llm.queries import nearest_vectors
from corpus_topics.llm.queries_sql import NEAREST_VECTORS_SQL
from corpus_topics.llm.top_k import MAX_SCORE, TilingSettings, quantise, top_k
from tests.llm.support import table, add_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal, get_query_plan

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def reference_top_k(queries, candidates, k):
    def clamped_dot_product(a, b):
        return max(min(sum(x * y for x, y in zip(a, b)), MAX_SCORE), -MAX_SCORE)

    for query_id, query in queries:
        scored = sorted(
            (-clamped_dot_product(query, v), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_vectors_matches_sql_without_cross_join(spark, small_archive):
    result_df = nearest_vectors(spark, small_archive)
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "Broadcast" not in get_query_plan(result_df)
    assert_matches_sql(result_df, NEAREST_VECTORS_SQL, small_archive)


@pytest.mark.parametrize(
    "tiling", [TilingSettings(), TilingSettings(side_bytes=600, fan_in=2)]
)
def test_handles_ties_and_duplicates_regardless_of_tiling(spark, tiling):
    rng = random.Random(1)
    rows = [
        (vec_id, rng.choices([-1, 0, 1], k=3)) for vec_id in rng.sample(range(999), 200)
    ]
    rows += [rows[0]] * 100
    queries = [*rows[:60], rows[1]]
    result_df = top_k(
        table(spark, VECTOR_SCHEMA, queries),
        table(spark, VECTOR_SCHEMA, rows),
        7,
        tiling=tiling,
    )
    assert_rows_equal(result_df, reference_top_k(queries, rows, 7))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, []),
        (2, [3]),
        (3, [2**31 + 1, 1]),
        (4, [2**31 + 3, 1, 5]),
        (5, [-(2**63)] * 2),
    ]
    vectors_df = table(
        spark, VECTOR_SCHEMA, [*valid_rows, (None, [1]), (6, None), (7, [1, None])]
    )
    vectors_df = add_conflicting_columns(vectors_df)
    assert_rows_equal(
        top_k(vectors_df, vectors_df), reference_top_k(valid_rows, valid_rows, 10)
    )


def test_handles_empty_inputs_and_self_matches(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    single_df = table(spark, VECTOR_SCHEMA, [(1, [2])])
    assert not any(
        top_k(*inputs).collect()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
    assert_rows_equal(top_k(single_df, single_df, skip_own_id=False), [(1, 1, 1, 4)])


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [-0.0001, 0.5, 1e30, float("nan"), float("inf"), float("-inf"), None]
    row = (
        spark.createDataFrame([(values,)], "x array<float>")
        .select(quantise(F.col("x")))
        .first()
    )
    assert row[0] == [-1, 512, 2**63 - 1, None, None, None, None]
