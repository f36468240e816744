"""Tests for hashed TF-IDF against hand-computed values."""

from math import log

import pytest

from corpus_topics.operators import buckets
from corpus_topics.runtime import materialize
from tests.support.compare import assert_rows_equal, get_query_plan

# "Aa" and "BB" collide on hash 2112; "ab" hashes to 3105.
TERM_COUNT_ROWS = [
    (1, "Aa", 2),
    (1, "BB", 1),
    (1, "ab", 1),
    (2, "BB", 1),
    (2, "BB", 1),
    (3, None, 1),
]


@pytest.fixture(scope="module")
def counts(spark):
    return materialize(
        spark.createDataFrame(TERM_COUNT_ROWS, "doc_id long, term string, tf long")
    )


@pytest.fixture
def stored_plans(monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(buckets, "materialize", materialize_spy)
    return plans


def test_assigns_terms_to_buckets_without_join(counts, stored_plans, either_strategy):
    assert_rows_equal(
        buckets.hashed_tf_idf(counts).select("doc_id", "bucket", "tf", "score"),
        [
            (1, 2112, 3, 3 * log(4 / 3)),
            (1, 3105, 1, log(2)),
            (2, 2112, 2, 2 * log(4 / 3)),
        ],
    )
    assert stored_plans and not any("Join" in plan for plan in stored_plans)


def test_top_terms_avoids_per_term_lookup_table(counts, monkeypatch):
    original_build = buckets.LookupTable.build
    lookup_sizes = []

    def build_spy(*args, **kwargs):
        lookup = original_build(*args, **kwargs)
        lookup_sizes.append(lookup.n_rows)
        return lookup

    monkeypatch.setattr(buckets.LookupTable, "build", build_spy)
    assert_rows_equal(
        buckets.hashed_top_terms(counts).select("doc_id", "term_rank", "term"),
        [(1, 1, "Aa"), (1, 2, "ab"), (2, 1, "Aa")],
    )
    assert max(lookup_sizes) == 2
