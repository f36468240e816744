"""Check that approximate queries stay within their error bounds relative to exact results."""

from collections import defaultdict

import pytest

from corpus_topics.queries.frequencies import (
    approx_distinct_terms,
    approx_frequent_terms,
)
from corpus_topics.queries.frequencies_sql import TERM_STATS_SQL
from corpus_topics.queries.saved_model import approx_rate_quantiles
from corpus_topics.queries.saved_model_sql import DOMINANT_TOPICS_SQL
from tests.support.archives import write_archive
from tests.support.compare import run_duckdb_query


@pytest.fixture(scope="module")
def long_tailed_archive(tmp_path_factory):
    """Build an archive that exceeds the sketch's capacity, with term counts near its thresholds."""
    frequent_tokens = [f"w{n}" for n in range(1, 300) for _ in range(n)]
    tokens = [
        *frequent_tokens[::2],
        *(f"rare{n}" for n in range(400_000)),
        *frequent_tokens[1::2],
    ]
    rows = [(i // 100, i % 100, token) for i, token in enumerate(tokens)]
    return write_archive(tmp_path_factory.mktemp("long-tail"), {"doc_tokens": rows})


@pytest.fixture(
    params=["small_archive", "odd_archive", "empty_archive", "long_tailed_archive"]
)
def archive(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, archive):
    _, stats = run_duckdb_query(TERM_STATS_SQL, archive)
    (row,) = approx_distinct_terms(spark, archive).collect()
    assert row.n_tokens == sum(n for _, n, _ in stats)
    assert row.est_terms == pytest.approx(len(stats), rel=0.05)
    assert row.est_pairs == pytest.approx(
        sum(doc_freq for _, _, doc_freq in stats), rel=0.05
    )


def test_approx_frequent_terms_includes_all_frequent_and_no_rare_terms(spark, archive):
    exact_counts = {
        term: n for term, n, _ in run_duckdb_query(TERM_STATS_SQL, archive)[1]
    }
    n_tokens = sum(exact_counts.values())
    rows = approx_frequent_terms(spark, archive).collect()
    assert {term for term, n in exact_counts.items() if n >= n_tokens / 5_000} <= {
        r.term for r in rows
    }
    for row in rows:
        assert row.n_tokens == n_tokens
        assert exact_counts[row.term] >= n_tokens / 10_000
        assert abs(row.est_n - exact_counts[row.term]) <= n_tokens / 10_000


def test_rate_quantiles_are_observed_values_within_rank_tolerance(spark, archive):
    rates = defaultdict(list)
    for _, topic, rate in sorted(
        run_duckdb_query(DOMINANT_TOPICS_SQL, archive)[1], key=lambda row: row[2]
    ):
        rates[topic].append(rate)
    rows = approx_rate_quantiles(spark, archive).collect()
    assert {row.topic: row.n_docs for row in rows} == {
        topic: len(rates[topic]) for topic in rates
    }
    for row in rows:
        for quantile, estimate in zip([0.1, 0.5, 0.9], [row.p10, row.p50, row.p90]):
            ranked_rates = enumerate(rates[row.topic], 1)
            tolerance = 0.01 * row.n_docs + 1
            candidates = [
                rate
                for rank, rate in ranked_rates
                if abs(rank - quantile * row.n_docs) <= tolerance
            ]
            assert pytest.approx(estimate, rel=1e-12) in candidates
