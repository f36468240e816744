"""Tests for source mixing, using simple water-filling and a sort by ``draw`` as references."""

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from corpus_topics.llm.mixing import plan_mix
from corpus_topics.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    tokenize_words,
)
from tests.support.compare import assert_rows_equal, get_query_plan, collect_sorted_rows


def reference_targets(sizes, budget):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle([5, 2, 1]))), {}
    caps = {name: 3 * size for name, size in sizes.items()}
    while weights:
        level = (budget - sum(targets.values())) / sum(weights.values())
        capped = {
            name: caps[name] for name in weights if level * weights[name] > caps[name]
        }
        targets |= capped or {name: level * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_near_targets(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for (source, _, size), n in Counter(
        (r.source, r.doc_id, r.size) for r in rows
    ).items():
        max_doc_sizes[source] = max(max_doc_sizes[source], n * size)
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes, sizes.total())
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 0.5
        )
        assert 0 <= row.copies <= 3 and row.taken == row.copies * row.size


def test_mix_of_sample_data_approximates_targets_without_python_udfs(
    spark, small_archive
):
    report = source_mix(spark, small_archive)
    assert_near_targets(report.collect())
    assert "Python" not in get_query_plan(report) and "Arrow" not in get_query_plan(
        report
    )


def test_edge_case_rows_are_sized_and_replicated_as_reported(odd_docs):
    mix = plan_mix(odd_docs, (5, 2, 1))
    report = mix.report().collect()
    sizes = [(doc_id, len(tokenize_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_rows_equal(mix.report().select("doc_id", "size"), sizes)
    assert_near_targets(report)
    mixed = mix.apply(odd_docs)
    assert mixed.columns == odd_docs.columns and "Sort" not in get_query_plan(mixed)
    assert_rows_equal(
        mixed.select("doc_id"), [(r.doc_id,) for r in report for _ in range(r.copies)]
    )
    assert_extra_columns_preserved(mixed)


def test_refined_thresholds_match_full_sort_and_samples_are_nested(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('w ', 1 + id % 7)").alias("text"),
        F.expr("CASE WHEN id % 5 > 0 THEN 'hot' END").alias("source"),
    )
    mix = plan_mix(docs, {"hot": 1, None: 1}, shares=(0.1, 0.7))
    rows_by_source = defaultdict(list)
    copies_per_share = []
    for row in mix.sizes.orderBy("draw").collect():
        rows_by_source[row.source_key].append(row)
    for share in mix.shares:
        report = {row.doc_id: row for row in mix.report(share).collect()}
        for sorted_rows in rows_by_source.values():
            first_row = report[sorted_rows[0].doc_id]
            full_passes, remainder = divmod(
                int(first_row.target + 0.5), first_row.source_size
            )
            for row, cumulative_size in zip(
                sorted_rows, accumulate(row.size for row in sorted_rows)
            ):
                assert report[row.doc_id].copies == full_passes + (
                    cumulative_size - row.size / 2 <= remainder
                )
        copies_per_share.append([report[doc_id].copies for doc_id in range(20_000)])
    assert all(smaller <= larger for smaller, larger in zip(*copies_per_share))
    repartitioned_mix = plan_mix(
        docs.repartition(3), {"hot": 1, None: 1}, shares=(0.7,)
    )
    assert collect_sorted_rows(repartitioned_mix.report()) == collect_sorted_rows(
        mix.report(0.7)
    )


def test_budget_above_caps_repeats_weighted_sources_up_to_max_repeats(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "unnamed")])
    report = plan_mix(docs, {"x": 1}, shares=(9,), max_repeats=2).report()
    assert_rows_equal(
        report.select("doc_id", "target", "copies"), [(1, 4.0, 2), (2, 0.0, 0)]
    )


def test_empty_input_produces_empty_mix(no_docs):
    mix = plan_mix(no_docs, (5, 2, 1))
    assert mix.report().isEmpty() and mix.apply(no_docs).isEmpty()
