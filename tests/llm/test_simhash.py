"""Tests for SimHash near-duplicate detection against brute-force pairwise Hamming distances."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from corpus_topics.llm.bit_slices import find_pairs_within_radius
from corpus_topics.llm.components import connected_components
from corpus_topics.llm.queries import near_duplicate_groups
from corpus_topics.llm.simhash import (
    SimHashSettings,
    bucket_masks,
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    tokenize_words,
)
from tests.support.compare import assert_rows_equal


def plain_fingerprint(text):
    words = tokenize_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints, labels):
    values = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 4
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) < labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(n, max_bit_flips):
    """Generate distinct fingerprints by flipping random bits in one of the first 40."""
    rng = random.Random(n)
    fingerprints = {0: None, 2**64 - 1: None}
    while len(fingerprints) < n:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        fingerprints[rng.choice(list(fingerprints)[:40]) ^ flip_mask] = None
    return np.array(list(fingerprints), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 17, 63])
def test_bit_sliced_search_matches_brute_force_within_each_group(radius):
    values = np.append(
        generate_clustered_fingerprints(299, 9),
        generate_clustered_fingerprints(299, 9)[-1],
    )
    group_ends = np.repeat([1, 64, 130, 300], [1, 63, 66, 170])
    actual = [
        pair
        for batch in find_pairs_within_radius(values, group_ends, radius)
        for pair in zip(*batch)
    ]
    pairs = ((i, j) for i, j in combinations(range(300), 2) if j < group_ends[i])
    expected = [
        (i, j) for i, j in pairs if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_four_bits_apart_share_a_bucket(n_fingerprints, n_masks):
    masks = bucket_masks(n_fingerprints, SimHashSettings())
    rng = random.Random(1)
    assert len(masks) == n_masks
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_connectivity(spark, either_strategy):
    values = generate_clustered_fingerprints(600, 7)
    signed_values = values.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    ).coalesce(2)
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, SimHashSettings(tile_size=16)), 200
    )
    expected = zip(signed_values, reference_connected_components(values, signed_values))
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected if node != root]
    )


def test_connected_components_handles_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(500), 500)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2_000, leaf) for leaf in range(1_000, 2_000)),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (-5, -5), (7, None)], "node long, parent long"
    )
    expected = [
        *((n, 0) for n in range(1, 500)),
        *((n, 1_000) for n in range(1_001, 2_001)),
    ]
    assert_rows_equal(connected_components(edges_df), expected)


def test_near_duplicate_groups_match_reference_on_sample_data(spark, small_archive):
    table = pq.read_table(f"{small_archive}/documents.parquet").to_pydict()
    fingerprints = list(map(plain_fingerprint, table["text"]))
    components = reference_connected_components(fingerprints, table["doc_id"])
    expected = zip(table["doc_id"], map("{:016x}".format, fingerprints), components)
    assert_rows_equal(near_duplicate_groups(spark, small_archive), expected)
    assert len(set(components)) < len(set(fingerprints))


def test_find_near_duplicates_handles_edge_cases(odd_docs):
    group_ids = [1, 1, 1, 4, 5, 5, 6, 6, 6, None, 1, -(2**63), 2**63 - 1, 8]
    fingerprints = np.array(
        [plain_fingerprint(row[1]) for row in EDGE_CASE_ROWS], np.uint64
    ).view(np.int64)
    assert_rows_equal(
        find_near_duplicates(odd_docs),
        zip([r[0] for r in EDGE_CASE_ROWS], fingerprints.tolist(), group_ids),
    )


def test_deduplication_keeps_one_row_per_group(odd_docs, either_strategy):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = [EDGE_CASE_ROWS[index] for index in (0, 3, 4, 6, 7, 9, 11, 12, 13)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "source"), expected)
    assert_extra_columns_preserved(deduplicated_df)


def test_deduplication_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
