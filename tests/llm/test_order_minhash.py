"""Tests for Order MinHash using a reference implementation and edited texts."""

import struct
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_topics.llm.order_minhash import (
    CHARACTER_UNITS,
    OrderMinHash,
    likeness,
    to_hex,
    with_signatures,
)
from tests.llm.support import assert_extra_columns_preserved, generate_random_text
from tests.support.compare import get_query_plan


def chained_hash(parts):
    return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42) >> 31


def reference_signature(text, family):
    """Yield each slot's smallest occurrence-numbered k-mer hashes, in text order.

    Each slot ranks the hashes using its own cyclic offset.
    """
    words = text.encode().split()
    occurrences = Counter()
    kmer_hashes = []
    for position in range(len(words)):
        kmer = chained_hash(words[max(position + 1 - family.k, 0) : position + 1])
        occurrence_hash = chained_hash(
            [struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])]
        )
        kmer_hashes.append((position, occurrence_hash if occurrences[kmer] else kmer))
        occurrences[kmer] += 1
    for slot in range(family.n_slots):
        offset = slot * 2**33 // family.n_slots
        ranked = sorted(kmer_hashes, key=lambda entry: (entry[1] - offset) % 2**33)
        yield [kmer for _, kmer in sorted(ranked[: family.tuple_size])]


def compute_similarities(spark, pairs, family=OrderMinHash()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    signatures_df = pairs_df.select(
        *(family.signature(F.col(name)).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in signatures_df.select(likeness(F.col("a"), F.col("b"))).collect()
    ]


@pytest.mark.parametrize(
    "family", [OrderMinHash(), OrderMinHash(k=2, tuple_size=3, n_slots=100)]
)
def test_similarity_matches_reference_implementation(spark, family):
    texts = [generate_random_text(seed, 150, vocabulary=4) for seed in range(12)]
    pairs = [
        (text, f"{text[:300]} {other[:200]}") for text, other in zip(texts, texts[1:])
    ]
    slot_pairs = [
        zip(reference_signature(a, family), reference_signature(b, family))
        for a, b in pairs
    ]
    expected = [sum(a == b for a, b in slots) / family.n_slots for slots in slot_pairs]
    assert (
        compute_similarities(spark, pairs, family) == expected
        and len(set(expected)) > 3
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    first, second, other = (generate_random_text(seed, 400) for seed in range(3))
    text = f"{first} {second}"
    variants = [
        text,
        f"{first} x {second}",
        f"{second} {first}",
        f"{text} {text}",
        other,
    ]
    identical, edited, reordered, repeated, unrelated = compute_similarities(
        spark, [(text, v) for v in variants]
    )
    assert identical == 1 and edited > 0.85 and unrelated == 0
    assert 0.3 < reordered < 0.7 and 0.1 < repeated < 0.45


def test_supports_character_level_kmers(spark):
    family = OrderMinHash(units=CHARACTER_UNITS)
    word = generate_random_text(1, 60).replace(" ", "")
    assert (
        0.7
        < compute_similarities(spark, [(word, f"{word[:99]}😀{word[99:]}")], family)[0]
        < 1
    )


def test_signatures_handle_edge_cases_without_python_udfs_or_shuffle(odd_docs, no_docs):
    signatures_df = with_signatures(odd_docs)
    assert not any(
        operator in get_query_plan(signatures_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    rows = signatures_df.select("text", to_hex(F.col("signature"))).collect()
    text_signatures = {((text or "").strip(), signature) for text, signature in rows}
    assert (
        len(text_signatures)
        == len(dict(text_signatures))
        == len({signature for _, signature in text_signatures})
    )
    assert {len(signature) for _, signature in rows} == {8 * 64}
    assert_extra_columns_preserved(signatures_df, "signature")
    assert with_signatures(no_docs).isEmpty()
