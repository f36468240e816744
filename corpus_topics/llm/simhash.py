"""Near-duplicate detection using SimHash and bit-sliced comparison.

Fingerprints within a small Hamming distance match exactly on some of their bit blocks. Distinct
fingerprints are therefore bucketed by those blocks, and `bit_slices` compares them within each
bucket. No edge is missed, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import list_parent_indices, split_batches
from corpus_topics.llm.bit_slices import BITS, find_pairs_within_radius
from corpus_topics.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from corpus_topics.llm.texts import list_offsets, map_texts, sanitize_text
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.ranking import first_per_group
from corpus_topics.runtime import materialize

HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15
FINGERPRINTS_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle.
        radius: The maximum Hamming distance between matching fingerprints.
        tile_size: Larger buckets are split into parts of about this size, which are compared
            pairwise. Affects the execution plan but never the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 8192

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.tile_size) < 1 or not 0 <= self.radius < BITS:
            raise ValueError("sizes must be positive, and the radius from 0 to 63")

    def fingerprint(self, text: Column) -> Column:
        """Return the 64-bit SimHash fingerprint of a non-null text, as a long.

        The text is ASCII-lowercased and split on ASCII whitespace, and every shingle, including
        repeats, is hashed with XXH64. A bit is set if it is set in more than half of the hashes.
        A text with too few words forms a single shingle, and one with no words has fingerprint 0.
        """

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.binary()).to_pylist()
            packed = b"".join(
                _compute_fingerprint(text, self.shingle_words) for text in encoded
            )
            return pa.array(np.frombuffer(packed, "<i8"))

        return map_texts(text, compute_fingerprints, "bigint")


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, including
    its own. Null, empty and blank texts have fingerprint 0 and match like any other text. Rows are
    matched on text only, never on a shared id. Null ids are ignored, so ``component_id`` is null
    only if every id in the component is null.
    """
    return _assign_components(docs, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id and all columns.

    Ties on the id are broken by the smallest text hash.
    """
    members = (
        _assign_components(docs, settings)
        .groupBy("root", "doc_id", "text_hash")
        .count()
    )
    members = members.withColumn("key", _row_key(F.col("text_hash")))
    survivors = first_per_group(
        members, "root", [F.asc_nulls_last("doc_id"), "text_hash"]
    )
    flagged = members.join(
        survivors.select("key", F.lit(True).alias("stays")), "key", "left"
    )
    # The lookup only needs the rows to drop and the survivors that occur more than once.
    flagged = flagged.filter("stays IS NULL OR count > 1").select(
        "key", "count", "stays"
    )
    duplicates = LookupTable.build(flagged, "key", frequency="count")

    rows = docs.select(F.struct("*").alias("row"), _row_key(F.xxhash64("text")))
    deduped = duplicates.join(rows, "anti")
    repeated_survivors = duplicates.table.filter("stays")
    if not repeated_survivors.isEmpty():
        copies = duplicates.narrowed(repeated_survivors).join(rows, "semi")
        deduped = deduped.unionByName(
            first_per_group(copies, "key", [F.xxhash64(F.to_json("row"))])
        )
    return deduped.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Build edges over distinct ``fingerprint`` values, preserving the matches' connectivity."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "members", FINGERPRINTS_PER_BATCH):
            tiles = batch["members"]
            members = tiles.flatten().to_numpy()
            tile_ends = list_offsets(tiles)[1:][list_parent_indices(tiles)]
            forest = UnionFind(len(members))
            for left, right in find_pairs_within_radius(
                members, tile_ends, settings.radius
            ):
                forest.unite(left, right)
            yield pa.record_batch(forest.links(members))

    return _build_tiles(fingerprints, settings).mapInArrow(find_edges, EDGE_SCHEMA)


def bucket_masks(n_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Return signed bit masks such that any pair within the radius is equal under at least one.

    Such a pair matches on at least ``n`` of ``radius + n`` bit blocks. A larger ``n`` needs more
    masks but gives smaller buckets, so ``n`` grows with the corpus until the average bucket is
    under half a tile.
    """
    for n_equal in range(1, min(settings.radius + 1, BITS - settings.radius) + 1):
        n_blocks = settings.radius + n_equal
        if n_fingerprints / 2 ** (BITS * n_equal / n_blocks) <= settings.tile_size / 2:
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_equal)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _build_tiles(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build bounded ``members`` lists such that every pair within the radius shares a list."""
    fingerprint = F.col("fingerprint")
    masks = [
        F.lit(mask).cast("bigint")
        for mask in bucket_masks(fingerprints.count(), settings)
    ]
    buckets = F.array(
        *(F.xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    entries = fingerprints.select(fingerprint, F.explode(buckets).alias("bucket"))

    skewed_buckets = (
        entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > 2 * settings.tile_size)
    )
    entries = LookupTable.build(skewed_buckets, "bucket", "count").join(entries, "left")
    # A tile is a pair of parts. A non-skewed bucket has two parts, so it forms a single tile.
    n_parts = F.coalesce(F.ceil(F.col("count") / settings.tile_size), F.lit(2))
    part_id = F.pmod(F.xxhash64("bucket", fingerprint), n_parts)
    other_part_ids = F.explode(
        F.array_remove(F.sequence(F.lit(0), n_parts - 1), part_id)
    )
    paired = entries.select(
        "bucket", fingerprint, part_id.alias("own"), other_part_ids.alias("other")
    )
    tiles = paired.groupBy(
        "bucket", F.least("own", "other"), F.greatest("own", "other")
    ).agg(F.sort_array(F.collect_list(fingerprint)).alias("members"))
    return tiles.filter(F.size("members") > 1).select("members")


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Label each row with ``component_id``, ``text_hash`` and its component's ``root`` fingerprint."""
    fingerprint = settings.fingerprint(sanitize_text()).alias("fingerprint")
    rows = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        )
    )
    roots = connected_components(build_fingerprint_edges(fingerprints, settings)).toDF(
        "fingerprint", "root"
    )
    resolved_root = F.coalesce("root", "fingerprint")
    with_roots = materialize(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", resolved_root
        )
    )

    # Only multi-row components need a lookup; every other row is its own component.
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n").alias("n_rows")
    )
    assignments = LookupTable.build(
        components.filter("n_rows > 1"), "root", "n_rows"
    ).join(with_roots)
    assignments = assignments.select("fingerprint", "root", "component_id", "n")
    labelled = LookupTable.build(assignments, "fingerprint", "n").join(rows, "left")
    resolved_id = F.coalesce("component_id", "doc_id")
    return labelled.withColumns({"root": resolved_root, "component_id": resolved_id})


def _row_key(text_hash: Column) -> Column:
    return F.concat_ws(":", text_hash, "doc_id").alias("key")
