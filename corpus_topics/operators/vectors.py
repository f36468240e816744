"""Aggregate (document, term ID, count) rows into one sparse vector per document.

Each task pre-aggregates slices of its rows into partial vectors, and only those are shuffled.
Regardless of row order, a slice emits at most one vector per document, bounded by vocabulary size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from corpus_topics.batches import (
    list_parent_indices,
    index_in,
    split_batches,
    group_into_lists,
)

ENTRIES_PER_SLICE = 2**17
VECTOR_COLUMNS = "term_ids array<int>, term_counts array<bigint>"

Batches = Iterator[pa.RecordBatch]


def aggregate_vectors(counts: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Return each document's ascending ``term_ids`` and their summed ``tf`` as ``term_counts``.

    A null ``term_id`` keeps the document in the output without adding an entry. If `n_tasks` is
    unset, the session configuration determines the number of shuffle partitions.
    """
    return _shuffle_and_merge_vectors(
        counts.select("doc_id", "term_id", "tf"), _pack_partial_vectors, n_tasks
    )


def encode_bags(bags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Vectorize bags of words using a broadcast vocabulary, dropping bags with no known term."""
    broadcast_vocab = bags.sparkSession.sparkContext.broadcast(
        vocabulary.select("term", "term_id").toArrow()
    )
    return _shuffle_and_merge_vectors(
        bags.select("doc_id", "terms", "term_counts"),
        partial(_encode_bag_batches, known=broadcast_vocab),
    )


def _shuffle_and_merge_vectors(
    df: DataFrame, pack_fn: Callable[[Batches], Batches], n_tasks: int | None = None
) -> DataFrame:
    schema = StructType([df.schema["doc_id"], *StructType.fromDDL(VECTOR_COLUMNS)])
    partial_vectors = df.mapInArrow(pack_fn, schema)
    partitioned_df = (
        partial_vectors.repartition(n_tasks, "doc_id")
        if n_tasks
        else partial_vectors.repartition("doc_id")
    )
    return partitioned_df.sortWithinPartitions("doc_id").mapInArrow(
        _merge_partial_vectors, schema
    )


def _pack_partial_vectors(batches: Batches) -> Batches:
    for batch in batches:
        buffered_batches, n_rows = [batch], len(batch)
        while n_rows < ENTRIES_PER_SLICE and (batch := next(batches, None)) is not None:
            buffered_batches.append(batch)
            n_rows += len(batch)
        doc_ids, term_ids, counts = pa.concat_batches(buffered_batches).columns
        valid_indices = np.flatnonzero(
            term_ids.is_valid().to_numpy(zero_copy_only=False)
        )
        yield _sum_by_document(
            doc_ids,
            valid_indices,
            term_ids.take(valid_indices),
            counts.take(valid_indices),
        )


def _encode_bag_batches(batches: Batches, known: Broadcast) -> Batches:
    terms, term_ids = (column.combine_chunks() for column in known.value.columns)
    for bags in split_batches(batches, "terms", ENTRIES_PER_SLICE):
        vocab_indices = index_in(bags["terms"].flatten(), terms)
        matched_indices = np.flatnonzero(vocab_indices >= 0)
        entries = term_ids.take(vocab_indices[matched_indices]), bags[
            "term_counts"
        ].flatten().take(matched_indices)
        vectors = _sum_by_document(
            bags["doc_id"],
            list_parent_indices(bags["terms"])[matched_indices],
            *entries,
        )
        yield vectors.filter(vectors["term_ids"].value_lengths().to_numpy() > 0)


def _merge_partial_vectors(batches: Batches) -> Batches:
    """Sum partial vectors sorted by document, carrying each slice's last document into the next."""
    carryover = []
    for batch in split_batches(batches, "term_ids", ENTRIES_PER_SLICE):
        doc_ids, term_ids, counts = pa.concat_batches([*carryover, batch]).columns
        vectors = _sum_by_document(
            doc_ids, list_parent_indices(term_ids), term_ids.flatten(), counts.flatten()
        )
        vectors = vectors.cast(batch.schema)
        yield vectors[:-1]
        carryover = [vectors[-1:]]
    yield from carryover


def _sum_by_document(
    doc_ids: pa.Array, row_indices: np.ndarray, term_ids: pa.Array, counts: pa.Array
) -> pa.RecordBatch:
    """Return one vector per document in first-seen order. `row_indices` index into `doc_ids`."""
    encoded_doc_ids = doc_ids.dictionary_encode(null_encoding="encode")
    keys = (
        encoded_doc_ids.indices.to_numpy().astype(np.int64)[row_indices] << 32
        | term_ids.to_numpy()
    )
    sort_order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
    first_indices = sort_order[group_starts]
    sums = np.add.reduceat(counts.to_numpy()[sort_order], group_starts)
    list_layout = keys[first_indices] >> 32, len(encoded_doc_ids.dictionary)
    columns = {
        "doc_id": encoded_doc_ids.dictionary,
        "term_ids": group_into_lists(term_ids.take(first_indices), *list_layout),
        "term_counts": group_into_lists(sums, *list_layout),
    }
    return pa.record_batch(columns)
