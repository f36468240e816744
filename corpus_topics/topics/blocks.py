"""The row format passed between broadcast training iterations, and the tasks that process it.

There are two row types, both with pickled arrays in ``keys`` and ``values``:

- block: the IDs, count matrix and topic counts of a few thousand documents. The IDs and matrix
  never change, so each iteration omits them from its output and they are rejoined on ``number``;
- message: the term IDs in one ``term_range``, and their partial counts from task ``number``.

This format lets the JVM copy each row in bulk, and each matrix is built only once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext

from corpus_topics.batches import from_matrix, index_in, split_batches, to_matrix
from corpus_topics.config import Priors
from corpus_topics.topics.numerics import (
    PAIRS_PER_SLICE,
    CountMatrix,
    smoothed_probabilities,
)

SCHEMA = "number int, keys binary, values binary, term_range int, log_likelihood double"
UNPACKED_SCHEMA = "doc_id bigint, topic_counts array<double>"
IS_BLOCK = "term_range IS NULL"
IS_MESSAGE = "term_range IS NOT NULL"
CELLS_PER_MESSAGE = 2**18

Batches = Iterator[pa.RecordBatch]


class TermCountAccumulator:
    """Accumulates term counts and log-likelihood from documents or other tasks' messages."""

    def __init__(
        self, shape: tuple[int, int], messages: Iterable[pa.RecordBatch] = ()
    ) -> None:
        self.counts = np.zeros(shape)
        self.log_likelihood = 0.0
        for batch in messages:
            self.add(batch)

    def add(self, messages: pa.RecordBatch) -> None:
        """Add the partial sums from a batch of messages."""
        self.log_likelihood += sum(messages["log_likelihood"].to_pylist())
        for term_ids, counts in zip(messages["keys"], messages["values"]):
            self.counts[_deserialize(term_ids)] += _deserialize(counts)

    def messages(self) -> Batches:
        """Yield messages for terms with nonzero counts. The first carries the log-likelihood."""
        nonzero_ids = np.flatnonzero(self.counts.any(axis=1)).astype(np.int32)
        ranges = nonzero_ids // terms_per_range(self.counts.shape[1])
        for term_range in np.unique(ranges):
            term_ids = nonzero_ids[ranges == term_range]
            log_likelihood = self.log_likelihood if term_range == ranges[0] else 0.0
            yield _build_row(
                _get_partition_id(),
                _serialize(term_ids),
                _serialize(self.counts[term_ids]),
                term_range,
                log_likelihood,
            )


def terms_per_range(n_topics: int) -> int:
    """Return the number of term-topic matrix rows that fit in one message."""
    return max(1, CELLS_PER_MESSAGE // n_topics)


def first_messages(terms: Batches, row_ids: Broadcast, n_topics: int) -> Batches:
    """Convert ``row_id`` and ``topic_counts`` rows to messages, keyed by index in `row_ids`."""
    accumulator = TermCountAccumulator((len(row_ids.value), n_topics))
    for batch in terms:
        indices = index_in(batch["row_id"], row_ids.value)
        accumulator.counts[indices] = to_matrix(batch["topic_counts"], n_topics)
    yield from accumulator.messages()


def unpack_terms(messages: pa.Table, known_terms: pa.Array, n_topics: int) -> pa.Table:
    """Sum the messages for a single term range into one row per term. Messages may be empty."""
    range_size = terms_per_range(n_topics)
    offset = messages["term_range"][0].as_py() * range_size
    terms = known_terms[offset : offset + range_size]
    sums = np.zeros((len(terms), n_topics))
    non_empty = messages.drop_null().sort_by("number")
    for term_ids, counts in zip(non_empty["keys"], non_empty["values"]):
        sums[_deserialize(term_ids) - offset] += _deserialize(counts)
    return pa.table({"term": terms, "topic_counts": from_matrix(sums)})


def pack(documents: Batches, known_terms: Broadcast, n_tasks: int) -> Batches:
    """Pack bag-of-words rows with ``topic_counts`` into blocks, numbered round-robin by task."""
    for batch_index, batch in enumerate(
        split_batches(documents, "terms", PAIRS_PER_SLICE)
    ):
        matrix = CountMatrix.of_bags(batch, known_terms.value)
        if matrix.n_tokens.any():
            keys = batch["doc_id"].to_numpy(), vars(matrix.with_term_tiles())
            counts = to_matrix(batch["topic_counts"], len(batch["topic_counts"][0]))
            yield _build_row(
                batch_index * n_tasks + _get_partition_id(),
                _serialize(keys),
                _serialize(counts),
            )


def learn(
    rows: Batches, n_messages: int, shape: tuple[int, int], priors: Priors
) -> Batches:
    """Run one training step, yielding each block's topic counts and then this task's term sums.

    Each input row holds a block, a ``message`` with the current term counts, or both. Messages
    normally arrive first, and each is released as soon as it has been accumulated.
    """
    current_totals = TermCountAccumulator(shape)
    buffered_blocks = []
    while n_messages and (batch := next(rows, None)) is not None:
        messages = batch["message"].drop_null()
        current_totals.add(pa.RecordBatch.from_struct_array(messages))
        n_messages -= len(messages)
        buffered_blocks.append(batch.drop_columns("message").drop_null())
    probabilities = smoothed_probabilities(
        current_totals.counts, priors.topic_smoothing
    )
    del current_totals
    accumulator = TermCountAccumulator(shape)
    smoothing = priors.document_smoothing
    for batch in chain(buffered_blocks, rows):
        for number, keys, counts in zip(
            batch["number"], batch["keys"], batch["values"]
        ):
            if not keys.is_valid:
                continue
            matrix = CountMatrix(**_deserialize(keys)[1])
            smoothed = _deserialize(counts) + smoothing
            new_counts, log_likelihood = matrix.learn(
                probabilities, smoothed, accumulator.counts
            )
            accumulator.log_likelihood += log_likelihood
            yield _build_row(
                number.as_py(), pa.nulls(1, pa.binary()), _serialize(new_counts)
            )
    accumulator.counts *= probabilities
    yield from accumulator.messages()


def unpack(blocks: Batches) -> Batches:
    """Unpack blocks into one row per non-empty document.

    Topic counts are rescaled to sum to the document's token count, regardless of stored precision.
    """
    for batch in blocks:
        for keys, values in zip(batch["keys"], batch["values"]):
            doc_ids, matrix_fields = _deserialize(keys)
            non_empty = np.flatnonzero(n_tokens := matrix_fields["n_tokens"])
            counts = _deserialize(values)[non_empty].astype(np.float64)
            counts *= (n_tokens[non_empty] / counts.sum(axis=1))[:, None]
            yield pa.record_batch(
                {"doc_id": doc_ids[non_empty], "topic_counts": from_matrix(counts)}
            )


def _build_row(
    number: int,
    keys: pa.Array,
    values: pa.Array,
    term_range: int | None = None,
    log_likelihood: float = 0.0,
) -> pa.RecordBatch:
    columns = {
        "number": pa.array([number], pa.int32()),
        "keys": keys,
        "values": values,
        "term_range": pa.array([term_range], pa.int32()),
        "log_likelihood": [log_likelihood],
    }
    return pa.record_batch(columns)


def _get_partition_id() -> int:
    return TaskContext.get().partitionId()


def _serialize(value: object) -> pa.Array:
    return pa.array([pickle.dumps(value, pickle.HIGHEST_PROTOCOL)], pa.binary())


def _deserialize(scalar: pa.BinaryScalar) -> Any:
    return pickle.loads(scalar.as_buffer())
