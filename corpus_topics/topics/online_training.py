"""Online variational Bayes (Hoffman et al., 2010) with terms and documents kept on the executors.

The topics are stored in a table with one row per term. In each step, a join sends every task the
rows for the terms in its partition of the mini-batch. The tasks' expected counts are then shuffled
by term and merged into a new table. The driver only collects the per-topic totals.

Each term's topic ``weights`` are packed as binary, so that the JVM copies them as a single block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from corpus_topics.batches import from_matrix, split_batches
from corpus_topics.config import TopicSettings
from corpus_topics.operators.corpus import BAG_COLUMNS
from corpus_topics.runtime import ITERATIVE_JOB_CONF, ScratchTable, default_settings
from corpus_topics.topics.numerics import PAIRS_PER_SLICE, CountMatrix, exp_digamma

# The learning rate at step t is (LEARNING_OFFSET + t) ** -LEARNING_DECAY, and the initial weights
# are Gamma-distributed with mean 1. All three values are the defaults of Spark ML's optimizer.
LEARNING_OFFSET = 1024
LEARNING_DECAY = 0.51
INIT_GAMMA_SHAPE = 100

# Each task receives the model rows for its terms, so it needs enough document-term pairs to
# amortize that transfer. If the model has more than MAX_CELLS_PER_TASK values, the pairs per task
# are capped so that a task needs no more than that many.
MIN_PAIRS_PER_TASK = 100_000
MAX_PAIRS_PER_TASK = 20_000_000
MAX_CELLS_PER_TASK = 2**25

# The number of model values updated by one task, and the number gathered for one document tile.
CELLS_PER_SHARD = 2**20
CELLS_PER_TILE = 2**19

# A row with a null term_id holds the per-topic totals of one shard.
WEIGHTS_SCHEMA = "term_id int, weights binary"

RecordBatchIterator = Iterator[pa.RecordBatch]


class OnlineLDATrainer:
    """Holds the state of one training run. Call `close` to release its resources."""

    def __init__(
        self,
        vectors: DataFrame,
        n_terms: int,
        batch_fraction: float,
        settings: TopicSettings,
    ) -> None:
        self._spark = vectors.sparkSession
        self._n_terms = n_terms
        self._fraction = batch_fraction
        self._settings = settings
        self._n_steps = 0

        n_docs, n_pairs = vectors.agg(F.count("*"), F.sum(F.size("term_ids"))).first()
        self._batches_per_corpus = n_docs / max(1, math.ceil(batch_fraction * n_docs))
        self._n_tasks = self._task_count(n_pairs or 0)
        self._n_shards = math.ceil(n_terms * settings.n_topics / CELLS_PER_SHARD)

        shards = self._spark.range(self._n_shards, numPartitions=self._n_shards)
        init_weights = partial(
            _init_random_weights,
            n_terms=n_terms,
            n_shards=self._n_shards,
            settings=settings,
        )
        self._topics = ScratchTable(shards.mapInArrow(init_weights, WEIGHTS_SCHEMA))

        task_id = F.pmod(F.hash("doc_id"), self._n_tasks).alias("task")
        bags = vectors.select(
            task_id, "doc_id", F.col("term_ids").alias("terms"), "term_counts"
        )
        with default_settings(self._spark, ITERATIVE_JOB_CONF):
            self._bags = bags.repartitionById(self._n_tasks, "task").persist()

    def iterate(self, iteration: int) -> None:
        """Update the topics from this iteration's mini-batch. Does nothing if it is empty."""
        with default_settings(self._spark, ITERATIVE_JOB_CONF):
            batch = self._bags.filter(
                is_in_mini_batch(iteration, self._fraction, self._settings.seed)
            )
            if batch.isEmpty():
                return
            self._n_steps += 1
            rate = (LEARNING_OFFSET + self._n_steps) ** -LEARNING_DECAY
            e_step = partial(
                _compute_expected_counts,
                scale=self._batches_per_corpus * rate / (1 - rate),
            )
            parts = self._under_topics(batch, e_step, WEIGHTS_SCHEMA).unionByName(
                self._term_rows()
            )
            m_step = partial(
                _update_shard_weights,
                shape=(self._n_terms, self._settings.n_topics),
                n_shards=self._n_shards,
                rate=rate,
                prior=self._settings.priors.topic,
            )
            updated_topics = ScratchTable(
                self._by_shard(parts).mapInArrow(m_step, WEIGHTS_SCHEMA)
            )
        self._topics.remove()
        self._topics = updated_topics

    def terms(self) -> DataFrame:
        """Return ``topic_counts`` per ``term_id``. Valid until the next `iterate` or `close`."""
        return self._term_rows().mapInArrow(
            _decode_topic_counts, "term_id int, topic_counts array<double>"
        )

    def documents(self) -> DataFrame:
        """Infer ``topic_counts`` per ``doc_id``. Valid until the next `iterate` or `close`."""
        counts_field = StructField("topic_counts", ArrayType(DoubleType()))
        schema = StructType([self._bags.schema["doc_id"], counts_field])
        return self._under_topics(self._bags, _infer_document_topic_counts, schema)

    def close(self) -> None:
        """Unpersist the cached documents and remove the topics table."""
        self._bags.unpersist()
        self._topics.remove()

    def _term_rows(self) -> DataFrame:
        return self._topics.rows.filter(F.col("term_id").isNotNull())

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_shards, "term_id")

    def _under_topics(
        self,
        bags: DataFrame,
        func: Callable[..., RecordBatchIterator],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to partitions that hold the required term rows followed by the documents."""
        totals = self._topics.rows.filter(F.col("term_id").isNull()).collect()
        required_terms = bags.select(
            "task", F.explode("terms").alias("term_id")
        ).distinct()
        required_terms = self._by_shard(required_terms).hint("shuffle_hash")
        terms = self._by_shard(self._term_rows()).join(required_terms, "term_id")
        # Use empty arrays, not nulls: a run of null lists takes quadratic time to send to Python.
        terms = terms.withColumns(dict.fromkeys(BAG_COLUMNS, F.array()))
        combined_df = terms.unionByName(bags, allowMissingColumns=True)
        sorted_df = combined_df.repartitionById(
            self._n_tasks, "task"
        ).sortWithinPartitions(F.asc_nulls_last("term_id"), "doc_id")
        totals = sum(np.frombuffer(row.weights) for row in totals)
        func = partial(func, totals=totals, prior=self._settings.priors.document)
        return sorted_df.mapInArrow(func, schema)

    def _task_count(self, n_pairs: int) -> int:
        max_terms = max(1, MAX_CELLS_PER_TASK // self._settings.n_topics)
        max_pairs = MAX_PAIRS_PER_TASK if self._n_terms <= max_terms else max_terms
        n_cores = self._spark.sparkContext.defaultParallelism
        target_parallelism = min(n_cores, math.ceil(n_pairs / MIN_PAIRS_PER_TASK))
        return max(1, target_parallelism, math.ceil(n_pairs / max_pairs))


def is_in_mini_batch(iteration: int, fraction: float, seed: int) -> Column:
    """Return a predicate that samples an iteration's mini-batch, independent of partitioning."""
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}/{iteration}"), "doc_id"), 11
    )
    return hash_bits / 2**53 < fraction


def _init_random_weights(
    shards: RecordBatchIterator, n_terms: int, n_shards: int, settings: TopicSettings
) -> RecordBatchIterator:
    for batch in shards:
        for shard in batch["id"].to_pylist():
            ids = np.arange(shard, n_terms, n_shards)
            rng = np.random.default_rng([settings.seed % 2**64, shard])
            shape = len(ids), settings.n_topics
            yield from _serialize_shard(
                ids, rng.gamma(INIT_GAMMA_SHAPE, 1 / INIT_GAMMA_SHAPE, shape)
            )


def _compute_expected_counts(
    rows: RecordBatchIterator, totals: np.ndarray, prior: float, scale: float
) -> RecordBatchIterator:
    """Yield the expected term-topic counts of a task's documents, multiplied by `scale`."""
    ids, exp_elog_beta, doc_batches = _read_task_inputs(rows, totals)
    counts = np.zeros_like(exp_elog_beta)
    for _, matrix in doc_batches:
        gamma = matrix.variational_weights(exp_elog_beta, prior)
        matrix.with_term_tiles().add_term_factors(exp_elog_beta, gamma, counts)
    counts *= exp_elog_beta
    counts *= scale
    yield from _pack_weights(ids, counts)


def _infer_document_topic_counts(
    rows: RecordBatchIterator, totals: np.ndarray, prior: float
) -> RecordBatchIterator:
    """Yield each document's topic mixture multiplied by its token count."""
    _, exp_elog_beta, doc_batches = _read_task_inputs(rows, totals)
    for doc_ids, matrix in doc_batches:
        counts = matrix.variational_weights(exp_elog_beta, prior)
        counts *= (matrix.n_tokens / counts.sum(axis=1))[:, None]
        yield pa.record_batch({"doc_id": doc_ids, "topic_counts": from_matrix(counts)})


def _read_task_inputs(
    rows: RecordBatchIterator, totals: np.ndarray
) -> tuple[pa.Array, np.ndarray, Iterator[tuple[pa.Array, CountMatrix]]]:
    """Return a task's term ids, their exp(E[ln p]) per topic, and an iterator of document batches.

    Only the ratios between a term's values matter, so each row is scaled to a maximum of 1.
    """
    ids = [pa.array([], pa.int32())]
    beta_chunks = [np.empty((0, len(totals)))]
    first_bags = []
    for batch in rows:
        n_terms = len(batch) - batch["term_id"].null_count
        if n_terms:
            ids.append(pa.array(batch["term_id"][:n_terms].to_numpy().copy()))
            chunk = exp_digamma(
                _unpack_weights(batch["weights"][:n_terms])
            ) / exp_digamma(totals)
            beta_chunks.append(
                chunk / chunk.max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
            )
        if n_terms < len(batch):
            first_bags.append(batch.slice(n_terms))
            break
    known_terms = pa.concat_arrays(ids)
    cells_per_tile = CELLS_PER_TILE // len(totals)
    doc_batches = (
        (bags["doc_id"], CountMatrix.of_bags(bags, known_terms, cells_per_tile))
        for bags in split_batches(chain(first_bags, rows), "terms", PAIRS_PER_SLICE)
    )
    return known_terms, np.concatenate(beta_chunks), doc_batches


def _update_shard_weights(
    parts: RecordBatchIterator,
    shape: tuple[int, int],
    n_shards: int,
    rate: float,
    prior: float,
) -> RecordBatchIterator:
    """Sum a shard's previous weights and scaled counts, then interpolate towards the prior."""
    sums = np.zeros((math.ceil(shape[0] / n_shards), shape[1]))
    shard = None
    for batch in parts:
        ids = batch["term_id"].to_numpy()
        weights = _unpack_weights(batch["weights"])
        shard = ids[0] % n_shards
        # A strictly increasing run of ids has no duplicates, so one vectorized add per run is safe.
        run_starts = np.flatnonzero(np.diff(ids) <= 0) + 1
        for indices, run in zip(
            np.split(ids // n_shards, run_starts), np.split(weights, run_starts)
        ):
            sums[indices] += run
    if shard is not None:
        ids = np.arange(shard, shape[0], n_shards)
        yield from _serialize_shard(ids, (1 - rate) * sums[: len(ids)] + rate * prior)


def _serialize_shard(ids: np.ndarray, weights: np.ndarray) -> RecordBatchIterator:
    yield from _pack_weights(pa.array(ids, pa.int32()), weights)
    yield from _pack_weights(
        pa.nulls(1, pa.int32()), weights.sum(axis=0, keepdims=True)
    )


def _decode_topic_counts(rows: RecordBatchIterator) -> RecordBatchIterator:
    for batch in rows:
        counts = from_matrix(_unpack_weights(batch["weights"]))
        yield pa.record_batch({"term_id": batch["term_id"], "topic_counts": counts})


def _pack_weights(ids: pa.Array, weights: np.ndarray) -> RecordBatchIterator:
    batch_size = max(1, CELLS_PER_TILE // weights.shape[1])
    binary_type = pa.binary(8 * weights.shape[1])
    for start in range(0, len(ids), batch_size):
        rows = weights[start : start + batch_size]
        packed = pa.Array.from_buffers(
            binary_type, len(rows), [None, pa.py_buffer(rows)]
        )
        columns = {
            "term_id": ids[start : start + batch_size],
            "weights": packed.cast(pa.binary()),
        }
        yield pa.record_batch(columns)


def _unpack_weights(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False))).reshape(
        len(packed), -1
    )
