"""Expectation-maximisation for models whose term table is within the broadcast limit.

The count matrices are built, materialized and cached once, and are not shuffled again. Each
iteration replicates the term counts to every task and makes one pass, in which the task updates its
documents' topic counts and computes partial sums of the new term counts. The partial sums scale
with the vocabulary size and are combined by tree aggregation, so frequent terms cause no skew.

The replicas and partial sums are shuffled as messages of bounded size. The driver collects the
terms, but never their counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from corpus_topics.config import Priors
from corpus_topics.runtime import (
    ITERATIVE_JOB_CONF,
    ScratchTable,
    default_settings,
    materialize,
    release_unused_shuffles,
)
from corpus_topics.topics import blocks
from corpus_topics.topics.model import TopicModel

# Every task shuffles term counts, so it needs enough document-term pairs to amortize that cost.
MIN_PAIRS_PER_TASK = 150_000
MAX_PAIRS_PER_TASK = 20_000_000

# Truncate the lineage at this interval, so losing an executor recomputes at most this many
# iterations of its partitions. Deeply nested cached plans would also slow down query planning.
LINEAGE_DEPTH = 7

# Above this total size, partial sums are tree-aggregated before every task fetches them. Each level
# of the tree is a shuffle that sums a term range over FAN_IN senders.
MAX_FETCH_BYTES = 8 * 2**20
FAN_IN = 32


@dataclass(frozen=True)
class _Messages:
    """Stored term counts, and each message's ``number``, ``term_range`` and ``log_likelihood``."""

    rows: DataFrame
    headers: list[Row]


@dataclass(frozen=True)
class _IterationResult:
    """The log-likelihood before a pass, and the updated document and term counts after it."""

    log_likelihood: float
    cached_rows: DataFrame
    term_counts: _Messages


class BroadcastTrainer:
    """Holds the state of one EM training run. Call `close` to release its resources."""

    def __init__(self, bags: DataFrame, start: TopicModel, priors: Priors) -> None:
        self._spark = bags.sparkSession
        self._priors = priors
        terms = materialize(
            start.terms.withColumn("row_id", F.monotonically_increasing_id())
        )
        term_table = terms.select("row_id", "term").toArrow()
        self._terms = self._spark.sparkContext.broadcast(
            term_table["term"].combine_chunks()
        )
        self._term_type = terms.schema["term"].dataType
        self._shape = len(term_table), start.n_topics
        self._n_tasks = _task_count(bags)
        self._broadcasts: list[Broadcast] = []
        self._tables: list[ScratchTable] = []
        self._cached: DataFrame | None = None
        self._ahead: _IterationResult | None = None
        self._n_iterations = 0

        documents = start.with_document_counts(bags).repartition(
            self._n_tasks, "doc_id"
        )
        pack_blocks = partial(
            blocks.pack, known_terms=self._terms, n_tasks=self._n_tasks
        )
        self._counts = materialize(documents.mapInArrow(pack_blocks, blocks.SCHEMA))
        with default_settings(self._spark, ITERATIVE_JOB_CONF):
            self._matrices = self._by_task(
                self._counts.select("number", "keys")
            ).persist()
        block_ids = sorted(
            row.number for row in self._matrices.select("number").collect()
        )
        self._first_blocks = list(
            {i % self._n_tasks: i for i in reversed(block_ids)}.values()
        )

        row_ids = self._broadcast(term_table["row_id"].combine_chunks())
        build_messages = partial(
            blocks.first_messages, row_ids=row_ids, n_topics=start.n_topics
        )
        self._term_counts = self._store(terms.mapInArrow(build_messages, blocks.SCHEMA))

    def log_likelihood(self) -> float:
        """Return the log-likelihood of the corpus under the current counts."""
        return self._next_pass().log_likelihood

    def iterate(self) -> None:
        """Run one EM iteration, updating the term and document counts simultaneously."""
        result, self._ahead = self._next_pass(), None
        self._drop_cache()
        self._cached, self._term_counts = result.cached_rows, result.term_counts
        self._counts = self._cached.filter(blocks.IS_BLOCK)
        self._n_iterations += 1
        if self._n_iterations % LINEAGE_DEPTH == 0:
            self._counts = materialize(self._counts)
            self._drop_passes(keep_latest=True)
        elif (
            self._n_iterations > LINEAGE_DEPTH
            and self._n_iterations % LINEAGE_DEPTH == 1
        ):
            release_unused_shuffles(self._spark)

    def model(self) -> TopicModel:
        """Return the current model, which is valid until the next `iterate` or `close`."""
        documents = self._blocks().mapInArrow(blocks.unpack, blocks.UNPACKED_SCHEMA)
        return TopicModel(self._term_rows(), documents, self._priors)

    def close(self) -> None:
        """Release the cached data, broadcast variables and scratch tables."""
        self._drop_passes()
        self._matrices.unpersist()
        self._terms.destroy()

    def _term_rows(self) -> DataFrame:
        """Return all terms with their counts. An empty message per range retains unseen terms."""
        known_terms, (n_terms, n_topics) = self._terms, self._shape
        ranges = self._spark.range(
            math.ceil(n_terms / blocks.terms_per_range(n_topics))
        )
        empty_messages = ranges.select(F.col("id").cast("int").alias("term_range"))
        messages = self._term_counts.rows.unionByName(
            empty_messages, allowMissingColumns=True
        )
        counts_field = StructField("topic_counts", ArrayType(DoubleType()))
        schema = StructType([StructField("term", self._term_type), counts_field])
        return messages.groupBy("term_range").applyInArrow(
            lambda group: blocks.unpack_terms(group, known_terms.value, n_topics),
            schema,
        )

    def _by_task(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_tasks, "number")

    def _blocks(self) -> DataFrame:
        """Join the cached matrices to their current topic counts, shuffling only the counts."""
        counts = self._by_task(self._counts.select("number", "values"))
        return self._matrices.join(counts.hint("shuffle_hash"), "number")

    def _blocks_with_term_counts(self) -> DataFrame:
        """Return the blocks, with each task's first block joined to every term count ``message``.

        There is one row per message, so row size does not grow with the model. Only one of those
        rows retains the block's data.
        """
        block_id = F.explode(F.lit(self._first_blocks).cast("array<int>")).alias(
            "number"
        )
        messages = self._term_counts.rows.select(F.struct("*").alias("message"))
        replicas = self._by_task(messages.select(block_id, "message"))
        keep_block = F.col("message").isNull()
        for header in self._term_counts.headers[:1]:
            same_sender = F.col("message.number") == header.number
            keep_block |= same_sender & (
                F.col("message.term_range") == header.term_range
            )
        block_cols = [
            F.when(keep_block, F.col(name)).alias(name) for name in ("keys", "values")
        ]
        joined = self._blocks().join(replicas.hint("shuffle_hash"), "number", "left")
        return joined.select("number", *block_cols, "message")

    def _drop_passes(self, keep_latest: bool = False) -> None:
        """Release cached pass results and the term counts needed to recompute lost partitions."""
        if self._ahead is not None:
            self._ahead.cached_rows.unpersist()
        self._drop_cache()
        while self._broadcasts:
            self._broadcasts.pop().destroy()
        while len(self._tables) > int(keep_latest):
            self._tables.pop(0).remove()

    def _next_pass(self) -> _IterationResult:
        """Memoize the next pass, as it yields both the current log-likelihood and new counts."""
        if self._ahead is None:
            with default_settings(self._spark, ITERATIVE_JOB_CONF):
                self._ahead = self._run_pass()
        return self._ahead

    def _run_pass(self) -> _IterationResult:
        n_messages = len(self._term_counts.headers)
        em_step = partial(
            blocks.learn, n_messages=n_messages, shape=self._shape, priors=self._priors
        )
        rows = (
            self._blocks_with_term_counts().mapInArrow(em_step, blocks.SCHEMA).persist()
        )

        (n_terms, n_topics), combine = self._shape, partial(
            blocks.TermCountAccumulator, self._shape
        )
        messages = rows.filter(blocks.IS_MESSAGE)
        n_senders = self._n_tasks
        n_ranges = math.ceil(n_terms / blocks.terms_per_range(n_topics))
        sender_id = F.col("number")
        while n_senders > 1 and n_senders * n_terms * n_topics * 8 > MAX_FETCH_BYTES:
            n_senders = math.ceil(n_senders / FAN_IN)
            reducer_id = (sender_id / FAN_IN).cast("int") * n_ranges + F.col(
                "term_range"
            )
            shuffled = messages.repartitionById(n_senders * n_ranges, reducer_id)
            messages = shuffled.mapInArrow(
                lambda batches: combine(batches).messages(), blocks.SCHEMA
            )
            sender_id = F.floor(F.col("number") / n_ranges)
        sums = self._store(messages)
        return _IterationResult(
            math.fsum(header.log_likelihood for header in sums.headers), rows, sums
        )

    def _store(self, messages: DataFrame) -> _Messages:
        self._tables.append(ScratchTable(messages))
        rows = self._tables[-1].rows
        return _Messages(rows, rows.drop("keys", "values").collect())

    def _broadcast(self, value: object) -> Broadcast:
        self._broadcasts.append(self._spark.sparkContext.broadcast(value))
        return self._broadcasts[-1]

    def _drop_cache(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None


def _task_count(bags: DataFrame) -> int:
    n_pairs = bags.agg(F.sum(F.size("terms"))).first()[0] or 0
    n_cores = bags.sparkSession.sparkContext.defaultParallelism
    target_tasks = min(n_cores, math.ceil(n_pairs / MIN_PAIRS_PER_TASK))
    return max(1, target_tasks, math.ceil(n_pairs / MAX_PAIRS_PER_TASK))
