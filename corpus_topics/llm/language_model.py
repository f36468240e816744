"""Score texts with a hashed maximum-entropy language model trained on the corpus.

A text's tokens are its ASCII-lowercased words plus an end token. The most frequent tokens each have
a dedicated `maxent` output. All others are hashed into shared outputs by their first two bytes, and
split an output's probability in proportion to their smoothed counts. Each shared output also has an
unknown token for out-of-vocabulary words, so every word has a probability and they sum to 1.

Word counts are exact and stored in a table that grows with the corpus. Only its most frequent rows
(the head) and the weights are broadcast, and the settings bound the size of both.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_topics.batches import (
    list_parent_indices,
    index_in,
    map_columns_in_batches,
    split_batches,
    group_into_lists,
)
from corpus_topics.llm.broadcasts import broadcast_with_code
from corpus_topics.llm.maxent import ContextFeature, MaxEntModel, TokenBatch
from corpus_topics.llm.texts import (
    SLICE_BYTES,
    list_offsets,
    index_in_large_array,
    sanitize_text,
)
from corpus_topics.runtime import ScratchTable

SMOOTHING = 0.1
PREFIX_BYTES = 2
# Longer words are never broadcast, however frequent. Their counts are joined from the counts table.
MAX_HEAD_WORD_BYTES = 64
COUNT_SLICE_BYTES = 8 * 2**20
ROWS_PER_BLOCK = 1024
TASKS_PER_SUM = 256

UPDATE_SCHEMA = "block bigint, task_group bigint, sums binary"


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Attributes:
        features: Context features extracted from the preceding tokens.
        width: Number of output classes, and of outputs per class.
        hash_bits: The weight table has ``2**hash_bits`` rows of `width` floats.
        merges: Number of weight-averaging rounds per epoch. In each round, the tasks train on one
            shard of the documents.
        head_words: Number of frequent words whose counts are broadcast; the rest are joined.
            Affects only the query plan, not the result.
    """

    features: tuple[ContextFeature, ...] = (
        ContextFeature((1,)),
        ContextFeature((1, 2)),
        ContextFeature((1,), coarse=True),
        ContextFeature((2,), coarse=True),
    )
    width: int = 16
    hash_bits: int = 17
    learning_rate: float = 1.0
    epochs: int = 1
    merges: int = 2
    head_words: int = 2**18

    def __post_init__(self) -> None:
        distances = [
            distance for feature in self.features for distance in feature.distances
        ]
        if (
            not distances
            or min(*distances, self.hash_bits, self.merges, self.width - 1) < 1
        ):
            raise ValueError(
                "a model needs features that look back, a merge and two classes"
            )
        if 4 * self.width << self.hash_bits > 2**30:
            raise ValueError(
                "every task holds the weights, so they must stay within 1 GiB"
            )


@dataclass(frozen=True)
class OutputMapper:
    """Maps a word to an output id: its index in `own`, or a shared hash bucket after those."""

    own: pa.BinaryArray
    n_shared: int

    def of_words(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the output id of each word."""
        prefixes = pc.binary_slice(words, 0, PREFIX_BYTES).dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, prefixes.dictionary.to_pylist()), np.int64
        )
        shared_ids = (
            len(self.own) + checksums[prefixes.indices.to_numpy()] % self.n_shared
        )
        dedicated_ids = index_in(words, self.own)
        return np.where(dedicated_ids >= 0, dedicated_ids, shared_ids)

    def shared_output(self, word: Column) -> Column:
        """Return the column expression equivalent to `of_words` for words not in `own`."""
        return (
            len(self.own) + F.crc32(F.substring(word, 1, PREFIX_BYTES)) % self.n_shared
        )

    def tokens(self, word_lists: pa.ListArray) -> tuple[TokenBatch, pa.DictionaryArray]:
        """Convert word lists to a `TokenBatch`, and also return the dictionary-encoded words."""
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        positions = (
            np.arange(len(words))
            - list_offsets(word_lists)[list_parent_indices(word_lists)]
        )
        indices = words.indices.to_numpy()
        return (
            TokenBatch(
                hashes[indices], self.of_words(words.dictionary)[indices], positions
            ),
            words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    Attributes:
        counts: Each ``word`` in the training texts, as bytes, with its count ``n``.
        head: The most frequent rows of `counts`.
        n_tokens: Total number of training tokens.
        n_distinct: Number of distinct training tokens.
    """

    counts: DataFrame
    head: pa.Table
    n_tokens: int
    n_distinct: int
    outputs: OutputMapper
    maxent: MaxEntModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Score whole texts, returning one row per row of `docs`.

        A null or empty text is scored as just the end token.

        Returns:
            ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
            ``score``, the model's log10 probability of the text; and ``base_score``, its log10
            probability under a unigram baseline with add-0.1 smoothing and one unknown token.
        """
        texts = docs.select("doc_id", sanitize_text().alias("text"))
        scored = self._score_with_head(texts).withColumn(
            "row", F.monotonically_increasing_id()
        )
        scored = ScratchTable(scored).rows

        # Words outside the head were scored as unknown. Correct for those in the counts table.
        rare_words = scored.select("row", F.explode("rare_words").alias("word"))
        known_words = rare_words.join(self.counts, "word")
        corrections = known_words.groupBy("row").agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("rare_gain"),
        )
        scored = scored.drop("rare_words").join(corrections, "row", "left")
        log_counts = F.col("log_counts") + F.zeroifnull("rare_gain")
        smoothed_total = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        return scored.select(
            "doc_id",
            "n_tokens",
            (F.col("n_head") + F.zeroifnull("n_rare_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
                "base_score"
            ),
            (log_counts + F.col("log_share_per_count")).alias("score"),
        )

    def _score_with_head(self, texts: DataFrame) -> DataFrame:
        model_broadcast = broadcast_with_code(
            texts.sparkSession, (self.head, self.outputs, self.maxent)
        )

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in split_batches(batches, "text", SLICE_BYTES):
                yield batch, _score_texts(batch["text"], *model_broadcast.value)

        output_schema = (
            "n_tokens bigint, n_head bigint, log_counts double, log_share_per_count double, "
            "rare_words array<binary>"
        )
        return map_columns_in_batches(texts, ["text"], output_schema, score_batches)


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train the model weights on all documents.

    Each task runs gradient descent on its own partition, starting from the same weights. The deltas
    are then averaged per weight row, weighted by each task's visit count for that row. As a result,
    weights vary slightly with the partitioning, while counts do not. Duplicate rows are counted
    each time, and an empty input produces a model with an empty vocabulary.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    counts = ScratchTable(_count_words(texts.select("text"))).rows
    n_tokens, n_distinct = counts.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()

    n_outputs = settings.width**2
    top_words = _most_frequent_words(counts, max(settings.head_words, n_outputs // 2))
    dedicated = top_words.slice(0, n_outputs // 2)
    mapper = OutputMapper(
        pa.array(dedicated["word"].to_pylist(), pa.binary()), n_outputs - len(dedicated)
    )
    output_counts = _smoothed_output_counts(counts, dedicated, mapper).reshape(
        settings.width, settings.width
    )

    model = MaxEntModel.unigram(settings.features, output_counts, settings.hash_bits)
    for epoch in range(settings.epochs):
        shard_key = F.pmod(F.xxhash64(F.lit(epoch), "doc_id"), F.lit(settings.merges))
        for shard_id in range(settings.merges):
            shard = texts.filter(shard_key == shard_id).select("text")
            _train_and_merge(model, shard, mapper, settings.learning_rate)
    head = top_words.slice(0, settings.head_words)
    return LanguageModel(counts, head, n_tokens, n_distinct, mapper, model)


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercased words as bytes, plus an empty end token that no word can equal."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, "", " ")
    )
    return pc.ascii_split_whitespace(terminated).cast(pa.list_(pa.binary()))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", COUNT_SLICE_BYTES):
            word_counts = split_tokens(batch["text"]).flatten().value_counts()
            yield pa.record_batch(word_counts.flatten(), names=["word", "n"])

    partial_counts = texts.mapInArrow(count_batches, "word binary, n bigint")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent_words(counts: DataFrame, n_words: int) -> pa.Table:
    """Return the top `n_words` short words, using a count histogram to avoid sorting the rest."""
    short_words = counts.filter(F.length("word") <= MAX_HEAD_WORD_BYTES)
    min_count, n_cumulative = 0, 0
    for min_count, n_with_count in (
        short_words.groupBy("n").count().orderBy(F.desc("n")).take(n_words)
    ):
        if (n_cumulative := n_cumulative + n_with_count) >= n_words:
            break
    ranked = (
        short_words.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(n_words)
    )
    return (
        ranked.toArrow()
        .cast(pa.schema({"word": pa.binary(), "n": pa.int64()}))
        .combine_chunks()
    )


def _smoothed_output_counts(
    counts: DataFrame, dedicated: pa.Table, mapper: OutputMapper
) -> np.ndarray:
    """Sum the smoothed word counts per output, including one unknown token per shared output."""
    output_counts = (
        np.append(dedicated["n"].to_numpy(), np.zeros(mapper.n_shared)) + SMOOTHING
    )
    shared_words = counts.filter(~F.col("word").isin(mapper.own.to_pylist()))
    totals = shared_words.groupBy(mapper.shared_output(F.col("word"))).agg(
        F.sum("n"), F.count("*")
    )
    for output_id, n_tokens, n_words in totals.collect():
        output_counts[output_id] += n_tokens + SMOOTHING * n_words
    return output_counts


def _train_and_merge(
    model: MaxEntModel, texts: DataFrame, mapper: OutputMapper, rate: float
) -> None:
    """Train a model copy per partition, then apply the visit-weighted mean delta in place."""
    model_broadcast = broadcast_with_code(texts.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = model_broadcast.value
        local_model = model_broadcast.value.copy()
        for batch in split_batches(batches, "text", SLICE_BYTES):
            tokens, _ = mapper.tokens(split_tokens(batch["text"]))
            local_model.train(tokens, rate)
        visits = (local_model.visits - initial_model.visits).astype(np.float32)[:, None]
        sums = np.hstack(
            [(local_model.weights - initial_model.weights) * visits, visits]
        )
        task_group = TaskContext.get().partitionId() // TASKS_PER_SUM
        for start_row in range(0, len(sums), ROWS_PER_BLOCK):
            if (block := sums[start_row : start_row + ROWS_PER_BLOCK]).any():
                update = {
                    "block": [start_row],
                    "task_group": [task_group],
                    "sums": [block.tobytes()],
                }
                yield pa.record_batch(update)

    # Use a two-level tree aggregation so that no reducer receives updates from every task.
    updates = texts.mapInArrow(train_partition, UPDATE_SCHEMA)
    for keys in (["block", "task_group"], ["block"]):
        updates = updates.groupBy(keys).applyInArrow(_sum_updates, UPDATE_SCHEMA)
    for start_row, _, packed in updates.collect():
        sums = np.frombuffer(packed, np.float32).reshape(-1, model.weights.shape[1] + 1)
        rows, visits = slice(start_row, start_row + len(sums)), sums[:, -1]
        model.weights[rows] += sums[:, :-1] / np.maximum(visits, 1)[:, None]
        model.visits[rows] += visits
    model_broadcast.destroy()


def _sum_updates(updates: pa.Table) -> pa.Table:
    parts = (np.frombuffer(part.as_buffer(), np.float32) for part in updates["sums"])
    total = sum(part.astype(np.float64) for part in parts).astype(np.float32)
    return (
        updates.slice(0, 1)
        .drop_columns("sums")
        .append_column("sums", [[total.tobytes()]])
    )


def _score_texts(
    texts: pa.Array, head: pa.Table, mapper: OutputMapper, model: MaxEntModel
) -> list:
    """Compute the score components of each text, using only the head counts.

    A word's probability is its output's probability times its share of that output's smoothed count.
    """
    word_lists = split_tokens(texts)
    tokens, words = mapper.tokens(word_lists)
    log_prob_per_count = (
        model.log10_probabilities(tokens)
        - np.log10(model.masses).ravel()[tokens.outputs]
    )

    head_indices = index_in_large_array(words.dictionary, head["word"])
    counts = np.append(head["n"].to_numpy(), 0)[head_indices]
    indices = words.indices.to_numpy()
    offsets = list_offsets(word_lists)
    is_rare = (head_indices < 0)[indices]
    token_metrics = [
        (~is_rare).astype(np.int64),
        np.log10(counts + SMOOTHING)[indices],
        log_prob_per_count,
    ]
    rare_words = words.dictionary.take(indices[is_rare])
    return [
        pa.array(np.diff(offsets), pa.int64()),
        *(pa.array(np.add.reduceat(values, offsets[:-1])) for values in token_metrics),
        group_into_lists(
            rare_words, list_parent_indices(word_lists)[is_rare], len(texts)
        ),
    ]
