"""Exact, tiled top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards. Each task multiplies one block
by one shard and keeps each query's top k by partial selection. These lists are then merged by tree
aggregation. Neither side is broadcast or collected, so both can be arbitrarily large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from corpus_topics.batches import group_into_lists
from corpus_topics.runtime import ScratchTable

# Doubles represent integers exactly up to 2**53. Half of that allows for rounding in the bound.
EXACT_DOUBLE_LIMIT = 2.0**52
MAX_SCORE = 2**63 - 1
EXCLUDED_SCORE = -MAX_SCORE - 1
SCORES_PER_BATCH = 2**21
MAX_TASKS_PER_CORE = 64

TOP_K_LIST_SCHEMA = "row bigint, vec_id bigint, shard bigint, best array<struct<loss:bigint, id:bigint>>"


@dataclass(frozen=True)
class TilingSettings:
    """Tuning settings that affect the execution plan but never the result.

    Attributes:
        side_bytes: The approximate size of a query block or a candidate shard.
        fan_in: The maximum number of lists merged per query in one step.
    """

    side_bytes: int = 16 * 2**20
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.side_bytes < 1 or self.fan_in < 2:
            raise ValueError(
                "a tile needs a positive size, and a merge at least two lists"
            )


def quantise(embedding: Column, scale: int = 1024) -> Column:
    """Quantise each component to ``floor(scale * x)``, or to null if it is not finite.

    Integer scores do not depend on summation order, so ties are the same on every machine.
    Components that overflow a long are clamped to its range.
    """
    doubles = embedding.cast("array<double>")
    return F.transform(
        doubles, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    tiling: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return each query's top `k` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need a ``vec_id`` and an integer ``vector``. Rows with a null id, vector or
    component are ignored. Ranks start at 1 and ties are broken by the smaller id. If there are
    fewer than `k` candidates, all are returned. Shorter vectors are zero-padded. Neither queries
    nor candidates are deduplicated. Scores are exact, but clamped to plus or minus 2**63 - 1.

    Args:
        skip_own_id: Exclude candidates that have the same id as the query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, n_queries, query_dim = _prepare_vectors(queries)
    candidates, n_candidates, candidate_dim = _prepare_vectors(candidates)
    dim = max(min(query_dim, candidate_dim), 1)
    rows_per_side = max(tiling.side_bytes // (8 * dim), 1)
    n_blocks = max(-(-n_queries // rows_per_side), 1)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(-(-n_candidates // rows_per_side), -(-cores // n_blocks))
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by data size.
    n_tasks = min(2 * n_blocks * n_shards, MAX_TASKS_PER_CORE * cores)

    def group_by_tile(
        df: DataFrame, split_col: str, n_splits: int, replica_col: str, n_replicas: int
    ) -> GroupedData:
        bucketed = df.withColumn(split_col, F.pmod(F.xxhash64("row"), F.lit(n_splits)))
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        tile = F.col("block").cast("bigint") * n_shards + F.col("shard")
        return (
            replicated.withColumn("tile", tile)
            .repartition(n_tasks, "tile")
            .groupBy("tile")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, dim, k, skip_own_id)

    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    shards = group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    top_k_lists = _merge_top_k_lists(
        blocks.cogroup(shards).applyInArrow(search, TOP_K_LIST_SCHEMA),
        n_shards,
        k,
        tiling,
    )
    return top_k_lists.select(
        F.col("vec_id").alias("query_id"), F.posexplode("best")
    ).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.id").alias("vec_id"),
        (-F.col("col.loss")).alias("score"),
    )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialise valid rows with a ``row`` key; return them, their count and maximum dimension."""
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = typed.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    rows = ScratchTable(valid.withColumn("row", F.monotonically_increasing_id())).rows
    n_rows, max_dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    return rows, n_rows, max_dim or 0


def _merge_top_k_lists(
    top_k_lists: DataFrame, n_lists: int, k: int, tiling: TilingSettings
) -> DataFrame:
    """Merge each query's sorted lists, up to ``tiling.fan_in`` at a time, until one remains."""
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_lists > 1:
        n_lists = -(-n_lists // tiling.fan_in)
        parent_shard = (F.col("shard") % n_lists).alias("shard")
        top_k_lists = top_k_lists.groupBy("row", "vec_id", parent_shard).agg(merged)
    return top_k_lists


def _search_tile(
    block: pa.Table, shard: pa.Table, dim: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top `k` candidates in one shard, sorted by negated score and then id."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries = _to_padded_matrix(block, dim)
    scorer = _ExactScorer(_to_padded_matrix(shard, dim))

    results = [np.empty((3, 0), np.int64)]
    batch_size = max(SCORES_PER_BATCH // max(len(candidate_ids), 1), 1)
    for start in range(0, len(queries) if len(candidate_ids) else 0, batch_size):
        scores = scorer.scores(queries[start : start + batch_size])
        if skip_own_id:
            scores[query_ids[start : start + batch_size, None] == candidate_ids] = (
                EXCLUDED_SCORE
            )
        rows, columns = _select_top_k(scores, min(k, len(candidate_ids)))
        results.append(
            np.array([start + rows, -scores[rows, columns], candidate_ids[columns]])
        )

    results = np.hstack(results)
    query_indices, negated_scores, top_ids = results[:, np.lexsort(results[::-1])]
    entries = pa.StructArray.from_arrays([negated_scores, top_ids], ["loss", "id"])
    keys = {name: block[name].cast(pa.int64()) for name in ("row", "vec_id", "shard")}
    return pa.table(
        {**keys, "best": group_into_lists(entries, query_indices, len(block))}
    )


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores without sorting. Ties keep the leftmost."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = (scores == kth_score) & (kth_score != EXCLUDED_SCORE)
    n_remaining = k - is_above.sum(axis=1)
    overflow_rows = np.flatnonzero(is_tied.sum(axis=1) > n_remaining)
    is_tied[overflow_rows] &= (
        is_tied[overflow_rows].cumsum(axis=1) <= n_remaining[overflow_rows, None]
    )
    return np.nonzero(is_above | is_tied)


class _ExactScorer:
    """Computes inner products in float64 for speed, then recomputes any that may be inexact."""

    def __init__(self, candidates: np.ndarray) -> None:
        self._candidates = candidates
        self._doubles = candidates.astype(np.float64)
        self._norms = np.linalg.norm(self._doubles, axis=1)

    def scores(self, queries: np.ndarray) -> np.ndarray:
        doubles = queries.astype(np.float64)
        with np.errstate(invalid="ignore"):
            scores = (doubles @ self._doubles.T).astype(np.int64)
        norms = np.linalg.norm(doubles, axis=1)
        for row in np.flatnonzero(norms * self._norms.max() >= EXACT_DOUBLE_LIMIT):
            exceeds_limit = norms[row] * self._norms >= EXACT_DOUBLE_LIMIT
            exact_scores = self._candidates[exceeds_limit].astype(object) @ queries[
                row
            ].astype(object)
            scores[row, exceeds_limit] = np.clip(exact_scores, -MAX_SCORE, MAX_SCORE)
        return scores


def _to_padded_matrix(table: pa.Table, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `dim` columns. Extra components would only multiply zeros."""
    vectors = pc.list_slice(table["vector"].combine_chunks(), 0, dim)
    matrix = np.zeros((len(table), dim), np.int64)
    has_value = np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
