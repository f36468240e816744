"""Resample sources to target weights using hash thresholds computed from histograms.

Each document gets a sampling hash (``draw``) of its ID and text. A source contributes a number of
full passes over its documents, plus one more copy of those whose hash is below a threshold. The
threshold is found by summing word counts per hash bucket and refining only the bucket in which the
budget is reached. Documents are never sorted, text is never shuffled, and only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_topics.llm.texts import WORD_PATTERN, sanitize_text
from corpus_topics.operators.lookup import LookupTable
from corpus_topics.operators.ranking import number_rows
from corpus_topics.runtime import materialize

Weights = Mapping[str | None, float] | Sequence[float]

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """Sampling thresholds of a corpus for one or more word budgets.

    Samples are nested: a smaller budget never takes more copies of a document than a larger one.

    Attributes:
        sizes: ``doc_id``, ``source_key``, ``size`` and ``draw`` of every document.
        quotas: One row per ``source_key`` and ``share``, with the ``source``, its ``source_size``
            and ``target`` in words, its number of full ``passes`` and its hash ``threshold``.
    """

    sizes: DataFrame
    quotas: LookupTable
    shares: tuple[float, ...]
    seed: int

    def report(self, share: float | None = None) -> DataFrame:
        """Return each document's size, source size and target, sampled words and copy count."""
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return self._with_copies(self.sizes, share).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def apply(self, docs: DataFrame, share: float | None = None) -> DataFrame:
        """Emit each row of `docs` once per sampled copy. `share` defaults to the first planned."""
        keyed = docs.select(
            F.struct("*").alias("row"), _source_join_key(), _sample_hash(self.seed)
        )
        exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return (
            self._with_copies(keyed, share)
            .select("row", exploded_copies)
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame, share: float | None) -> DataFrame:
        share = self.shares[0] if share is None else share
        if share not in self.shares:
            raise ValueError(
                f"this mix was planned for the shares {self.shares}, not {share}"
            )
        quotas = self.quotas.narrowed(self.quotas.table.filter(F.col("share") == share))
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        return quotas.join(df).withColumn("copies", copies.cast("int"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute the sampling thresholds that bring each ``source`` in `docs` to its target weight.

    A document's size is its word count, or 0 for null text. Null is treated as a regular source,
    and sources with no words are not sampled. Documents are never split, so a source misses its
    target by at most half a document. Rows with the same source, ID and text count as one document
    of their combined size. The result is independent of row order and partitioning.

    Args:
        weights: A mapping from source to weight, where missing sources get 0, or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
        shares: Word budgets, as multiples of the corpus's total word count.
        max_repeats: Maximum number of copies of a document. A capped source's shortfall is
            redistributed to the other sources by weight, or dropped if they are capped too.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not shares
        or min(*weight_values, *shares) < 0
        or max_repeats < 1
    ):
        raise ValueError(
            "a mix needs weights and shares of 0 or more, and one repeat at least"
        )
    shares = tuple(dict.fromkeys(map(float, shares)))

    size = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sizes = materialize(
        docs.select("doc_id", _source_join_key(), size, _sample_hash(seed))
    )
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    source_name = F.when(F.col("source_key") != "", F.substr("source_key", F.lit(2)))
    sources = materialize(
        _with_weights(sources.withColumn("source", source_name), weights)
    )

    target_words = F.round("target").cast("bigint")
    pass_words = F.greatest("source_size", F.lit(1))
    quotas = reduce(
        DataFrame.union,
        (_with_target_sizes(sources, share, max_repeats) for share in shares),
    ).withColumns(
        {
            "passes": F.call_function("div", target_words, pass_words),
            "budget": target_words % pass_words,
        }
    )
    quotas = quotas.join(
        _find_thresholds(sizes, quotas), ["source_key", "share"], "left"
    )
    quotas = quotas.withColumn("threshold", F.zeroifnull("threshold")).drop("budget")
    return MixPlan(
        sizes, LookupTable.build(quotas, "source_key", "source_size"), shares, seed
    )


def _source_join_key() -> Column:
    """Encode ``source`` as a null-safe join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(
        "source_key"
    )


def _sample_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(hashed, 64 - SAMPLE_HASH_BITS).alias("draw")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.lit(["" if name is None else f"={name}" for name in weights])
        weight_by_key = F.map_from_arrays(
            keys, F.lit([float(w) for w in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_by_key[F.col("source_key")], F.lit(0.0))
        )
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank")
    weight = F.lit([float(w) for w in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked.withColumn("weight", weight).drop("rank")


def _with_target_sizes(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the word budget to sources by weight, up to each source's cap (water-filling)."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_below_cap = weight * words_per_weight < cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_below_cap, cap)),
            F.sum(F.when(is_below_cap, weight)),
        ).first()
        updated = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            target = F.least(weight * words_per_weight, cap.cast("double"))
            return sources.withColumns({"share": F.lit(share), "target": target})
        words_per_weight = updated


def _find_thresholds(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash threshold that brings a source's sampled words closest to each ``budget``."""
    budget, words, low, high = map(F.col, ("budget", "words", "low", "high"))
    pending = quotas.filter(budget > 0).select(
        "source_key", "share", "budget", F.lit(0).cast("bigint").alias("parent")
    )
    candidates = sizes.filter(F.col("size") > 0)
    threshold_dfs = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundary_buckets = materialize(
            _build_histogram(candidates, shift)
            .join(pending, ["source_key", "parent"])
            .withColumn("budget", budget - F.col("words_before"))
            .filter((budget >= 0) & (budget < words))
        )
        threshold = (low + (2 * budget >= words).cast("int")).alias("threshold")
        threshold_dfs.append(
            boundary_buckets.filter(low == high).select(
                "source_key", "share", threshold
            )
        )
        pending = boundary_buckets.filter(low < high).select(
            "source_key", "share", "budget", F.col("bucket").alias("parent")
        )
        if pending.isEmpty():
            break
        candidates = materialize(_filter_to_active_buckets(candidates, pending, shift))
    return reduce(DataFrame.union, threshold_dfs)


def _build_histogram(df: DataFrame, shift: int) -> DataFrame:
    """Sum words per source and hash bucket, with an exclusive running total per parent bucket."""
    buckets = df.groupBy("source_key", F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    parent_window = Window.partitionBy("source_key", "parent").orderBy("bucket")
    return buckets.withColumn("parent", F.shiftright("bucket", BUCKET_BITS)).withColumn(
        "words_before", F.sum("words").over(parent_window) - F.col("words")
    )


def _filter_to_active_buckets(
    df: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Keep only the rows in buckets that still need refining."""
    active_keys = pending.select(
        F.concat_ws(":", "parent", "source_key").alias("cell")
    ).distinct()
    bucket_key = F.concat_ws(":", F.shiftright("draw", shift), "source_key")
    return (
        LookupTable.measure(active_keys, "cell")
        .join(df.withColumn("cell", bucket_key), "semi")
        .drop("cell")
    )
