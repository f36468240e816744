"""Arithmetic on array columns with one value per topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_counts(n_topics: int) -> Column:
    """Return an array of `n_topics` zeros."""
    return F.array_repeat(F.lit(0.0), n_topics)


def has_topic(counts: Column) -> Column:
    """Return whether any count is positive. Never null."""
    return F.coalesce(F.array_max(counts) > 0, F.lit(False))


def total(counts: Column) -> Column:
    """Sum the counts across all topics."""
    return F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count)


def scale_to_total(weights: Column, target_total: Column | float) -> Column:
    """Scale the topic weights proportionally so that they sum to `target_total`."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, weight: acc + weight,
        lambda weight_sum: F.transform(
            weights, lambda weight: weight * target_total / weight_sum
        ),
    )


def argmax_topic(counts: Column) -> Column:
    """Return the 0-based index of the largest count. Ties resolve to the highest index."""
    position_from_end = F.array_position(F.reverse(counts), F.array_max(counts))
    return (F.size(counts) - position_from_end).cast("int")


def sum_per_topic(counts_col: str, n_topics: int) -> Column:
    """Sum an array column element-wise across rows, with map-side partial aggregation."""
    return F.array(*[F.sum(F.col(counts_col)[topic]) for topic in range(n_topics)])
