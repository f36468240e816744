"""Single-pass, fixed-memory sketches for sizing a job before computing exact counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Merge sketches in two stages so that no task receives one from every input partition.
MERGE_FAN_IN = 512

# A frequent-items sketch tracking m items has an error below 3.5 / m of the total count.
_SKETCH_ERROR_FACTOR = 3.5


def estimate_distinct(occurrences: DataFrame) -> DataFrame:
    """Return one row with exact ``n_tokens`` and estimated distinct terms and doc-term pairs."""
    sketches = occurrences.groupBy(_merge_group()).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64("term"), HLL_PRECISION).alias("est_terms"),
        F.hll_sketch_agg(F.xxhash64("doc_id", "term"), HLL_PRECISION).alias(
            "est_pairs"
        ),
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("est_terms", "est_pairs")
    ]
    return sketches.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_tokens"), *estimates)


def estimate_frequent_terms(
    occurrences: DataFrame, resolution: int = 10_000
) -> DataFrame:
    """Return the frequent terms with their estimated count ``est_n`` and the exact ``n_tokens``.

    The error bound is ``n_tokens / resolution``. Every term whose true count is at least twice the
    bound is reported, and no term whose true count is below the bound is.
    """
    # Sketch error is under half the bound, so a threshold of 1.5x the bound meets both guarantees.
    max_items_tracked = int(2 * resolution * _SKETCH_ERROR_FACTOR)
    sketches = occurrences.groupBy(_merge_group()).agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
    )
    # Spark cannot combine zero sketches, so group by a constant to get no rows for empty input.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n_tokens"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {resolution})"))
    return merged.select(candidates.alias("term", "est_n"), "n_tokens").filter(
        F.col("est_n") >= 1.5 * F.col("n_tokens") / resolution
    )


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / MERGE_FAN_IN).alias("merge_group")
