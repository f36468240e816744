"""Per-group and global ranking without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_topics.runtime import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within the partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_per_group(
    df: DataFrame, group_col: str, order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank in `rank_col`.

    Spark also applies the limit on the map side, so even a very large group shuffles at most `n`
    rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(df: DataFrame, group_col: str, order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_col, order_by, 1, "_rank").drop("_rank")


def collect_ranked_terms(
    ranked_terms: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Collect each group's small set of top ``term`` values in an array sorted by ``term_rank``."""
    entries = F.sort_array(F.collect_list(F.struct("term_rank", "term")))
    return ranked_terms.groupBy(group_col).agg(entries["term"].alias(output_col))


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, running_sum_of: str | None = None
) -> DataFrame:
    """Assign consecutive 0-based row numbers. The ordering must have no ties.

    Rows are range-partitioned, sorted and materialized so that task retries see the same
    partitions. Each partition's numbers are offset by the row count of all preceding partitions.
    If `running_sum_of` names an integer column, its inclusive cumulative sum is added as
    ``running_sum``.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_place", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    amount = F.col(running_sum_of) if running_sum_of else F.lit(0)
    new_cols = [(F.col("_rows_before") + F.col("_place")).alias(output_col)]
    if running_sum_of:
        partition_running_sum = F.sum(amount).over(
            Window.partitionBy("_range").orderBy("_place")
        )
        new_cols.append(
            (F.col("_amount_before") + partition_running_sum).alias("running_sum")
        )
    offsets = F.broadcast(_partition_offsets(partitioned_df, amount))
    return partitioned_df.join(offsets, "_range").select(*df.columns, *new_cols)


def _partition_offsets(partitioned_df: DataFrame, amount: Column) -> DataFrame:
    """Return, per partition, the row count and sum of `amount` over all preceding partitions."""
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.count("*"), F.sum(amount)).collect()
    )
    partition_ids, row_counts, amounts = (
        zip(*partition_stats) if partition_stats else ((), (), ())
    )
    offsets = {
        "_range": pa.array(partition_ids, pa.int32()),
        "_rows_before": pa.array([0, *accumulate(row_counts)][:-1], pa.int64()),
        "_amount_before": pa.array([0, *accumulate(amounts)][:-1], pa.int64()),
    }
    return partitioned_df.sparkSession.createDataFrame(pa.table(offsets))
