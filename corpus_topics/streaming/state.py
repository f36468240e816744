"""Stateful stream deduplication with no state expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unbounded state outgrows the JVM heap, so use RocksDB unless the session overrides it.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
TASK_GROUPS = 256


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit one full row per key, in the first micro-batch containing it. State holds only keys.

    To limit skew, rows are first deduplicated on the key salted by task group. A hot key with
    millions of duplicates is spread across tasks, and only a few rows reach its final partition.
    """
    salted = stream.withColumn("_task_group", F.spark_partition_id() % TASK_GROUPS)
    partially_deduplicated = salted.dropDuplicates([*keys, "_task_group"]).drop(
        "_task_group"
    )
    return partially_deduplicated.dropDuplicates(list(keys))
