"""Persistent running totals, updated exactly once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corpus_topics.runtime import default_settings, releasing_intermediates
from corpus_topics.sinks.incremental import SumByKey, IncrementalTables
from corpus_topics.streaming.launch import start_stream
from corpus_topics.streaming.state import ROCKSDB_STATE_STORE_CONF


class RunningTotals:
    """A table of counts per key. `schema` lists the key columns, then the count columns."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, *keys: str
    ) -> None:
        self._tables = IncrementalTables(spark, folder, {"totals": SumByKey(keys)})
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the totals across all committed batches."""
        if not self._tables.exists():
            return self._tables.spark.createDataFrame([], self._schema)
        return self._tables.read("totals")

    def follow(
        self,
        stream: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        interval: str | None,
        prune: bool = False,
    ) -> StreamingQuery:
        """Start a query that aggregates each micro-batch and adds the result to the totals.

        See `IncrementalTables` for `prune`.
        """
        tables = replace(self._tables, prune=prune)

        @releasing_intermediates()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if tables.has_batch(batch_id):
                # Already applied, but the batch must still be consumed for its state to commit.
                batch.write.format("noop").mode("append").save()
            else:
                tables.update(batch_id, totals=aggregate_batch(batch))

        with default_settings(stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
            writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
            return start_stream(writer, tables.folder, interval)
