"""Keep the search records in sync with the streaming change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corpus_topics.plans.stores import RecordStore
from corpus_topics.streaming.launch import start_stream


def start_index_updates(
    changes: DataFrame, store: RecordStore, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch of changes to a record store, initializing the store if needed.

    The query is stateless. Record versions in the store make it safe to apply late, duplicate or
    replayed changes.
    """
    store.initialize()
    writer = changes.writeStream.foreachBatch(lambda batch, _: store.apply(batch))
    return start_stream(writer, store.folder, interval)
