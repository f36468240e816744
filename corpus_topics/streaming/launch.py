"""Shared trigger and checkpoint setup for the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_stream(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, storing its checkpoint with its output so the two stay in sync.

    Args:
        writer: The stream writer, with its sink already configured.
        folder: The job's output folder.
        interval: The trigger interval, such as '1 minute'. If ``None``, the query processes all
            available data and then stops, which suits scheduled jobs.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
