"""Start streaming queries that write to a stored table or directory."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter,
    output_path: str,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query. Its checkpoint is stored under ``output_path`` because neither is usable without the other."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option(
            "checkpointLocation", f"{output_path}/checkpoints/{checkpoint_name}"
        )
        .trigger(**trigger)
        .start()
    )
