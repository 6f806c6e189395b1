"""Start streaming queries with exactly-once writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.warehouse import Warehouse


def start_stream(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its commit label.

    On restart, Spark replays the unfinished batch with the same rows and the same label, so tables
    skip writes that are already committed. ``every`` is a trigger interval such as ``1 minute``;
    if omitted, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (warehouse.stream_checkpoints / name).path)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .trigger(**trigger)
        .start()
    )
