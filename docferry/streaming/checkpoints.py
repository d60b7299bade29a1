"""Checkpoint and trigger configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docferry.workspace import scratch_scope


@dataclass(frozen=True)
class Checkpoint:
    """The checkpoint location, on shared storage, and the trigger for one streaming job.

    With an `interval` such as '1 minute', the job keeps running on a processing-time trigger.
    Without one, it processes all available data and then stops.
    """

    path: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.path).trigger(
            **trigger
        )

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its label.

        Each batch is cached, so it can be read multiple times. A failed or interrupted batch is
        replayed with the same label after a restart.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with scratch_scope(stream.sparkSession):
                    process_batch(batch_df.persist(), f"{self.path}#{batch_id}")
            finally:
                batch_df.unpersist()

        return self.writer(stream).foreachBatch(run_batch).start()
