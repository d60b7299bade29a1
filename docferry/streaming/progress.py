"""Indexing progress per run and time window, from the search service's stream of write results.

The job counts each write attempt once and upserts the changed windows after every micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docferry.functions.outcomes import THROTTLED, VERSION_CONFLICT, is_written
from docferry.functions.times import (
    epoch_micros,
    floor_div,
    from_epoch_micros,
    timedelta_to_micros,
)
from docferry.sinks.keyed_table import KeyedTable
from docferry.streaming.checkpoints import Checkpoint
from docferry.streaming.event_log import LoggedBatch

METRIC_KEYS = ("run_id", "window_start")
_DEFAULT_WINDOW = timedelta(minutes=10)
_ATTEMPT_COLUMNS = ("result_id", "run_id", "attempt", "status")


def start_progress_metrics(
    results: DataFrame,
    metrics: KeyedTable,
    checkpoint: Checkpoint,
    window: timedelta = _DEFAULT_WINDOW,
    windows_per_period: int = 144,
) -> StreamingQuery:
    """Count attempts per event-time window, recomputing affected windows to include all late data.

    The attempt log is partitioned and read by period; use shorter periods for high-volume streams.
    """
    window_col = F.col("window_number")

    def process_batch(attempts_df: DataFrame, batch_label: str) -> None:
        keys = ["run_id", "window_number"]
        batch = LoggedBatch(metrics.spark, attempts_df, f"{metrics.path}-events", keys)
        window_start = from_epoch_micros(
            window_col * timedelta_to_micros(window)
        ).alias("window_start")
        metrics.merge(
            batch.related(0).groupBy("run_id", window_start).agg(*_count_aggregates()),
            batch_label,
        )

    window_number = floor_div(
        epoch_micros(F.col("logged_at")), timedelta_to_micros(window)
    )
    windowed_df = results.select(
        *_ATTEMPT_COLUMNS, window_number.alias("window_number")
    )
    period = floor_div(window_col, windows_per_period)
    return checkpoint.for_each_batch(
        windowed_df.withColumn("period", period), process_batch
    )


def _count_aggregates() -> list[Column]:
    status, n_attempts = F.col("status"), F.count("*")
    outcome_counts = {
        "n_indexed": F.count_if(is_written(status)),
        "n_conflicts": F.count_if(status == VERSION_CONFLICT),
        "n_throttled": F.count_if(status == THROTTLED),
    }
    counts = {
        "n_tries": n_attempts,
        **outcome_counts,
        "n_errors": n_attempts - sum(outcome_counts.values()),
        "n_retries": F.count_if(F.col("attempt") > 1),
    }
    return [count.alias(name) for name, count in counts.items()]
