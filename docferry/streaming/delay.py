"""Per-update indexing latency, computed from the update and write result streams.

A stream-stream join would have to drop late rows, and would pair every update with every result
for the same account and version. Instead, both streams are appended to one narrow event log, and
each micro-batch recomputes only the updates it can affect, in a single pass over their events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docferry.functions.nested import record
from docferry.functions.outcomes import is_written
from docferry.functions.times import epoch_micros, floor_div, timedelta_to_micros
from docferry.layout import ACCOUNT
from docferry.operators.skew import with_preceding_max
from docferry.sinks.keyed_table import KeyedTable
from docferry.streaming.checkpoints import Checkpoint
from docferry.streaming.event_log import LoggedBatch

_JOIN_KEYS = ["account_id", "version"]


def start_delay_tracking(
    updates: DataFrame,
    results: DataFrame,
    delays: KeyedTable,
    checkpoint: Checkpoint,
    horizon: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Upsert a row per update into `delays`, with its matching write's `result_id` and `delay_ms`.

    The match is the earliest successful write for the same account and version within `horizon`
    after the update arrived. Both columns are null until there is one. Either stream may lag the
    other, and duplicate events count once, so replaying a batch is idempotent.
    """
    horizon_micros = timedelta_to_micros(horizon)

    def process_batch(events_df: DataFrame, batch_label: str) -> None:
        batch = LoggedBatch(
            delays.spark, events_df, f"{delays.path}-events", _JOIN_KEYS
        )
        # New results can match updates one period back; new updates need results one period ahead.
        affected_df = batch.near(
            _match_updates_to_writes(batch.related(-1, 0, 1), horizon_micros), -1, 0
        )
        delays.merge(affected_df.drop("period"), batch_label)

    return checkpoint.for_each_batch(
        _events(updates, results, horizon_micros), process_batch
    )


def _events(updates: DataFrame, results: DataFrame, horizon_micros: int) -> DataFrame:
    """Union updates and successful writes into one stream, bucketed into horizon-length periods."""
    arrivals_df = updates.select(
        "update_id",
        F.col(ACCOUNT).alias("account_id"),
        "version",
        epoch_micros(F.col("received_at")).alias("at"),
    )
    writes_df = results.filter(is_written(F.col("status"))).select(
        "result_id", *_JOIN_KEYS, epoch_micros(F.col("logged_at")).alias("at")
    )
    events_df = arrivals_df.unionByName(writes_df, allowMissingColumns=True).dropna(
        subset=_JOIN_KEYS
    )
    return events_df.withColumn("period", floor_div(F.col("at"), horizon_micros))


def _match_updates_to_writes(events_df: DataFrame, horizon_micros: int) -> DataFrame:
    """Match each update to the first write at or after it, scanning in descending time order.

    Writes have a null update ID, so they sort before updates with the same timestamp. Applying
    bitwise NOT to their timestamp and ID makes the running max select the earliest write.
    """
    result_id = F.col("result_id")
    event_time = F.col("at")
    write_key = F.when(
        result_id.isNotNull(),
        record(at=F.bitwise_not(event_time), id=F.bitwise_not(result_id)),
    )
    sort_order = [event_time.desc(), "update_id", "result_id"]
    delay_micros = F.bitwise_not("next.at") - event_time
    return (
        with_preceding_max(events_df, "next", write_key, _JOIN_KEYS, sort_order)
        .filter(F.col("update_id").isNotNull())
        .select(
            "update_id",
            *_JOIN_KEYS,
            F.when(delay_micros <= horizon_micros, F.bitwise_not("next.id")).alias(
                "result_id"
            ),
            F.when(delay_micros <= horizon_micros, floor_div(delay_micros, 1000)).alias(
                "delay_ms"
            ),
            "period",
        )
    )
