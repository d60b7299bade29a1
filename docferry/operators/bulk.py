"""Send writes to a search service in bounded batches, and record one outcome per document."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.clients.protocols import (
    BulkAction,
    BulkItemResponse,
    BulkClient,
    BulkClientFactory,
    RetryPolicy,
)
from docferry.functions import outcomes
from docferry.functions.nested import record
from docferry.functions.payload import to_json_with_nulls
from docferry.layout import ACCOUNT
from docferry.operators.batching import BatchLimits
from docferry.operators.documents import with_index_metadata
from docferry.workspace import ship_package, write_and_reload

# Request columns carried over to each outcome. `copies` is the request's source record count.
_IDENTITY_COLUMNS = ["sequence", "_id", "version", "copies"]


class WriteRejectedError(RuntimeError):
    """Raised when a document is rejected and `stop_on_rejection` is enabled."""


@dataclass(frozen=True)
class BulkWriter:
    """Configuration for bulk writes to a search service.

    `retry` applies to calls that raise a transient error and, separately, to actions throttled with
    status 429. Any other response is final. A call that still raises after retries fails the task.
    """

    client_factory: BulkClientFactory
    limits: BatchLimits = BatchLimits(max_items=1000, max_bytes=5_000_000)
    retry: RetryPolicy = RetryPolicy()
    stop_on_rejection: bool = False


def _format_bulk_lines(header: Column, body: Column) -> Column:
    return F.concat(
        F.to_json(header), F.lit("\n"), F.coalesce(body, F.lit("null")), F.lit("\n")
    )


def build_index_requests(actions_df: DataFrame, index_name: str) -> DataFrame:
    """Add a `request` column that replaces the whole document using external versioning."""
    header = record(index=F.struct("_index", "_id", "version_type", "version"))
    request = _format_bulk_lines(header, to_json_with_nulls(F.col("_source")))
    with_metadata_df = with_index_metadata(actions_df, index_name)
    return with_metadata_df.withColumns({"request": request, "copies": F.lit(1)})


def build_upsert_requests(envelopes_df: DataFrame, index_name: str) -> DataFrame:
    """Add `_id` and an upsert `request` to each collapsed envelope. Null fields are omitted."""
    header = record(update=record(_index=F.lit(index_name), _id=F.col(ACCOUNT)))
    body = record(doc=F.struct(ACCOUNT, "version", "doc"), doc_as_upsert=F.lit(True))
    request = _format_bulk_lines(header, F.to_json(body))
    return envelopes_df.withColumns({"_id": F.col(ACCOUNT), "request": request})


def bulk_write(
    requests_df: DataFrame,
    writer: BulkWriter,
    outcomes_path: str,
    rejection_reason: Column | None = None,
) -> DataFrame:
    """Send every request and return `tries`, `status`, `error` and `outcome` for each.

    Rows with a non-null `rejection_reason` are not sent, and fail with that reason. Outcomes are
    persisted to `outcomes_path`, so reading them does not resend requests. There is no shuffle. A
    retried task resends its rows, which is safe because the writes are idempotent.
    """
    ship_package(requests_df.sparkSession)

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_BulkTask(writer).send_block, record_batches)

    rejection_reason = F.lit(None) if rejection_reason is None else rejection_reason
    outgoing_df = requests_df.select(
        *_IDENTITY_COLUMNS,
        "request",
        F.octet_length("request").alias("n_bytes"),
        rejection_reason.cast("string").alias("refusal"),
    )
    schema = StructType([outgoing_df.schema[name] for name in _IDENTITY_COLUMNS])
    schema = (
        schema.add("tries", "integer").add("status", "integer").add("error", "string")
    )
    outcome = outcomes.outcome_of(F.col("status"))
    return write_and_reload(
        outgoing_df.mapInArrow(send_partition, schema).withColumn("outcome", outcome),
        outcomes_path,
    )


@dataclass(slots=True)
class _DeliveryState:
    action: BulkAction
    n_bytes: int
    answer: BulkItemResponse | None
    tries: int = 0


class _BulkTask:
    """Sends the bulk requests of one Spark task through a single client."""

    def __init__(self, writer: BulkWriter):
        self._writer = writer

    @cached_property
    def _client(self) -> BulkClient:
        return self._writer.client_factory()

    def send_block(self, record_batch: pa.RecordBatch) -> pa.RecordBatch:
        deliveries = []
        columns = [
            record_batch[name].to_pylist()
            for name in ("sequence", "_id", "version", "request")
        ]
        sizes = record_batch["n_bytes"].to_pylist()
        rejection_reasons = record_batch["refusal"].to_pylist()
        for *action, n_bytes, reason in zip(*columns, sizes, rejection_reasons):
            response = (
                None if reason is None else BulkItemResponse(outcomes.INVALID, reason)
            )
            deliveries.append(_DeliveryState(BulkAction(*action), n_bytes, response))
        self._check([delivery for delivery in deliveries if delivery.answer])

        pending = [delivery for delivery in deliveries if not delivery.answer]
        for batch in self._writer.limits.cut(
            pending, lambda delivery: delivery.n_bytes
        ):
            self._send_until_final(batch)
            self._check(batch)

        results = {
            "tries": pa.array([delivery.tries for delivery in deliveries], pa.int32()),
            "status": pa.array(
                [delivery.answer.status for delivery in deliveries], pa.int32()
            ),
            "error": pa.array(
                [delivery.answer.error for delivery in deliveries], pa.string()
            ),
        }
        return pa.record_batch(
            {name: record_batch[name] for name in _IDENTITY_COLUMNS} | results
        )

    def _send_until_final(self, batch: list[_DeliveryState]) -> None:
        throttled = self._send(batch)
        for delay in self._writer.retry.waits():
            if not throttled:
                return
            time.sleep(delay)
            throttled = self._send(throttled)

    def _send(self, batch: list[_DeliveryState]) -> list[_DeliveryState]:
        """Send one batch, record the responses and return the throttled deliveries."""
        responses = self._writer.retry.call(
            self._client, [delivery.action for delivery in batch]
        )
        if len(responses) != len(batch):
            raise ValueError(
                f"the client gave {len(responses)} answers to {len(batch)} actions"
            )
        for delivery, response in zip(batch, responses):
            delivery.answer = response
            delivery.tries += 1
        return [
            delivery
            for delivery in batch
            if delivery.answer.status == outcomes.THROTTLED
        ]

    def _check(self, completed: list[_DeliveryState]) -> None:
        if not self._writer.stop_on_rejection:
            return
        for delivery in completed:
            if not 200 <= delivery.answer.status <= 299:
                raise WriteRejectedError(
                    f"document {delivery.action.key}: {delivery.answer}"
                )
