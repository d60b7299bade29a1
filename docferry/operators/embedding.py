"""Compute an embedding for each document using a caller-supplied model.

Payloads are built in the JVM and only their JSON text is passed to Python. Vectors are returned in
row order, so no join or shuffle is needed. A retried task repeats its model calls; materialize the
result before reading it more than once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.clients.protocols import (
    Model,
    ModelFactory,
    ModelRejectedError,
    RetryPolicy,
)
from docferry.functions.nested import Field
from docferry.functions.payload import (
    PayloadLayout,
    to_json_with_nulls,
    build_model_payload,
)
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.operators.batching import BatchLimits, generate_task_local_ids
from docferry.operators.documents import attach_vector, drop_document_fields
from docferry.operators.geometry import to_list_array
from docferry.workspace import ship_package

log = logging.getLogger(__name__)

OnError = Literal["raise", "null", "isolate"]

MODEL_BATCH_SIZE = 100
_VECTOR_ARROW_TYPE = pa.list_(pa.float32())


class ModelError(RuntimeError):
    """Raised when a model call fails. The message lists the accounts in the failed batch."""


@dataclass(frozen=True)
class Embedder:
    """Configuration for calling an embedding model.

    `on_error` controls what happens when a call raises or returns the wrong number of vectors,
    after `retry` has handled transient errors:

    - 'raise' fails the job.
    - 'null' logs the failure, sets a null vector for every document in the batch and continues.
    - 'isolate' recursively bisects a batch that raises `ModelRejectedError` to find the rejected
      documents. Only those get a null vector. Any other error fails the job.
    """

    model_factory: ModelFactory
    layout: PayloadLayout = "parallel"
    limits: BatchLimits = BatchLimits(MODEL_BATCH_SIZE)
    concurrency: int = 4
    on_error: OnError = "raise"
    retry: RetryPolicy = RetryPolicy(retries=0)

    def __post_init__(self) -> None:
        if self.concurrency < 1:
            raise ValueError(f"concurrency must be at least 1, not {self.concurrency}")
        if self.on_error not in get_args(OnError):
            raise ValueError(
                f"on_error must be one of {get_args(OnError)}, not {self.on_error!r}"
            )


def embed_documents(
    df: DataFrame, embedder: Embedder, document: str = DOCUMENT
) -> DataFrame:
    """Add `vector`, plus the `call_id` and `model_error` of each row's final model call.

    Rows without a document are not sent to the model, and get nulls in all three columns.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("struct<vector: array<float>, call_id: string, model_error: string>")
    def call_model(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(embedder.concurrency) as pool:
            task = _EmbeddingTask(embedder, pool)
            for accounts, payloads in batches:
                yield task.embed_block(accounts.to_pylist(), payloads.to_pylist())

    body = Field.required(df, document)
    payload = F.when(
        body.column.isNotNull(),
        to_json_with_nulls(build_model_payload(body, embedder.layout)),
    )
    # Mark the UDF as nondeterministic so the optimizer does not duplicate the model calls.
    result = call_model.asNondeterministic()(body[ACCOUNT].typed("string"), payload)
    return df.withColumn("_answer", result).select("*", "_answer.*").drop("_answer")


def embed_bodies(
    df: DataFrame, embedder: Embedder, document: str = DOCUMENT
) -> DataFrame:
    """Convert full documents into index bodies: attach the vector, then drop the helper lists.

    Adds `model_error`, which gives the reason a document could not be embedded.
    """
    embedded_df = attach_vector(
        embed_documents(df, embedder, document), F.col("vector"), document
    )
    return drop_document_fields(
        embedded_df.select(*df.columns, "model_error"), document
    )


class _EmbeddingInput(NamedTuple):
    position: int
    account: Any
    payload: str


class _ModelCall(NamedTuple):
    items: list[_EmbeddingInput]
    vectors: pa.Array
    error: str | None = None


class _EmbeddingTask:
    """Runs the model calls of one Spark task. The model is initialized lazily on first use."""

    def __init__(self, embedder: Embedder, pool: ThreadPoolExecutor):
        self._embedder = embedder
        self._pool = pool
        self._call_ids = generate_task_local_ids()
        self._model: Model | None = None

    def embed_block(
        self, accounts: list[Any], payloads: list[str | None]
    ) -> pa.StructArray:
        items = [
            _EmbeddingInput(position, accounts[position], payload)
            for position, payload in enumerate(payloads)
            if payload is not None
        ]
        if items and self._model is None:
            self._model = self._embedder.model_factory()
        batches = self._embedder.limits.cut(
            items, lambda item: len(item.payload.encode())
        )
        calls = [
            call
            for batch_calls in self._pool.map(self._settle, batches)
            for call in batch_calls
        ]

        call_ids, errors = [], []
        for call in calls:
            call_ids += [next(self._call_ids)] * len(call.items)
            errors += [call.error] * len(call.items)
        vectors = pa.chunked_array(
            [call.vectors for call in calls], _VECTOR_ARROW_TYPE
        ).combine_chunks()
        results = pa.StructArray.from_arrays(
            [vectors, pa.array(call_ids, pa.string()), pa.array(errors, pa.string())],
            names=["vector", "call_id", "model_error"],
        )
        index_by_position = {item.position: index for index, item in enumerate(items)}
        return results.take(
            pa.array(map(index_by_position.get, range(len(payloads))), pa.int32())
        )

    def _settle(self, items: list[_EmbeddingInput]) -> list[_ModelCall]:
        """Embed a batch under the `on_error` policy, and return the final calls in item order."""
        policy = self._embedder.on_error
        try:
            return [_ModelCall(items, self._vectors(items))]
        except Exception as error:
            should_isolate = policy == "isolate" and isinstance(
                error, ModelRejectedError
            )
            if not should_isolate or len(items) == 1:
                accounts = ", ".join(str(item.account) for item in items)
                message = f"model call failed for accounts [{accounts}]: {error!r}"
                if not should_isolate and policy != "null":
                    raise ModelError(message) from error
                log.warning(message)
                return [
                    _ModelCall(
                        items, pa.nulls(len(items), _VECTOR_ARROW_TYPE), repr(error)
                    )
                ]
        middle = len(items) // 2
        return self._settle(items[:middle]) + self._settle(items[middle:])

    def _vectors(self, items: list[_EmbeddingInput]) -> pa.Array:
        vectors = self._embedder.retry.call(
            self._model, [item.payload for item in items]
        )
        if len(vectors) != len(items):
            raise ValueError(f"{len(vectors)} vectors for {len(items)} payloads")
        if isinstance(vectors, np.ndarray) and vectors.ndim == 2:
            return to_list_array(vectors.astype(np.float32, copy=False))
        return pa.array(list(vectors), _VECTOR_ARROW_TYPE)
