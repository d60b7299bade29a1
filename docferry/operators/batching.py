"""Split rows into batches limited by row count and byte size, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count, islice
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from docferry.workspace import ship_package

Item = TypeVar("Item")


@dataclass(frozen=True)
class BatchLimits:
    """Per-batch limits: at most `max_items` items and, if set, at most `max_bytes` bytes."""

    max_items: int
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.max_items < 1 or (self.max_bytes is not None and self.max_bytes < 1):
            raise ValueError(f"a batch limit must be at least 1: {self}")

    def cut(
        self, items: Iterable[Item], size_fn: Callable[[Item], int]
    ) -> Iterator[list[Item]]:
        """Yield consecutive non-empty batches. An item over the byte limit gets its own batch."""
        byte_limit = self.max_bytes or float("inf")
        batch, batch_bytes = [], 0
        for item in items:
            size = size_fn(item)
            if batch and (
                len(batch) == self.max_items or batch_bytes + size > byte_limit
            ):
                yield batch
                batch, batch_bytes = [], 0
            batch.append(item)
            batch_bytes += size
        if batch:
            yield batch


def generate_task_local_ids() -> Iterator[str]:
    """Generate ids that are unique across the tasks of the current stage."""
    partition_id = TaskContext.get().partitionId()
    return (f"{partition_id}-{index}" for index in count())


def pack_batches(df: DataFrame, limits: BatchLimits, n_bytes: Column) -> DataFrame:
    """Return one row per batch, with a `batch_id` and the input `rows` as an array of structs.

    Each task batches its own rows in order, and closes a batch only when the next row does not
    fit.
    """
    ship_package(df.sparkSession)

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = generate_task_local_ids()
        for record_batch in record_batches:
            lengths = [
                len(batch)
                for batch in limits.cut(record_batch["size"].to_pylist(), int)
            ]
            packed = pa.ListArray.from_arrays(
                [0, *accumulate(lengths)], record_batch["row"]
            )
            batch_ids = pa.array(islice(ids, len(lengths)), pa.string())
            yield pa.record_batch({"batch_id": batch_ids, "rows": packed})

    sized_df = df.select(
        F.struct("*").alias("row"), F.coalesce(n_bytes, F.lit(0)).alias("size")
    )
    schema = StructType().add("batch_id", "string").add("rows", ArrayType(df.schema))
    return sized_df.mapInArrow(pack_partition, schema)
