"""Pack many small integer records into one compressed block per shuffle destination.

This avoids the overhead of one Spark row per word, which takes several times the corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

PACKED_BLOCK_SCHEMA = "destination int, parcel binary"


def pack(columns: np.ndarray) -> bytes:
    """Split equal-length integer columns into byte planes and compress them with Zstandard."""
    byte_view = np.ascontiguousarray(columns, np.int64)[..., None].view(np.uint8)
    return zstandard.compress(byte_view.transpose(0, 2, 1).copy().tobytes(), 1)


def unpack(block: bytes, n_columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        n_columns, 8, -1
    )
    value_bytes = np.zeros((n_columns, planes.shape[2], 8), np.uint8)
    for column, byte_idx in zip(*planes.max(axis=2, initial=0).nonzero()):
        value_bytes[column, :, byte_idx] = planes[column, byte_idx]
    return value_bytes.view(np.int64)[..., 0]


def partition_by_destination(
    destinations: np.ndarray, columns: np.ndarray
) -> dict[int, np.ndarray]:
    """Partition records by destination, preserving order. Destinations must be below 65,536."""
    counts = np.bincount(destinations)
    nonempty = np.flatnonzero(counts)
    ordered = columns.take(
        np.argsort(destinations.astype(np.uint16), kind="stable"), axis=1
    )
    return dict(
        zip(nonempty.tolist(), np.split(ordered, np.cumsum(counts[nonempty]), axis=1))
    )


def to_record_batch(blocks: dict[int, bytes]) -> pa.RecordBatch:
    columns = [
        pa.array(blocks.keys(), pa.int32()),
        pa.array(blocks.values(), pa.binary()),
    ]
    return pa.record_batch(columns, ["destination", "parcel"])


def group_by_destination(blocks: DataFrame) -> GroupedData:
    """Group packed blocks by destination, assigning destinations to partitions round-robin.

    There are too few destinations for hash partitioning to distribute them evenly.
    """
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartitionById(n_partitions, "destination").groupBy("destination")
