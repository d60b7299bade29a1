"""Shared utilities for operators on points, which are rows with a unique `id` and a `vector`.

All vectors must be finite, nonzero and of the same dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.workspace import ship_package


class GroupTotals(NamedTuple):
    """The point count and sum of unit vectors for each non-empty group."""

    groups: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(to_matrix(vectors))


def find_nearest_centers(
    matrix: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest center and the Euclidean distance to it.

    Ties go to the lowest index. Differences are computed row by row, so identical rows get
    identical results regardless of their position in the matrix.
    """
    nearest_indices = np.zeros(len(matrix), dtype=np.int32)
    min_sq_distances = np.full(len(matrix), np.inf)
    for index, center in enumerate(centers):
        diffs = matrix - center
        sq_distances = np.einsum("ij,ij->i", diffs, diffs)
        nearest_indices[sq_distances < min_sq_distances] = index
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return nearest_indices, np.sqrt(min_sq_distances)


def sample_points(points: DataFrame, sample_size: int, num_points: int) -> pa.Table:
    """Sample up to `sample_size` of the `num_points` points, deterministically by id hash."""
    id_hash = F.xxhash64("id")
    candidates = points.filter(
        id_hash / 2.0**64 + 0.5 < (2 * sample_size + 100) / num_points
    )
    return candidates.orderBy(id_hash).limit(sample_size).toArrow()


def compute_group_totals(
    points: DataFrame,
    assign_groups: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
) -> GroupTotals:
    """Count and sum the points' unit vectors by the group ids that `assign_groups` gives them.

    The result is collected to the driver, so the number of groups must be bounded.
    """
    ship_package(points.sparkSession)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_normalized_matrix(batch["vector"])
            groups, inverse = np.unique(
                assign_groups(vectors).astype(np.int64), return_inverse=True
            )
            sums = np.column_stack(
                [np.bincount(inverse, component) for component in vectors.T]
            )
            yield pa.record_batch(
                {
                    "number": groups,
                    "size": np.bincount(inverse),
                    "sum": to_list_array(sums),
                }
            )

    sums = F.array(*[F.sum(F.col("sum")[i]) for i in range(dimensions)])
    totals = (
        points.select("vector")
        .mapInArrow(aggregate_batches, "number bigint, size bigint, sum array<double>")
        .groupBy("number")
        .agg(F.sum("size").alias("size"), sums.alias("sum"))
        .toArrow()
        .sort_by("number")
    )
    return GroupTotals(
        totals["number"].to_numpy(), totals["size"].to_numpy(), to_matrix(totals["sum"])
    )
