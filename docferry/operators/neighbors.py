"""Approximate nearest neighbors by cosine similarity for every point, in near-linear time.

Each step sorts the points by a key and compares them within fixed-size blocks. The initial keys are
positions on several randomly rotated and shifted Z-order curves (Zhang, Li and Jestes, 2012). Each
refinement round also keys every point by its current best neighbors, since points that share a
neighbor tend to be neighbors themselves (Dong, Charikar and Li, 2011).

The per-point cost of a round is independent of the dataset size. Nothing that grows with the data
is collected or broadcast, and range partitioning spreads large groups of identical vectors across
tasks. Python processes fixed-size chunks regardless of Spark's Arrow batch size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.operators.geometry import (
    sample_points,
    to_list_array,
    to_normalized_matrix,
)
from docferry.workspace import materialize, ship_package

log = logging.getLogger(__name__)

_KEY_BITS = 192
# Arrays are processed in chunks of about this many elements so that they fit in the CPU cache.
_CHUNK_ELEMENTS = 1 << 18
_NEIGHBOR_LIST_SCHEMA = "id bigint, ids array<bigint>, similarities array<double>"


class NeighborSearchResult(NamedTuple):
    """Neighbors (`id`, `rank`, `neighbor_id`, `similarity`) with the search's recall and cost."""

    neighbors: DataFrame
    measured_recall: float
    comparisons_per_point: int


def find_nearest_neighbors(
    points: DataFrame,
    k: int,
    recall: float = 0.95,
    calibration_points: int = 400,
    curves: int = 8,
    block_size: int = 512,
    max_rounds: int = 30,
) -> NeighborSearchResult:
    """Find each point's `k` nearest neighbors, or all other points if there are fewer.

    Similarities are exact, and ties go to the lowest id. A sample of `calibration_points` is
    searched exactly against all points and used only as the stopping criterion: rounds continue
    until the sample reaches the target `recall`, and the job fails if that takes more than
    `max_rounds`. Each point is compared with `block_size` others on each of the `curves`.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    ship_package(points.sparkSession)
    points = materialize(points.select("id", "vector"), "points")
    num_points = points.count()
    if num_points < 2:
        return NeighborSearchResult(
            _rank_neighbors(
                points.sparkSession.createDataFrame([], _NEIGHBOR_LIST_SCHEMA), k
            ),
            1.0,
            0,
        )

    k, num_candidates = min(k, num_points - 1), min(3 * k, num_points - 1)
    curve_block_size = min(max(block_size, 4 * num_candidates), num_points)
    group_block_size = min(4 * num_candidates, num_points)
    sample = sample_points(points, calibration_points, num_points)
    thresholds = _compute_kth_similarities(points, sample, k)

    def search_curves(curve_ids: range) -> DataFrame:
        entries = points.withColumn(
            "key", F.explode(_make_curve_key_encoder(curve_ids)("vector"))
        )
        return _compare_sorted_entries(
            entries, num_points * len(curve_ids), curve_block_size, num_candidates
        )

    candidates = search_curves(range(curves))
    comparisons = curves * curve_block_size
    for curve_id in range(curves, curves + max_rounds):
        neighbor_lists = materialize(
            _merge_neighbor_lists(candidates, num_candidates), "neighbors"
        )
        neighbors = _rank_neighbors(neighbor_lists, k)
        sample_neighbors = neighbors.filter(
            F.expr(f"id IN ({', '.join(map(str, thresholds))})")
        ).collect()
        measured_recall = sum(
            row.similarity >= thresholds[row.id] - 1e-6 for row in sample_neighbors
        ) / (k * len(thresholds))
        log.info(
            "recall is %.3f after %d comparisons per point",
            measured_recall,
            comparisons,
        )
        if measured_recall >= recall:
            return NeighborSearchResult(neighbors, measured_recall, comparisons)

        group_key = F.explode(F.array_append("ids", F.col("id"))).alias("key")
        entries = points.join(neighbor_lists, "id").select("id", "vector", group_key)
        group_candidates = _compare_sorted_entries(
            entries, num_points * (num_candidates + 1), group_block_size, num_candidates
        )
        candidates = neighbor_lists.union(group_candidates).union(
            search_curves(range(curve_id, curve_id + 1))
        )
        comparisons += (num_candidates + 1) * group_block_size + curve_block_size
    raise RuntimeError(
        f"recall is still {measured_recall:.3f} after {max_rounds} rounds"
    )


def _rank_neighbors(neighbor_lists: DataFrame, k: int) -> DataFrame:
    top_k = F.posexplode(F.slice(F.arrays_zip("ids", "similarities"), 1, k))
    return neighbor_lists.select("id", top_k.alias("position", "neighbor")).select(
        "id",
        (F.col("position") + 1).alias("rank"),
        F.col("neighbor.ids").alias("neighbor_id"),
        F.col("neighbor.similarities").alias("similarity"),
    )


def _iter_chunks(batches: Iterable, elements_per_row: int) -> Iterator:
    """Split Arrow batches or arrays by row into chunks of about `_CHUNK_ELEMENTS` elements."""
    step = max(1, _CHUNK_ELEMENTS // elements_per_row)
    return (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top `k` scores. Ties go to the lowest index."""
    rows = np.arange(len(scores))
    columns = []
    values = []
    for _ in range(k):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.column_stack(columns), np.column_stack(values)


def _compute_kth_similarities(
    points: DataFrame, sample: pa.Table, k: int
) -> dict[int, float]:
    """Return each sample point's similarity to its true `k`th nearest neighbor, keyed by id."""
    sample_ids = sample["id"].to_numpy()
    query_vectors = to_normalized_matrix(sample["vector"])

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, len(query_vectors)):
            scores = query_vectors @ to_normalized_matrix(chunk["vector"]).T
            scores[sample_ids[:, None] == chunk["id"].to_numpy()] = -np.inf
            _, top_scores = _top_k_per_row(scores, k)
            yield pa.record_batch(
                {"id": sample_ids.repeat(k), "similarity": top_scores.ravel()}
            )

    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity")))
    similarities = points.mapInArrow(exact_search, "id bigint, similarity double")
    kth_similarities = similarities.withColumn("place", rank).filter(
        F.col("place") == k
    )
    return dict(kth_similarities.drop("place").collect())


def _make_curve_key_encoder(curve_ids: range):
    """Return a UDF that encodes a vector as one sortable binary Z-order key per curve."""

    def encode_chunk(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_normalized_matrix(vectors)
        num_axes = min(unit_vectors.shape[1], _KEY_BITS)
        curve_keys = []
        for curve_id in curve_ids:
            rng = np.random.default_rng(curve_id)
            axes, _ = np.linalg.qr(
                rng.standard_normal((unit_vectors.shape[1], num_axes))
            )
            shifted = (unit_vectors @ axes / 2 + rng.random(num_axes)) % 1
            quantized = (shifted[..., None] * 65535).astype(">u2")
            bits = np.unpackbits(
                quantized.view(np.uint8), axis=2, count=_KEY_BITS // num_axes
            )
            interleaved = np.packbits(
                bits.transpose(0, 2, 1).reshape(len(unit_vectors), -1), axis=1
            )
            curve_keys.append(np.insert(interleaved, 0, curve_id % 256, axis=1))
        key_bytes = np.stack(curve_keys, axis=1)
        buffers = [None, pa.py_buffer(key_bytes.tobytes())]
        flat_keys = pa.Array.from_buffers(
            pa.binary(key_bytes.shape[2]), len(unit_vectors) * len(curve_ids), buffers
        )
        offsets = np.arange(len(unit_vectors) + 1, dtype=np.int32) * len(curve_ids)
        return pa.ListArray.from_arrays(offsets, flat_keys.cast(pa.binary()))

    @F.arrow_udf("array<binary>")
    def encode_keys(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_chunk(chunk) for chunk in _iter_chunks([vectors], _KEY_BITS)]
        )

    return encode_keys


def _compare_sorted_entries(
    entries: DataFrame, num_entries: int, block_size: int, k: int
) -> DataFrame:
    """Sort by `key` and find each entry's top `k` neighbors within blocks of `block_size` rows."""
    step = max(1, _CHUNK_ELEMENTS // block_size**2) * block_size

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while len(buffer) >= step + block_size:
                yield _compare_blocks(buffer[:step], block_size, k)
                buffer = buffer[step:]
        if buffer is not None:
            yield _compare_blocks(buffer, min(block_size, len(buffer)), k)

    max_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = entries.repartitionByRange(
        min(max_partitions, 1 + num_entries // (8 * block_size)), "key", "id"
    )
    return (
        partitioned.sortWithinPartitions("key", "id")
        .drop("key")
        .mapInArrow(compare_partition, _NEIGHBOR_LIST_SCHEMA)
    )


def _compare_blocks(entries: pa.RecordBatch, block_size: int, k: int) -> pa.RecordBatch:
    """Find each point's top `k` neighbors within its block, deduplicating points by id.

    The last block overlaps the previous one if needed to reach `block_size`.
    """
    ids = entries["id"].to_numpy()
    unit_vectors = to_normalized_matrix(entries["vector"])
    blocks = np.minimum(np.arange(0, len(ids), block_size), len(ids) - block_size)[
        :, None
    ] + np.arange(block_size)
    blocks = np.take_along_axis(blocks, ids[blocks].argsort(axis=1), axis=1)
    is_first = np.insert(ids[blocks[:, 1:]] != ids[blocks[:, :-1]], 0, True, axis=1)

    vectors_f32 = unit_vectors.astype(np.float32)[blocks]
    scores = vectors_f32 @ vectors_f32.transpose(0, 2, 1).copy()
    scores.transpose(0, 2, 1)[~is_first] = -np.inf
    scores[:, np.arange(block_size), np.arange(block_size)] = -np.inf
    columns, top_scores = _top_k_per_row(scores[is_first], k)

    query_indices = blocks[is_first]
    neighbor_indices = blocks[np.nonzero(is_first)[0][:, None], columns]
    exact_scores = np.einsum(
        "ij,ikj->ik", unit_vectors[query_indices], unit_vectors[neighbor_indices]
    ).round(12)
    return _to_neighbor_batch(
        ids[query_indices],
        ids[neighbor_indices],
        np.where(top_scores > -np.inf, exact_scores, -np.inf),
    )


def _to_neighbor_batch(
    ids: np.ndarray, neighbor_ids: np.ndarray, similarities: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "id": ids,
        "ids": to_list_array(neighbor_ids),
        "similarities": to_list_array(similarities),
    }
    return pa.record_batch(columns)


def _top_k_distinct_neighbors(neighbor_lists: pa.RecordBatch, k: int) -> pa.RecordBatch:
    lengths = neighbor_lists["ids"].value_lengths().to_numpy()
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    ids, scores = np.zeros(valid_mask.shape, np.int64), np.full(
        valid_mask.shape, -np.inf
    )
    ids[valid_mask] = neighbor_lists["ids"].flatten().to_numpy()
    scores[valid_mask] = neighbor_lists["similarities"].flatten().to_numpy()

    order = np.lexsort((-scores, ids))
    ids, scores = (
        np.take_along_axis(values, order, axis=1) for values in (ids, scores)
    )
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    columns, top_scores = _top_k_per_row(scores, k)
    return _to_neighbor_batch(
        neighbor_lists["id"], np.take_along_axis(ids, columns, axis=1), top_scores
    )


def _merge_neighbor_lists(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each point's per-block candidate lists into its top `k` distinct neighbors."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_length = int(batch["ids"].value_lengths().to_numpy().max())
            yield from (
                _top_k_distinct_neighbors(chunk, k)
                for chunk in _iter_chunks([batch], max_length)
            )

    grouped = candidates.groupBy("id").agg(
        F.collect_list(F.struct("ids", "similarities")).alias("all")
    )
    flattened_cols = [
        F.flatten(f"all.{name}").alias(name) for name in ("ids", "similarities")
    ]
    return grouped.select("id", *flattened_cols).mapInArrow(
        merge, _NEIGHBOR_LIST_SCHEMA
    )
