"""K-means on unit vectors, iterated until only a small fraction of points would change cluster."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.operators.geometry import (
    compute_group_totals,
    find_nearest_centers,
    sample_points,
    to_normalized_matrix,
)
from docferry.workspace import materialize

_SEED_TRIALS = 8
# Unit vectors that are closer than this differ only by floating-point error.
_DISTANCE_TOLERANCE = 1e-10


class Clustering(NamedTuple):
    """K-means result.

    `members` holds the points with `cluster_id` and `distance` added. `sizes` and `means` are
    indexed by cluster id.
    """

    members: DataFrame
    sizes: list[int]
    means: list[list[float]]


def cluster_points(
    points_df: DataFrame,
    k: int,
    max_reassigned_fraction: float = 0.015,
    max_iterations: int = 300,
    seed_candidates: int = 40,
) -> Clustering:
    """Group points into `k` non-empty clusters, or one per distinct direction if there are fewer.

    Each iteration is one aggregation over the materialized points. The algorithm converges when at
    most `max_reassigned_fraction` of them are closer to another cluster's mean than to their own,
    which a threshold on center movement would not guarantee. Initial centers are chosen from a
    sample of `seed_candidates` points per cluster; every iteration after that uses all points.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    points_df = materialize(points_df, "points")
    n_points = points_df.count()
    if n_points == 0:
        empty_df = points_df.withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )
        return Clustering(empty_df, [], [])

    sample = sample_points(points_df, k * seed_candidates, n_points)
    stats = _run_kmeans_iteration(
        points_df, _select_initial_centers(to_normalized_matrix(sample["vector"]), k)
    )
    for _ in range(max_iterations):
        next_stats = _run_kmeans_iteration(
            points_df, stats.means, former_centers=stats.centers
        )
        if next_stats.moved > max_reassigned_fraction * n_points:
            stats = next_stats
            continue
        members_df = _assign_clusters(points_df, stats)
        farthest_point = (
            _find_farthest_point(members_df) if len(stats.centers) < k else None
        )
        if farthest_point is None:
            return Clustering(members_df, stats.sizes.tolist(), stats.means.tolist())
        stats = _run_kmeans_iteration(
            points_df, np.vstack([stats.means, farthest_point])
        )
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _select_initial_centers(sample: np.ndarray, k: int) -> np.ndarray:
    """Select up to `k` distinct, well-separated sample points using greedy k-means++."""
    rng = np.random.default_rng(0)
    centers = [sample[0]]
    cost = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(centers) < k and cost.max() > _DISTANCE_TOLERANCE**2:
        candidates = sample[rng.choice(len(sample), _SEED_TRIALS, p=cost / cost.sum())]
        candidate_costs = np.minimum(
            cost, ((sample - candidates[:, None]) ** 2).sum(axis=2)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centers.append(candidates[best])
        cost = candidate_costs[best]
    return np.array(centers)


class _ClusterStats(NamedTuple):
    """The center, size and mean of each non-empty cluster, and the number of reassigned points."""

    centers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    moved: int


def _run_kmeans_iteration(
    points_df: DataFrame, centers: np.ndarray, former_centers: np.ndarray | None = None
) -> _ClusterStats:
    """Assign each point to its nearest center, and count the points that change cluster."""
    k, dimensions = centers.shape

    def encode_transitions(unit_vectors: np.ndarray) -> np.ndarray:
        current_ids, _ = find_nearest_centers(unit_vectors, centers)
        previous_ids = (
            current_ids
            if former_centers is None
            else find_nearest_centers(unit_vectors, former_centers)[0]
        )
        return previous_ids * k + current_ids

    transitions = compute_group_totals(points_df, encode_transitions, dimensions)
    source_ids, target_ids = np.divmod(transitions.groups, k)
    sizes = np.zeros(k, dtype=np.int64)
    sums = np.zeros_like(centers)
    np.add.at(sizes, target_ids, transitions.sizes)
    np.add.at(sums, target_ids, transitions.sums)
    non_empty = sizes > 0
    n_reassigned = transitions.sizes[source_ids != target_ids].sum()
    return _ClusterStats(
        centers[non_empty],
        sizes[non_empty],
        sums[non_empty] / sizes[non_empty, None],
        n_reassigned,
    )


def _assign_clusters(points_df: DataFrame, stats: _ClusterStats) -> DataFrame:
    @F.arrow_udf("struct<cluster_id: int, distance: double>")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        unit_vectors = to_normalized_matrix(vectors)
        cluster_ids, _ = find_nearest_centers(unit_vectors, stats.centers)
        distances = np.linalg.norm(unit_vectors - stats.means[cluster_ids], axis=1)
        return pa.StructArray.from_arrays(
            [cluster_ids, distances], ["cluster_id", "distance"]
        )

    return points_df.withColumn("place", predict_cluster("vector")).select(
        *points_df.columns, "place.*"
    )


def _find_farthest_point(members_df: DataFrame) -> np.ndarray | None:
    """Return the unit vector farthest from its cluster mean, or None if all are within tolerance."""
    candidates_df = members_df.filter(F.col("distance") > _DISTANCE_TOLERANCE)
    farthest = candidates_df.orderBy(F.desc("distance"), "id").limit(1).toArrow()
    return to_normalized_matrix(farthest["vector"]) if farthest.num_rows else None
