"""Test vector operators against brute-force reference results."""

import importlib
import json
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docferry.audits.vectors import held_out_accuracy
from docferry.operators.clustering import cluster_points
from docferry.operators.nearest_mean import compute_label_means, predict_labels
from docferry.operators.neighbors import find_nearest_neighbors
from docferry.queries.vectors import checks
from tests.helpers import collect_by_key, run_sql

RANDOM_VECTORS = np.random.default_rng(0).normal(size=(3000, 16)).astype(np.float32)
VECTOR_DISTRIBUTIONS = {
    "no structure": RANDOM_VECTORS,
    "mostly copies": np.vstack(
        [RANDOM_VECTORS[:14], np.tile(RANDOM_VECTORS[0], (2500, 1))]
    ),
    "a tight clump": np.vstack(
        [RANDOM_VECTORS[:1000], RANDOM_VECTORS[0] + 1e-4 * RANDOM_VECTORS[1000:2000]]
    ),
    "three directions": np.vstack([np.eye(16)[:3] * scale for scale in range(1, 30)]),
    "opposites": np.vstack([RANDOM_VECTORS[:1], -RANDOM_VECTORS[:1]]),
    "extreme lengths": RANDOM_VECTORS[:40] * np.logspace(-30, 30, 40)[:, None],
    "four points": RANDOM_VECTORS[:4],
    "one point": RANDOM_VECTORS[:1],
}


def normalize_vectors_by_id(ids, vectors):
    float64_vectors = [np.array(vector, float) for vector in vectors]
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in zip(ids, float64_vectors)
    }


def create_points(spark, matrix):
    matrix, ids = matrix.astype(np.float32), [7 * n - 50 for n in range(len(matrix))]
    points_df = spark.createDataFrame(pa.table({"id": ids, "vector": list(matrix)}))
    return points_df, normalize_vectors_by_id(ids, matrix)


def get_indexed_unit_vectors(data_dir):
    valid_vectors = run_sql(
        """
        SELECT _id, _source.resumeVector AS v FROM resume_index
        WHERE len(v) = 16 AND len([x FOR x IN v IF isfinite(x)]) = 16
          AND len([x FOR x IN v IF x <> 0]) > 0
        """,
        data_dir,
    )
    return normalize_vectors_by_id(*valid_vectors.to_pydict().values())


def check_neighbors(neighbors_df, unit_vectors):
    rows = sorted(neighbors_df.collect())
    k = min(5, len(unit_vectors) - 1)
    assert [row[:2] for row in rows] == [
        (key, n + 1) for key in sorted(unit_vectors) for n in range(k)
    ]
    matrix = np.array(list(unit_vectors.values()))
    recall_hits = 0
    for start in range(0, len(rows), max(k, 1)):
        key, ranked = rows[start][0], [
            (-row[3], row[2]) for row in rows[start : start + k]
        ]
        assert ranked == sorted(ranked)
        assert len({neighbor for _, neighbor in ranked} - {key}) == k
        kth_similarity = np.sort(matrix @ unit_vectors[key])[-1 - k]
        for neg_similarity, neighbor in ranked:
            assert (
                abs(neg_similarity + unit_vectors[key] @ unit_vectors[neighbor]) < 1e-9
            )
            recall_hits += -neg_similarity >= kth_similarity - 1e-5
    assert recall_hits >= 0.9 * len(rows)


def check_clusters(assignments_df, unit_vectors):
    rows = assignments_df.collect()
    assert sorted(row[0] for row in rows) == sorted(unit_vectors)
    if not rows:
        return
    matrix = np.array([unit_vectors[row[0]] for row in rows])
    clusters = np.array([row.cluster_id for row in rows])
    k = min(12, len(np.unique(matrix, axis=0)))
    assert set(clusters) == set(range(k))
    centroids = np.array(
        [matrix[clusters == cluster_id].mean(axis=0) for cluster_id in range(k)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters]
    assert np.allclose([row.distance for row in rows], assigned_distances, atol=1e-9)
    assert (distances.min(axis=1) < assigned_distances).mean() <= 0.02
    assert len(np.unique(np.c_[matrix, clusters], axis=0)) == len(
        np.unique(matrix, axis=0)
    )


@pytest.mark.parametrize("name", ["sf0.001", "sf0.1", "awkward", "empty"])
def test_neighbor_and_clustering_queries(spark, datasets, name):
    unit_vectors = get_indexed_unit_vectors(datasets[name])
    check_neighbors(checks.similar_resumes_approx(spark, datasets[name]), unit_vectors)
    check_clusters(checks.cluster_resume_vectors(spark, datasets[name]), unit_vectors)


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_nearest_neighbors_across_distributions(spark, shape):
    points_df, unit_vectors = create_points(spark, VECTOR_DISTRIBUTIONS[shape])
    check_neighbors(find_nearest_neighbors(points_df, 5).neighbors, unit_vectors)


def test_additional_rounds_maintain_recall_with_small_blocks(spark, as_on_a_cluster):
    matrix = np.vstack(
        [
            RANDOM_VECTORS[:600],
            RANDOM_VECTORS[:20],
            np.tile(RANDOM_VECTORS[0], (300, 1)),
        ]
    )
    points_df, unit_vectors = create_points(spark, matrix)
    result = find_nearest_neighbors(points_df, 5, curves=2, block_size=60)
    check_neighbors(result.neighbors, unit_vectors)
    assert result.comparisons_per_point > 2 * 60


def test_working_memory_is_bounded_for_large_batches(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "1"})
    points_df, _ = create_points(
        spark, np.random.default_rng(1).normal(size=(10_000, 16))
    )
    map_in_arrow = type(points_df).mapInArrow

    def map_with_memory_tracing(df, func, schema):
        def trace_peak_memory(batches):
            # Exclude Spark's input batches and Arrow's pandas import from measured working memory.
            batches = iter(list(batches))
            importlib.import_module("pandas")
            tracemalloc.start()
            yield from func(batches)
            (tmp_path / str(tracemalloc.get_traced_memory()[1])).touch()
            tracemalloc.stop()

        return map_in_arrow(df, trace_peak_memory, schema)

    monkeypatch.setattr(type(points_df), "mapInArrow", map_with_memory_tracing)
    find_nearest_neighbors(points_df.coalesce(1), 5)
    assert max(int(peak_file.name) for peak_file in tmp_path.iterdir()) < 20 << 20


def test_neighbor_ties_are_broken_by_lowest_id(spark):
    points_df, unit_vectors = create_points(spark, np.tile(RANDOM_VECTORS[0], (50, 1)))
    neighbors_df = find_nearest_neighbors(points_df, 5).neighbors.filter(
        F.col("id") == max(unit_vectors)
    )
    assert [row.neighbor_id for row in sorted(neighbors_df.collect())] == sorted(
        unit_vectors
    )[:5]


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_clustering_across_distributions(spark, shape):
    points_df, unit_vectors = create_points(spark, VECTOR_DISTRIBUTIONS[shape])
    clustering = cluster_points(points_df, 12)
    check_clusters(clustering.members, unit_vectors)
    sizes = sorted(clustering.members.groupBy("cluster_id").count().collect())
    assert sizes == list(enumerate(clustering.sizes))


def test_splitting_labels_across_broadcasts_preserves_predictions(spark):
    points_df = create_points(spark, RANDOM_VECTORS[:200])[0].withColumn(
        "label", (F.col("id") % 5).cast("string")
    )
    means = compute_label_means(points_df, 16)
    multi_pass_df = predict_labels(points_df, means, labels_per_pass=4)
    assert collect_by_key(multi_pass_df, "id") == collect_by_key(
        predict_labels(points_df, means), "id"
    )


def test_predicts_occupations_from_indexed_vectors(
    spark, datasets, tmp_path, monkeypatch
):
    monkeypatch.setattr(checks, "scratch_path", lambda spark, name: str(tmp_path))
    accuracy = held_out_accuracy(
        checks.occupation_from_vector(spark, datasets["sf0.1"])
    )
    assert accuracy > 0.5
    assert json.loads((tmp_path / "accuracy.json").read_text()) == {
        "held_out_accuracy": accuracy
    }
