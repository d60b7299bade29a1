"""Check the coverage, distribution and predictive quality of the vectors in `resume_index`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry import files
from docferry.audits import vectors
from docferry.layout import DIMENSIONS
from docferry.operators.clustering import cluster_points
from docferry.operators.neighbors import find_nearest_neighbors
from docferry.queries.common import table
from docferry.workspace import scratch_path

log = logging.getLogger(__name__)


def vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexed documents with a valid vector, per country."""
    return vectors.summarize_vector_coverage(
        table(spark, data_dir, "resume_index"), DIMENSIONS
    )


def similar_resumes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview vector search by finding five approximate nearest neighbors per embedded resume."""
    points = vectors.select_valid_vectors(
        table(spark, data_dir, "resume_index"), DIMENSIONS
    )
    neighbors, recall, comparisons = find_nearest_neighbors(points, k=5)
    _save_report(
        spark,
        "search",
        {"measured_recall": recall, "comparisons_per_point": comparisons},
    )
    return neighbors.withColumnRenamed("id", "account_id")


def cluster_resume_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the indexed vectors into twelve clusters and save the size and centroid of each."""
    points = vectors.select_valid_vectors(
        table(spark, data_dir, "resume_index"), DIMENSIONS
    )
    clustering = cluster_points(points, k=12)
    _save_report(
        spark, "clusters", {"sizes": clustering.sizes, "means": clustering.means}
    )
    return clustering.members.select(
        F.col("id").alias("account_id"), "cluster_id", "distance"
    )


def occupation_from_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each resume's first occupation from its vector to evaluate embedding quality."""
    predictions = vectors.predict_occupations(
        table(spark, data_dir, "resume_index"), DIMENSIONS
    )
    _save_report(
        spark, "accuracy", {"held_out_accuracy": vectors.held_out_accuracy(predictions)}
    )
    return predictions.withColumnRenamed("id", "account_id")


def _save_report(spark: SparkSession, name: str, figures: dict) -> None:
    path = f"{scratch_path(spark, 'reports')}/{name}.json"
    files.write_json_atomic(spark, path, figures)
    log.info("%s holds %s", path, figures)
