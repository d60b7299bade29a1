"""Nearest centroid classifier: predicts the label whose mean training vector is closest."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from docferry.operators.geometry import find_nearest_centers, to_matrix
from docferry.workspace import materialize, ship_package

_MATCH_SCHEMA = "struct<distance: double, label: string>"


def compute_label_means(training_df: DataFrame, dimensions: int) -> DataFrame:
    """Compute the element-wise `mean` of column `vector` for each `label`."""
    mean = F.array(*[F.avg(F.col("vector")[i]) for i in range(dimensions)])
    return training_df.groupBy("label").agg(mean.alias("mean"))


def predict_labels(
    df: DataFrame, means: DataFrame, labels_per_pass: int = 50_000
) -> DataFrame:
    """Add `predicted`, the label of the mean nearest to `vector`; null if there are no labels.

    At most `labels_per_pass` means are broadcast at a time. Larger label sets take multiple
    passes, each of which updates the best match materialized by the previous pass.
    """
    ship_package(df.sparkSession)
    matched = df.withColumn("match", F.lit(None).cast(_MATCH_SCHEMA))
    means_iter = means.toLocalIterator()
    while batch := list(islice(means_iter, labels_per_pass)):
        best_match = F.least("match", _find_nearest_mean(df.sparkSession, batch))
        matched = materialize(matched.withColumn("match", best_match), "label-matches")
    return matched.select(*df.columns, F.col("match.label").alias("predicted"))


def _find_nearest_mean(spark: SparkSession, label_means: list[Row]) -> Column:
    labels, means = zip(*sorted(label_means))
    broadcast_means = spark.sparkContext.broadcast((pa.array(labels), np.array(means)))

    @F.arrow_udf(_MATCH_SCHEMA)
    def find_best_match(vectors: pa.Array) -> pa.Array:
        names, centers = broadcast_means.value
        indices, distances = find_nearest_centers(to_matrix(vectors), centers)
        return pa.StructArray.from_arrays(
            [distances, names.take(indices)], ["distance", "label"]
        )

    return find_best_match("vector")
