"""Quality checks on indexed vectors. The jobs store the model's vectors without validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.vectors import (
    has_dimensions,
    is_valid_norm,
    is_valid_vector,
    norm,
)
from docferry.layout import VECTOR
from docferry.operators.nearest_mean import compute_label_means, predict_labels

_STORED_VECTOR = f"_source.{VECTOR}"


def summarize_vector_coverage(index: DataFrame, dimensions: int) -> DataFrame:
    """Count missing, wrong-length, degenerate and usable vectors per country."""
    vector = F.col(VECTOR)
    vector_norm = F.col("length")
    category = (
        F.when(vector.isNull(), "missing")
        .when(~has_dimensions(vector, dimensions), "wrong_length")
        .when(~is_valid_norm(vector_norm), "degenerate")
        .otherwise("usable")
    )
    counts = {
        name: F.count_if(F.col("kind") == name)
        for name in ("missing", "wrong_length", "degenerate", "usable")
    }
    return (
        index.select("_source.country", _STORED_VECTOR)
        .withColumn("length", norm(vector))
        .withColumn("kind", category)
        .groupBy("country")
        .agg(
            F.count("*").alias("n_docs"),
            *[count.alias(f"n_{name}") for name, count in counts.items()],
            (counts["usable"] / F.count("*")).alias("usable_share"),
            F.avg(F.when(F.col("kind") == "usable", vector_norm)).alias("mean_norm"),
        )
    )


def select_valid_vectors(
    index: DataFrame, dimensions: int, *extra_cols: Column
) -> DataFrame:
    """Select `id`, `vector` and `extra_cols` where the vector is valid for cosine similarity."""
    vector = F.col(_STORED_VECTOR)
    valid_docs = index.filter(is_valid_vector(vector, dimensions))
    return valid_docs.select(
        F.col("_id").alias("id"), vector.alias("vector"), *extra_cols
    )


def predict_occupations(
    index: DataFrame, dimensions: int, holdout_modulus: int = 5
) -> DataFrame:
    """Predict each document's first occupation from its vector with a nearest-centroid classifier.

    Held-out accuracy near chance means the vectors are uninformative or attached to the wrong
    documents. Labelled documents whose id is a multiple of `holdout_modulus` form the test set.
    Train, test and unlabelled documents all get a prediction.
    """
    first_occupation = F.get("_source.allAttrs.occupations.label", 0)
    split = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("id") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    label = F.nullif(first_occupation, F.lit("")).alias("label")
    documents = select_valid_vectors(index, dimensions, label).withColumn("role", split)
    centroids = compute_label_means(
        documents.filter(F.col("role") == "train"), dimensions
    )
    return predict_labels(documents, centroids).select(
        "id", "role", "label", "predicted"
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    is_correct = F.col("label").eqNullSafe(F.col("predicted"))
    return (
        predictions.filter(F.col("role") == "test")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
    )
