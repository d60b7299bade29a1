"""Validation checks for embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(vector: Column) -> Column:
    """Compute the L2 norm. Null, NaN and infinite components propagate to the result."""
    components = vector.cast("array<double>")
    return F.sqrt(F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x))


def is_valid_norm(l2_norm: Column) -> Column:
    """Check that the norm is positive and finite. NaN fails, as Spark orders it above infinity."""
    return F.coalesce((l2_norm > 0) & (l2_norm < float("inf")), F.lit(False))


def has_dimensions(vector: Column, dimensions: int) -> Column:
    return F.array_size(vector).eqNullSafe(dimensions)


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector is usable for cosine similarity. Never returns null."""
    return has_dimensions(vector, dimensions) & is_valid_norm(norm(vector))
