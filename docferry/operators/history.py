"""Reconstruct each account's state from a collection snapshot and subsequent updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.nested import record
from docferry.operators import versioning
from docferry.operators.documents import build_versioned_actions


def union_records(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both tables, adding a `sequence` that sorts snapshot rows first and then by id."""

    def with_sequence(df: DataFrame, id_col: str, is_update: bool) -> DataFrame:
        return df.withColumn(
            "sequence", record(is_update=F.lit(is_update), id=F.col(id_col))
        )

    snapshot = with_sequence(records, "record_id", False)
    changes = with_sequence(updates, "update_id", True)
    return snapshot.unionByName(changes, allowMissingColumns=True)


def build_history(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Build versioned actions with full documents from the snapshot and the updates."""
    return build_versioned_actions(union_records(records, updates), "sequence", drop=())


def get_current_documents(history: DataFrame) -> DataFrame:
    """Return each account's highest version. Ties go to the snapshot, then the earliest row."""
    return versioning.get_latest_actions(history)
