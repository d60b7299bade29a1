"""Reconcile an index with its source collection.

The collection is reduced to one row per key before each join to avoid skew from hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.nested import Field
from docferry.functions.predicates import (
    any_of,
    is_false_or_null,
    is_visible,
    matching_predicate_names,
)
from docferry.layout import ACCOUNT, DOCUMENT, HELPER_LISTS, VECTOR
from docferry.operators import versioning
from docferry.operators.documents import build_versioned_actions, filter_has_document
from docferry.operators.history import get_current_documents, build_history
from docferry.operators.skew import first_per_key


def reconcile(records: DataFrame, index: DataFrame) -> DataFrame:
    """Compare each account's highest source version with its indexed version in `verdict`."""
    actions = build_versioned_actions(records, "record_id")
    source_df = (
        versioning.filter_writable(actions)
        .groupBy("_id")
        .agg(F.max("version").alias("source_version"), F.count("*").alias("n_records"))
    )
    source_version = F.col("source_version")
    index_version = F.col("index_version")
    sync_status = (
        F.when(index_version.isNull(), "missing")
        .when(source_version.isNull(), "orphan")
        .when(index_version < source_version, "stale")
        .when(index_version > source_version, "ahead")
        .otherwise("in_sync")
    )
    indexed_df = index.select("_id", F.col("version").alias("index_version"))
    return source_df.join(indexed_df, "_id", "full").select(
        F.col("_id").alias("account_id"),
        source_version,
        index_version,
        sync_status.alias("verdict"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
    )


def find_drifted_documents(
    records: DataFrame, index: DataFrame, order_col: Column
) -> DataFrame:
    """Find indexed documents that differ from their source record of the same version.

    If several records match, the one with the lowest `order_col` is used. Adds the full source
    document, its ordering value as `source_order`, and the mismatched field names as `fields`.
    """
    join_keys = ["_id", "version"]
    candidates = filter_has_document(records).select(
        F.col(ACCOUNT).alias("_id"),
        "version",
        order_col.alias("source_order"),
        DOCUMENT,
    )
    joined = index.join(
        first_per_key(candidates, join_keys, ["source_order"]), join_keys
    )
    indexed_doc = Field.of(joined, "_source")
    source_doc = Field.of(joined, DOCUMENT)
    differences = {
        name: ~indexed_doc[name].column.eqNullSafe(source_doc[name].column)
        for name in source_doc.names
        if name not in (VECTOR, *HELPER_LISTS)
    }
    drifted = joined.filter(any_of(differences.values()))
    return drifted.withColumn("fields", matching_predicate_names(differences))


def find_drifted_fields(records: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per document field that differs from the source record of the same version.

    Regular runs cannot repair this drift, since writing an equal version causes a conflict.
    """
    return find_drifted_documents(records, index, F.col("record_id")).select(
        F.col("_id").alias("account_id"),
        F.explode("fields").alias("field_name"),
        "version",
        F.col("source_order").alias("record_id"),
    )


def find_orphaned_documents(
    records: DataFrame, updates: DataFrame, index: DataFrame
) -> DataFrame:
    """Find visible indexed documents whose source account is missing ('gone') or now 'hidden'.

    Runs filter by state and never delete, so they leave these documents in the index.
    """
    history = build_history(records, updates).withColumn(
        "source_state", F.col("_source.state")
    )
    current_docs = get_current_documents(history.drop("_source")).select(
        "_id", F.col("version").alias("source_version"), "source_state"
    )
    visible_docs = index.filter(is_visible(F.col("_source.state"))).select(
        "_id",
        F.col("version").alias("index_version"),
        F.col("_source.state").alias("index_state"),
    )
    source_version = F.col("source_version")
    source_state = F.col("source_state")
    is_hidden = (source_version >= F.col("index_version")) & is_false_or_null(
        is_visible(source_state)
    )
    reason = F.when(source_version.isNull(), "gone").when(is_hidden, "hidden")
    return (
        visible_docs.join(current_docs, "_id", "left")
        .filter(reason.isNotNull())
        .select(
            F.col("_id").alias("account_id"),
            "index_version",
            "index_state",
            reason.alias("reason"),
            "source_version",
            "source_state",
        )
    )
