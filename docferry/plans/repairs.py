"""Index repairs that a regular run cannot perform: deletes and same-version rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.audits.index import find_drifted_documents, find_orphaned_documents
from docferry.layout import DOCUMENT, PURGED, MODEL_EXCLUDED_FIELDS
from docferry.operators.documents import drop_document_fields
from docferry.operators.embedding import Embedder, embed_bodies
from docferry.sinks.table_indexes import VersionedIndex
from docferry.workspace import materialize


def tombstone_stale_documents(
    records: DataFrame, updates: DataFrame, index: VersionedIndex
) -> DataFrame:
    """Replace documents of hidden and deleted accounts with tombstones and return a report.

    A tombstone has no body. It keeps the version that hid the account, falling back to the indexed
    version, so only a newer update can restore the account. The index is fully rewritten so that
    none of its active directories contains a purged body.
    """
    purged = index.save_report(
        "purged", find_orphaned_documents(records, updates, index.read())
    )
    tombstones = purged.select(
        F.col("account_id").alias("_id"),
        F.coalesce("source_version", "index_version").alias("version"),
        F.col("reason").alias(PURGED),
    )
    retained = index.table.read().join(tombstones.select("_id"), "_id", "anti")
    index.table.replace(retained.unionByName(tombstones, allowMissingColumns=True))
    return purged


def repair_drift(
    records: DataFrame,
    corrections: DataFrame,
    index: VersionedIndex,
    embedder: Embedder,
) -> DataFrame:
    """Rewrite documents that differ from their source at the same version and return a report.

    The source is the latest correction, falling back to the first record. A document keeps its
    vector if only fields excluded from the model input differ. The report has `_id`, `version`,
    the drifted `fields`, and the `action`: 'vector_kept' or 'embedded'.
    """
    source_priority = F.struct(
        F.isnull("correction_id"), F.bitwise_not("correction_id"), "record_id"
    )
    sources = records.unionByName(corrections, allowMissingColumns=True)
    drifted = find_drifted_documents(sources, index.read(), source_priority)
    can_reuse_vector = F.forall(
        "fields", lambda name: name.isin(*MODEL_EXCLUDED_FIELDS)
    )
    action = (
        F.when(can_reuse_vector, "vector_kept").otherwise("embedded").alias("action")
    )

    # Preserve fields that exist only in the index, including the vector.
    document = F.col(DOCUMENT)
    for name in drifted.schema["_source"].dataType.names:
        if name not in drifted.schema[DOCUMENT].dataType.names:
            document = document.withField(f"`{name}`", F.col("_source")[name])
    if "sequence" not in drifted.columns:
        drifted = drifted.withColumn("sequence", F.lit(None).cast("bigint"))
    columns = "_id", "version", "sequence", "fields", action, document.alias("_source")
    repairs = materialize(drifted.select(*columns), "repairs")

    with_reused_vectors = drop_document_fields(
        repairs.filter(can_reuse_vector), "_source"
    )
    reembedded = embed_bodies(repairs.filter(~can_reuse_vector), embedder, "_source")
    index.put(with_reused_vectors.unionByName(reembedded, allowMissingColumns=True))
    return index.save_report("repaired", repairs.drop("sequence", "_source"))
