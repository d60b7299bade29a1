"""Populate index embeddings while minimizing model calls."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.nested import Field
from docferry.functions.vectors import has_dimensions
from docferry.layout import ACCOUNT, VECTOR
from docferry.operators import versioning
from docferry.operators.documents import attach_vector, filter_has_document
from docferry.operators.embedding import Embedder, embed_documents
from docferry.operators.model_io import decode_responses, explode_account_vectors
from docferry.operators.skew import last_per_key
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.table_indexes import VersionedIndex
from docferry.workspace import materialize, write_and_reload

log = logging.getLogger(__name__)


def embed_backlog(
    actions: DataFrame, index: VersionedIndex, embedder: Embedder
) -> DataFrame:
    """Merge a backlog of full documents into the index, embedding only those that get written.

    Returns the written documents with `n_skipped`, the number of other writable actions for the
    same key. Actions with the same `sequence` are duplicates and count once.
    """
    written = index.merge(actions, embedder)
    candidates = index.save_report(
        "candidates",
        versioning.filter_writable(actions)
        .groupBy("_id")
        .agg(F.count_distinct("sequence").alias("n")),
    )
    n_sent = written.count()
    n_candidates = candidates.agg(F.sum("n")).first()[0] or 0
    log.info(
        "sent %d payloads to the model and saved %d", n_sent, n_candidates - n_sent
    )
    index.save_counters(
        actions.sparkSession, {"sent": n_sent, "saved": n_candidates - n_sent}
    )
    return written.join(
        candidates.select("_id", (F.col("n") - 1).alias("n_skipped")), "_id"
    )


def embed_with_dead_letters(
    documents: DataFrame, sequence: str, embedder: Embedder, path: str
) -> DataFrame:
    """Embed documents and write the results to `path`, partitioned by `outcome`.

    The 'embedded' partition holds the vectors. 'refused' is the dead-letter partition: it holds
    each rejected document in full, with the model error, so it can be fixed and resubmitted.
    """
    is_rejected = F.col("model_error").isNotNull()
    results = embed_documents(documents, embedder).select(
        sequence,
        "vector",
        "model_error",
        F.when(is_rejected, F.struct(*documents.columns)).alias("refused_record"),
        F.when(is_rejected, "refused").otherwise("embedded").alias("outcome"),
    )
    return write_and_reload(results, path, partition_by=["outcome"])


def restore_logged_vectors(
    index: DataFrame, call_log: DataFrame, path: str
) -> DataFrame:
    """Write a copy of the index with each account's latest vector restored from the call log.

    Returns the copy. `call_id` is null for documents that keep their existing vector.
    """
    logged_vectors = explode_account_vectors(decode_responses(call_log)).select(
        F.col("account_id").alias("_id"), "vector", "called_at", "call_id", "position"
    )
    latest_vectors = last_per_key(
        logged_vectors.filter(F.col("vector").isNotNull()),
        ["_id"],
        ["called_at", "call_id", "position"],
    )
    joined = index.join(
        latest_vectors.select("_id", "vector", "call_id"), "_id", "left"
    )
    return _write_fresh_index(joined, path)


def fill_missing_vectors(
    index: DataFrame, records: DataFrame, embedder: Embedder, dimensions: int, path: str
) -> DataFrame:
    """Write a copy of the index with missing or incomplete vectors backfilled.

    A rerun cannot do this because equal versions conflict. Indexed bodies lack the helper lists
    needed for embedding, so the source record with the same version is embedded instead. Returns
    the copy, with `action` set to 'kept', 'embedded' or 'no_source'.
    """
    has_valid_vector = has_dimensions(_stored_vector(index), dimensions)
    # Select source records by ID first so that only the documents to be embedded are shuffled.
    first_records = (
        filter_has_document(records)
        .groupBy(F.col(ACCOUNT).alias("_id"), "version")
        .agg(F.min("record_id").alias("record_id"))
    )
    pending = first_records.join(
        index.filter(~has_valid_vector), ["_id", "version"], "semi"
    )
    sources = records.join(
        materialize(pending.select("record_id"), "due"), "record_id", "semi"
    )
    embedded = embed_documents(sources, embedder).select(
        F.col(ACCOUNT).alias("_id"), "vector", F.lit("embedded").alias("action")
    )
    joined = index.join(materialize(embedded, "vectors"), "_id", "left")
    action = F.coalesce(
        "action", F.when(has_valid_vector, "kept").otherwise("no_source")
    )
    return _write_fresh_index(joined.withColumn("action", action), path)


def _stored_vector(index: DataFrame) -> Column:
    return Field.of(index, "_source")[VECTOR].typed("array<float>")


def _write_fresh_index(documents: DataFrame, path: str) -> DataFrame:
    """Move each non-null `vector` into its document body and write the result as a new index."""
    updated = attach_vector(
        documents, F.coalesce("vector", _stored_vector(documents)), "_source"
    )
    return KeyedTable(documents.sparkSession, path, ["_id"]).replace(
        updated.drop("vector")
    )
