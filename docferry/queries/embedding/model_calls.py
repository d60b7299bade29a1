"""Embedding jobs that run against the offline stub model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.clients.offline import DigestModel
from docferry.clients.protocols import RetryPolicy
from docferry.layout import ACCOUNT, DIMENSIONS, DOCUMENT, VISIBLE_STATES
from docferry.operators.batching import BatchLimits, pack_batches
from docferry.operators.documents import build_versioned_actions, filter_has_document
from docferry.operators.embedding import (
    MODEL_BATCH_SIZE,
    Embedder,
    embed_documents,
    embed_bodies,
)
from docferry.operators.selection import NestedSelection
from docferry.plans import vector_upkeep
from docferry.queries.common import copy_resume_index, table, versioned_overview
from docferry.workspace import scratch_path


def embed_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed documents in batches of 100 with four concurrent calls. A model error fails the job."""
    documents = _read_documents(spark, data_dir).withColumn(
        "account_id", F.col(DOCUMENT)[ACCOUNT]
    )
    return embed_documents(documents, Embedder(DigestModel)).select(
        "record_id", "account_id", "vector"
    )


def attach_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's index body, with its vector attached and helper arrays dropped."""
    bodies = embed_bodies(_read_documents(spark, data_dir), Embedder(DigestModel))
    return bodies.select("record_id", F.col(DOCUMENT).alias("body"))


def embed_null_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed with a model that rejects oversized summaries; failed calls produce null vectors."""
    max_summary_length = 10_000
    embedder = Embedder(
        partial(DigestModel, max_summary_length), "structured", on_error="null"
    )
    is_oversized = (
        F.length(F.col(DOCUMENT)["summary"]) > max_summary_length
    ).eqNullSafe(True)
    embedded = embed_documents(
        _read_documents(spark, data_dir).withColumn("oversized", is_oversized), embedder
    )
    return embedded.select("record_id", "call_id", "oversized", "vector")


def embed_retry_and_isolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed with timeout retries and failure isolation, so only rejected documents lack a vector."""
    embedder = Embedder(
        partial(DigestModel, max_summary=2_000, slow_every=50),
        on_error="isolate",
        retry=RetryPolicy(retries=3, first_wait=0.001),
    )
    results = vector_upkeep.embed_with_dead_letters(
        _read_documents(spark, data_dir),
        "record_id",
        embedder,
        scratch_path(spark, "embeddings"),
    )
    return results.select("record_id", "outcome", "vector")


def embed_only_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the backlog of visible updates, embedding only those kept by version resolution."""
    visible_updates = NestedSelection(VISIBLE_STATES).apply(
        table(spark, data_dir, "account_updates")
    )
    applied_updates = vector_upkeep.embed_backlog(
        build_versioned_actions(visible_updates, "update_id", drop=()),
        copy_resume_index(spark, data_dir),
        Embedder(DigestModel),
    )
    update_id = F.col("sequence").alias("update_id")
    return versioned_overview(applied_updates, update_id, F.col("n_skipped"), "vector")


def backfill_missing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new index, backfilling missing or incomplete vectors from the source documents."""
    backfilled = vector_upkeep.fill_missing_vectors(
        table(spark, data_dir, "resume_index"),
        table(spark, data_dir, "accounts"),
        Embedder(DigestModel),
        DIMENSIONS,
        scratch_path(spark, "index"),
    )
    return versioned_overview(backfilled, F.col("action"), "vector")


def size_capped_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign export lines to batches of at most 100 documents and 128 KiB."""
    lines = table(spark, data_dir, "account_dump").filter(F.col("raw_line") != "")
    sizes = lines.select(
        "line_id", F.octet_length("raw_line").cast("bigint").alias("n_bytes")
    )
    batches = pack_batches(
        sizes, BatchLimits(MODEL_BATCH_SIZE, 128 * 1024), F.col("n_bytes")
    )
    return batches.select(F.inline("rows"), "batch_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_has_document(table(spark, data_dir, "accounts"))
