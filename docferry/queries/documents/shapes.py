"""Queries that convert the full collection to each index input format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.layout import DOCUMENT
from docferry.operators import documents
from docferry.queries.common import table


def drop_document_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's document with the two helper arrays dropped."""
    trimmed = documents.drop_document_fields(table(spark, data_dir, "accounts"))
    return trimmed.select("record_id", DOCUMENT)


def flatten_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's version and document fields into columns for a connector."""
    return documents.flatten_documents(table(spark, data_dir, "accounts"))


def index_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an externally versioned index action for each record."""
    actions = documents.build_versioned_actions(
        table(spark, data_dir, "accounts"), "record_id"
    )
    with_metadata = documents.with_index_metadata(actions, "resumes")
    return with_metadata.select(
        "sequence", "_index", "_id", "version_type", "version", "_source"
    )


def upsert_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an upsert envelope for each record, with the body nested under `doc`."""
    envelopes = documents.build_upsert_envelopes(
        table(spark, data_dir, "accounts"), "record_id"
    )
    return envelopes.drop("error")
