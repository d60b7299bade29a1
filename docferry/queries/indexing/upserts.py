"""Queries for the upsert job, which merges documents field by field regardless of version."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.clients.connectors import WriteSettings
from docferry.clients.offline import (
    DigestModel,
    ThrottlingUpsertClient,
    create_recording_connector,
)
from docferry.clients.protocols import RetryPolicy
from docferry.functions.nested import Field
from docferry.layout import ACCOUNT, VISIBLE_STATES
from docferry.operators.bulk import BulkWriter
from docferry.operators.documents import build_upsert_envelopes
from docferry.operators.upsert import combine_upserts
from docferry.plans.arguments import upsert_arguments
from docferry.plans.exports import parse_export_records
from docferry.plans.reindex import reindex_by_upsert
from docferry.queries.common import (
    CORE_MARKETS,
    END_DAY,
    FIRST_DAY,
    restore_export,
    table,
    copy_upsert_index,
    upsert_overview,
)
from docferry.sinks.remote_indexes import ConnectorIndex, ServiceIndex
from docferry.sources.json_lines import read_lines
from docferry.workspace import scratch_path

_VISIBLE_STATES_ARG = ",".join(VISIBLE_STATES)
_DETAIL_COLUMNS = (
    "state",
    "summary",
    "additional_info",
    "extra",
    "n_companies",
    "n_skills",
)
_NUMBER_PATTERN = r"^-?\d+(\.\d+)?([eE][-+]?\d+)?$"


def reindex_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visible, recently modified accounts in the core markets and return the index."""
    countries = ",".join(CORE_MARKETS)
    arguments = upsert_arguments(
        {
            "states": _VISIBLE_STATES_ARG,
            "countries": countries,
            "from_date": FIRST_DAY,
            "to_date": END_DAY,
        }
    )
    index = copy_upsert_index(spark, data_dir)
    reindex_by_upsert(table(spark, data_dir, "accounts"), arguments, index)
    return upsert_overview(index.read(), *_DETAIL_COLUMNS, "has_vector")


def reindex_upsert_with_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all visible accounts with vectors, keeping any existing vector if embedding fails."""
    embedding_args = {"index_mode": "WITH_EMBEDDING", "model_batch_size": "1"}
    arguments = upsert_arguments(
        {"states": _VISIBLE_STATES_ARG, "countries": "", **embedding_args}
    )
    index = copy_upsert_index(spark, data_dir)
    model_factory = partial(DigestModel, max_summary=2_000)
    reindex_by_upsert(
        table(spark, data_dir, "accounts"), arguments, index, model_factory
    )
    return upsert_overview(index.read(), "state", "summary", "vector")


def upsert_from_inferred_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a schemaless raw export, preserving the index's field types and adding new fields."""
    index = copy_upsert_index(spark, data_dir)
    records = parse_export_records(
        read_lines(spark, restore_export(spark, data_dir)), index
    )
    records = records.withColumn(
        "record_id", Field.of(records, "record_id").typed("bigint")
    )
    reindex_by_upsert(records, upsert_arguments({"states": _VISIBLE_STATES_ARG}), index)
    documents = index.read()
    body = Field.of(documents, "doc")
    amount = body["desiredPay"]["amount"].typed("string")
    return upsert_overview(
        documents,
        "summary",
        "last_modified",
        "companies",
        body["headline"].typed("string").alias("headline"),
        F.when(amount.rlike(_NUMBER_PATTERN), amount.try_cast("double")).alias(
            "pay_amount"
        ),
        "has_vector",
    )


def upsert_through_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert visible records through a connector in batches of 250 and return the entries sent."""
    requests_path = scratch_path(spark, "requests")
    settings = WriteSettings(target="resumes")
    connector = create_recording_connector(requests_path)
    reports_path = scratch_path(spark, "reports")
    index = ConnectorIndex(connector, {}, reports_path, settings, combine_keys=False)
    arguments = upsert_arguments({"states": _VISIBLE_STATES_ARG, "batch_size": "250"})
    reindex_by_upsert(table(spark, data_dir, "accounts"), arguments, index)
    return spark.read.parquet(requests_path).select(
        F.col(ACCOUNT).alias("account_id"),
        "version",
        "doc.summary",
        "n_bytes",
        "request_id",
    )


def bulk_upsert_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one combined upsert per visible account through a throttling client.

    Each outcome includes fields of the combined body, which are null for records with no account.
    """
    selection = upsert_arguments({"states": _VISIBLE_STATES_ARG}).selection
    envelopes = build_upsert_envelopes(
        selection.apply(table(spark, data_dir, "accounts")), "record_id"
    )
    writer = BulkWriter(
        ThrottlingUpsertClient, retry=RetryPolicy(retries=3, first_wait=0.001)
    )
    service = ServiceIndex("resumes", writer, scratch_path(spark, "reports"))
    outcomes = service.send_upserts(envelopes).select(
        F.col("sequence").alias("last_record_id"),
        F.col("_id").alias("account_id"),
        F.col("copies").alias("n_records"),
        "version",
        "tries",
        "status",
        "outcome",
    )
    bodies = upsert_overview(combine_upserts(envelopes), *_DETAIL_COLUMNS).drop(
        "version"
    )
    return outcomes.join(bodies, "account_id", "left").select(
        *outcomes.columns, *_DETAIL_COLUMNS
    )


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of full and partial updates in arrival order and return the index."""
    index = copy_upsert_index(spark, data_dir)
    index.merge(
        build_upsert_envelopes(table(spark, data_dir, "account_updates"), "update_id")
    )
    return upsert_overview(
        index.read(), *_DETAIL_COLUMNS, "n_certifications", "has_vector"
    )
