"""Queries for the versioned indexing job, covering each mode and source type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.audits.selections import count_selected_records
from docferry.clients import offline
from docferry.clients.protocols import RetryPolicy
from docferry.layout import VISIBLE_STATES
from docferry.operators import versioning
from docferry.operators.bulk import BulkWriter, bulk_write, build_index_requests
from docferry.operators.documents import build_strict_actions, build_versioned_actions
from docferry.operators.selection import NestedSelection
from docferry.plans.arguments import JobArguments, versioned_arguments
from docferry.plans.reindex import reindex
from docferry.queries.common import (
    CORE_MARKETS,
    END_MILLIS,
    START_MILLIS,
    read_accounts_with_schema,
    create_empty_index,
    restore_export,
    copy_resume_index,
    load_stored_schema,
    table,
    versioned_overview,
    written_by,
)
from docferry.sinks.target import StrictWriteAborted
from docferry.sources.json_lines import ingest_export
from docferry.workspace import scratch_path

_VISIBLE_SELECTION = NestedSelection(VISIBLE_STATES)
_STANDARD_RUN_ARGS = {
    "states": ",".join(VISIBLE_STATES),
    "countries": ",".join(CORE_MARKETS),
    "from_date": str(START_MILLIS),
    "to_date": str(END_MILLIS),
}


def reindex_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex visible, recently active accounts in the core markets and return the index."""
    index = copy_resume_index(spark, data_dir)
    reindex(
        read_accounts_with_schema(spark, data_dir),
        versioned_arguments(_STANDARD_RUN_ARGS),
        index,
    )
    return versioned_overview(
        index.read(),
        written_by(index),
        "state",
        "country",
        "summary",
        "extra",
        "has_vector",
    )


def reindex_rest_of_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new index of the visible, recently active accounts outside the home country."""
    index = create_empty_index(spark)
    arguments = versioned_arguments(_STANDARD_RUN_ARGS | {"countries": "ROW,US"})
    reindex(read_accounts_with_schema(spark, data_dir), arguments, index)
    return versioned_overview(
        index.read(), "state", "country", "last_modified", "last_applied", "summary"
    )


def reindex_with_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex all visible accounts, embedding each written document, and return the index."""
    index = copy_resume_index(spark, data_dir)
    arguments = JobArguments(_VISIBLE_SELECTION, with_embedding=True)
    reindex(
        read_accounts_with_schema(spark, data_dir),
        arguments,
        index,
        offline.DigestModel,
    )
    return versioned_overview(
        index.read(), written_by(index), "country", "summary", "vector"
    )


def reindex_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full standard selection without writing or embedding, and report its size."""
    records = read_accounts_with_schema(spark, data_dir)
    arguments = versioned_arguments(
        _STANDARD_RUN_ARGS | {"mode": "dry", "index_mode": "WITH_EMBEDDING"}
    )
    reindex(records, arguments, create_empty_index(spark))
    return count_selected_records(records, arguments.selection)


def reindex_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out conflicting actions, write the rest atomically, and return the index."""
    index = copy_resume_index(spark, data_dir)
    actions = build_strict_actions(
        _VISIBLE_SELECTION.apply(read_accounts_with_schema(spark, data_dir)),
        "record_id",
    )
    index.write_strict(
        actions.join(index.winners(actions).select("sequence"), "sequence", "semi")
    )
    return versioned_overview(
        index.read(), written_by(index), "state", "summary", "n_descs", "n_titles"
    )


def reindex_strict_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict write of all visible records and return those that cause it to abort."""
    records = read_accounts_with_schema(spark, data_dir)
    index = copy_resume_index(spark, data_dir)
    try:
        report = reindex(
            records, JobArguments(_VISIBLE_SELECTION, mode="fragile"), index
        )
    except StrictWriteAborted as exc:
        report = exc.report
    return report.rejected.select(
        F.col("sequence").alias("record_id"),
        F.col("_id").alias("account_id"),
        "version",
        "stored_version",
        "outcome",
    )


def reindex_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex visible records from the raw export, quarantine bad lines, and return the index."""
    schema = load_stored_schema(spark, data_dir)
    export_dir = restore_export(spark, data_dir)
    index = copy_resume_index(spark, data_dir)
    export = ingest_export(
        spark, export_dir, schema, scratch_path(spark, "parsed-export")
    )
    reindex(export.records, JobArguments(_VISIBLE_SELECTION), index)
    return versioned_overview(
        index.read(), written_by(index), "state", "country", "summary"
    )


def bulk_write_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk write all visible records through a throttling client and return the outcome for each."""
    selected = _VISIBLE_SELECTION.apply(table(spark, data_dir, "accounts"))
    requests = build_index_requests(
        build_versioned_actions(selected, "record_id"), "resumes"
    )
    writer = BulkWriter(
        offline.ThrottlingClient, retry=RetryPolicy(retries=3, first_wait=0.001)
    )
    return bulk_write(requests, writer, scratch_path(spark, "outcomes")).select(
        F.col("sequence").alias("record_id"),
        F.col("_id").alias("account_id"),
        "tries",
        "status",
        "outcome",
    )


def versioned_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full backlog of out-of-order updates by version and return the index."""
    index = copy_resume_index(spark, data_dir)
    index.merge(
        build_versioned_actions(table(spark, data_dir, "account_updates"), "update_id")
    )
    update_id = F.col("sequence").alias("update_id")
    return versioned_overview(
        index.read(), update_id, "state", "summary", "extra", "has_vector"
    )


def versioned_write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate writing updates to the index in arrival order and return the outcome for each."""
    actions = build_versioned_actions(
        table(spark, data_dir, "account_updates"), "update_id", drop=()
    )
    outcomes = versioning.simulate_write_outcomes(
        versioning.headers(actions).distinct(), table(spark, data_dir, "resume_index")
    )
    return outcomes.select(
        F.col("sequence").alias("update_id"),
        F.col("_id").alias("account_id"),
        "version",
        "prior_version",
        "status",
        "outcome",
    )
