"""Index maintenance jobs that plan, replay, resume and repair runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.clients.offline import DigestModel
from docferry.functions.outcomes import COUNTERS
from docferry.functions.times import epoch_millis
from docferry.layout import PURGED, VISIBLE_STATES
from docferry.operators.documents import build_versioned_actions
from docferry.operators.embedding import Embedder
from docferry.operators.history import union_records
from docferry.operators.selection import NestedSelection
from docferry.plans import many_runs, rebuild, recovery, repairs
from docferry.plans.arguments import JobArguments
from docferry.plans.backfill_windows import plan_windows
from docferry.plans.reindex import reindex
from docferry.plans.resumable import ResumableRun
from docferry.queries.common import (
    copy_resume_index,
    table,
    versioned_overview,
    written_by,
)
from docferry.sinks.table_indexes import VersionedIndex
from docferry.workspace import scratch_path

_VISIBLE_SELECTION = NestedSelection(VISIBLE_STATES)


def reindex_by_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the arguments of each run in `reindex_runs` and forecast its result and counters."""
    return many_runs.forecast_runs(
        table(spark, data_dir, "reindex_runs"),
        table(spark, data_dir, "accounts"),
        table(spark, data_dir, "resume_index"),
    )


def reindex_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2024 in monthly windows and return counters that show the overlap between them."""
    month_starts = [
        epoch_millis(2024 + month // 12, month % 12 + 1) for month in range(13)
    ]
    records = table(spark, data_dir, "accounts")
    index = copy_resume_index(spark, data_dir)
    counters = many_runs.backfill_in_windows(
        records, _VISIBLE_SELECTION, month_starts, index
    )
    return counters.withColumnRenamed("window_no", "month_no")


def plan_backfill_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a full reindex into twelve balanced date windows and return their bounds and sizes."""
    records = table(spark, data_dir, "accounts")
    path = scratch_path(spark, "backfill-plan")
    return plan_windows(records, _VISIBLE_SELECTION, 12, path).drop("arguments")


def reindex_into_existing_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, then a nightly incremental load that writes only changed documents."""
    records = table(spark, data_dir, "accounts")
    updates = table(spark, data_dir, "account_updates")
    initial_updates = updates.filter(F.col("received_at") < "2025-01-30")
    full_index = copy_resume_index(spark, data_dir, bucketed=True)
    reindex(
        union_records(records, initial_updates),
        JobArguments(_VISIBLE_SELECTION),
        full_index,
        sequence="sequence",
    )
    previous_versions = full_index.read().select(
        "_id", F.col("version").alias("previous_version")
    )

    nightly_index = VersionedIndex(spark, full_index.table.path)
    nightly_selection = NestedSelection(
        VISIBLE_STATES, active_from=epoch_millis(2025, 1, 29)
    )
    reindex(
        union_records(records, updates),
        JobArguments(nightly_selection),
        nightly_index,
        sequence="sequence",
    )
    load_no = (
        F.when(written_by(nightly_index), 2)
        .when(written_by(full_index), 1)
        .otherwise(0)
        .alias("load_no")
    )
    columns = load_no, F.col("previous_version"), "state", "summary", "has_vector"
    return versioned_overview(
        nightly_index.read().join(previous_versions, "_id", "left"), *columns
    )


def reindex_replay_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load twice and return per-pass counters to show that it is idempotent."""
    records = table(spark, data_dir, "accounts")
    index = copy_resume_index(spark, data_dir)

    def run_pass(pass_no: int) -> DataFrame:
        report = reindex(records, JobArguments(_VISIBLE_SELECTION), index).summary()
        return index.read().agg(
            F.lit(pass_no).alias("pass_no"),
            *[
                F.lit(report[name]).cast("bigint").alias(name)
                for name in COUNTERS.values()
            ],
            F.count("*").alias("index_size"),
        )

    return run_pass(1).union(run_pass(2))


def reindex_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after its first batch, resume it from on-disk state only, and return the index."""
    actions = build_versioned_actions(
        _VISIBLE_SELECTION.apply(table(spark, data_dir, "accounts")), "record_id"
    )
    index = copy_resume_index(spark, data_dir)
    ResumableRun(index).attempt(actions, should_stop=lambda: True)
    reopened_index = VersionedIndex(spark, index.table.path, run=index.run)
    ResumableRun(reopened_index).attempt(actions)
    return versioned_overview(
        reopened_index.read(), written_by(reopened_index), "state", "country", "summary"
    )


def dead_letter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save failed writes not resolved by a later write to the dead-letter queue and return them."""
    queue = recovery.refresh_dead_letter_queue(
        table(spark, data_dir, "write_results"), scratch_path(spark, "dead-letters")
    )
    return queue.select(
        "action_id",
        "run_id",
        "account_id",
        "version",
        "status",
        "error_kind",
        "retryable",
    )


def redrive_failed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex only the accounts whose latest write failed and return the outcome for each."""
    outcomes = recovery.redrive(
        table(spark, data_dir, "write_results"),
        table(spark, data_dir, "accounts"),
        copy_resume_index(spark, data_dir),
    )
    return outcomes.select(
        F.col("_id").alias("account_id"),
        "last_status",
        F.col("sequence").alias("record_id"),
        "version",
        "stored_version",
        "outcome",
    )


def purge_index_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tombstone hidden and deleted accounts, then apply late updates; only newer versions restore them."""
    records = table(spark, data_dir, "accounts")
    updates = table(spark, data_dir, "account_updates")
    index = copy_resume_index(spark, data_dir)
    purged = repairs.tombstone_stale_documents(records, updates, index)

    reopened_index = VersionedIndex(spark, index.table.path)
    reindex(
        table(spark, data_dir, "late_updates"),
        JobArguments(_VISIBLE_SELECTION),
        reopened_index,
        None,
        "update_id",
    )
    write_status = F.when(F.isnotnull("reason"), "restored").otherwise("written")
    status = F.coalesce(
        PURGED, F.when(written_by(reopened_index), write_status), F.lit("kept")
    ).alias("status")
    purge_reasons = purged.select(F.col("account_id").alias("_id"), "reason")
    entries = reopened_index.table.read().join(purge_reasons, "_id", "left")
    return versioned_overview(entries, status, "state", "summary")


def repair_body_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite documents that differ from their source at the same version and return the index."""
    index = copy_resume_index(spark, data_dir)
    records = table(spark, data_dir, "accounts")
    corrections = table(spark, data_dir, "account_corrections")
    repaired = repairs.repair_drift(records, corrections, index, Embedder(DigestModel))
    documents = index.read().join(repaired.select("_id", "action"), "_id", "left")
    action = F.coalesce("action", F.lit("unchanged")).alias("action")
    detail_columns = (
        "state",
        "country",
        "last_applied",
        "summary",
        "companies",
        "extra",
        "vector",
    )
    return versioned_overview(documents, action, *detail_columns)


def rebuild_regional_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the home and rest-of-world indexes from the snapshot and its updates."""
    routed = rebuild.rebuild_by_region(
        table(spark, data_dir, "accounts"),
        table(spark, data_dir, "account_updates"),
        scratch_path(spark, "regional-indexes"),
    )
    return versioned_overview(routed, "state", "country", "summary", F.col("target"))


def migrate_upsert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the upsert index into the versioned index, keeping the newer document per account."""
    index = copy_resume_index(spark, data_dir)
    rebuild.migrate_upserts(table(spark, data_dir, "upsert_index"), index)
    origin = F.when(written_by(index), "upsert").otherwise("versioned").alias("origin")
    return versioned_overview(index.read(), origin, "state", "summary", "has_vector")
