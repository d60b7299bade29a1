"""Read-only health reports that scan their input tables in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.audits import collection, feed, index, write_log
from docferry.queries.common import table


def validate_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that would fail, collide, or be handled differently by the two indexing jobs."""
    return collection.find_record_problems(table(spark, data_dir, "accounts"))


def audit_array_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resumes with job text that is dropped from the payload because it has no matching title."""
    return collection.find_mismatched_job_lists(table(spark, data_dir, "accounts"))


def payload_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty values in each model payload field by country."""
    return collection.count_empty_payload_fields(table(spark, data_dir, "accounts"))


def approx_payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resume free-text size quantiles by country to help choose batch limits."""
    return collection.summarize_free_text_sizes(table(spark, data_dir, "accounts"))


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the collection and index by key to find missing, stale and orphaned documents."""
    records = table(spark, data_dir, "accounts")
    indexed = table(spark, data_dir, "resume_index")
    return index.reconcile(records, indexed)


def index_body_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that differ between indexed documents and source records of the same version."""
    records = table(spark, data_dir, "accounts")
    indexed = table(spark, data_dir, "resume_index")
    return index.find_drifted_fields(records, indexed)


def index_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that are still searchable after their owners hid or deleted them."""
    return index.find_orphaned_documents(
        table(spark, data_dir, "accounts"),
        table(spark, data_dir, "account_updates"),
        table(spark, data_dir, "resume_index"),
    )


def incremental_window_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that nightly incremental runs would miss and the lookback needed to include them."""
    return feed.find_updates_missed_by_nightly_runs(
        table(spark, data_dir, "account_updates")
    )


def updates_needing_new_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify updates that change the model payload. The others can reuse the previous vector."""
    return feed.detect_payload_changes(
        table(spark, data_dir, "account_updates"), "structured"
    )


def upsert_version_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts where upserting an older, late-arriving update overwrites a newer document."""
    updates = table(spark, data_dir, "account_updates")
    return feed.find_version_regressions(
        updates, table(spark, data_dir, "upsert_index")
    )


def approx_slice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts a catch-up run would affect, by state and country and in total."""
    return feed.rollup_update_counts(table(spark, data_dir, "account_updates"))


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every logged write as indexed, version conflict or failure."""
    return write_log.get_action_outcomes(table(spark, data_dir, "write_results"))


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indexed, conflicting, failed and retried documents per run."""
    results = table(spark, data_dir, "write_results")
    runs = table(spark, data_dir, "reindex_runs")
    return write_log.count_outcomes_by_run(results, runs)


def approx_conflict_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that each cause at least 0.2% of all version conflicts."""
    return write_log.find_conflict_heavy_hitters(
        table(spark, data_dir, "write_results")
    )
