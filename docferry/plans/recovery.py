"""Find failed writes in the write log and redrive them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.audits.write_log import get_latest_attempts
from docferry.functions.outcomes import is_retryable, outcome_of
from docferry.operators import versioning
from docferry.operators.documents import build_versioned_actions
from docferry.operators.skew import last_per_key, with_preceding_max
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.table_indexes import VersionedIndex
from docferry.workspace import materialize


def dead_letters(write_log: DataFrame) -> DataFrame:
    """Return the latest attempt of each failed action that no later write has resolved.

    A failure is resolved by a later success or conflict for the same account at an equal or higher
    version. To avoid joining failures to those results, this takes a running maximum of the
    resolution time over each account's versions in descending order.
    """
    has_failed = outcome_of(F.col("status")) == "failed"
    has_key_and_version = F.col("account_id").isNotNull() & F.col("version").isNotNull()
    failures = get_latest_attempts(write_log).filter(has_failed)
    resolutions = (
        write_log.filter(~has_failed & has_key_and_version)
        .groupBy("account_id", "version")
        .agg(F.max("logged_at").alias("settled_at"))
    )
    # Resolution rows have a null action ID, so they sort before failures of the same version.
    with_resolution_time = with_preceding_max(
        failures.unionByName(resolutions, allowMissingColumns=True),
        "last_settled_at",
        F.col("settled_at"),
        ["account_id"],
        [F.desc_nulls_first("version"), "action_id"],
    )
    is_unresolved = F.coalesce(
        F.col("last_settled_at") <= F.col("logged_at"), F.lit(True)
    )
    return with_resolution_time.filter(
        F.col("action_id").isNotNull() & is_unresolved
    ).select(
        *failures.columns,
        F.substring_index("error", ":", 1).alias("error_kind"),
        is_retryable(F.col("status")).alias("retryable"),
    )


def refresh_dead_letter_queue(write_log: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with the current dead letters and return them."""
    return KeyedTable(write_log.sparkSession, path, ["action_id"]).replace(
        dead_letters(write_log)
    )


def redrive(
    write_log: DataFrame, records: DataFrame, index: VersionedIndex
) -> DataFrame:
    """Write the latest source record for each account whose last logged write failed.

    Returns each such account's `last_status`, source `sequence` and `version`, `stored_version`
    and `outcome`: 'indexed', 'conflict' or 'no_source'.
    """
    attempts = write_log.filter(F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("_id"),
        F.col("status").alias("last_status"),
        "logged_at",
        "result_id",
    )
    failed_accounts = (
        last_per_key(attempts, ["_id"], ["logged_at", "result_id"])
        .filter(outcome_of(F.col("last_status")) == "failed")
        .select("_id", "last_status")
    )
    outcome = (
        F.when(F.col("version").isNull(), "no_source")
        .when(
            versioning.is_newer_version(F.col("version"), F.col("stored_version")),
            "indexed",
        )
        .otherwise("conflict")
    )
    actions = build_versioned_actions(records, "record_id")
    outcomes = materialize(
        failed_accounts.join(
            versioning.get_latest_actions(versioning.headers(actions)), "_id", "left"
        )
        .join(versioning.get_stored_versions(index.table.read()), "_id", "left")
        .withColumn("outcome", outcome),
        "redrive",
    )
    # Few accounts need a redrive, so fetch bodies last by joining on the unique record ID.
    redrive_ids = outcomes.filter(F.col("outcome") == "indexed").select("sequence")
    index.put(actions.join(redrive_ids, "sequence", "semi"))
    return outcomes.drop("error")
