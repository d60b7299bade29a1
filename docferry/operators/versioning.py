"""External versioning: a write is accepted only if its key is new or its version strictly higher.

These functions take the output of `build_versioned_actions` and the stored `_id` and `version` of
an index. An action with an `error` fails without affecting other actions. An action rejected
because of its version is a version conflict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions import outcomes
from docferry.operators.skew import first_per_key, bloom_filter_rows, with_preceding_max


def filter_writable(actions: DataFrame) -> DataFrame:
    return actions.filter(F.col("error").isNull())


def headers(actions: DataFrame) -> DataFrame:
    """Drop the action bodies, keeping only the columns needed to determine write outcomes."""
    return actions.select("_id", "version", "sequence", "error")


def get_latest_actions(
    actions: DataFrame, tiebreakers: Sequence[str] = ("sequence",)
) -> DataFrame:
    """Return the writable action with the highest version for each key.

    Ties are resolved by `tiebreakers` in ascending order, nulls last.
    """
    order_by = [-F.col("version")]
    for name in tiebreakers:
        order_by += [F.col(name).isNull(), F.col(name)]
    return first_per_key(filter_writable(actions), ["_id"], order_by)


def join_action_bodies(
    latest_headers: DataFrame,
    actions: DataFrame,
    tiebreakers: Sequence[str] = ("sequence",),
) -> DataFrame:
    """Return the full actions for headers selected by `get_latest_actions`.

    `latest_headers` is read twice. A Bloom filter drops most other bodies before the shuffle, and
    no bodies are read if `latest_headers` is empty.
    """
    candidates = bloom_filter_rows(
        actions, latest_headers.select("_id", "version", *tiebreakers)
    )
    return get_latest_actions(candidates, tiebreakers).join(
        latest_headers.select("_id"), "_id"
    )


def is_newer_version(version: Column, stored_version: Column) -> Column:
    """Check that `version` is not null and that `stored_version` is null or lower."""
    return version.isNotNull() & (stored_version.isNull() | (version > stored_version))


def get_stored_versions(index: DataFrame) -> DataFrame:
    return index.select("_id", F.col("version").alias("stored_version"))


def filter_newer_than_stored(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the candidates that the index would accept. Expects one candidate per key."""
    joined = candidates.join(get_stored_versions(index), "_id", "left")
    return joined.filter(
        is_newer_version(F.col("version"), F.col("stored_version"))
    ).drop("stored_version")


def get_accepted_actions(actions: DataFrame, index: DataFrame) -> DataFrame:
    """Return the actions that end up in the index, regardless of write order."""
    return filter_newer_than_stored(get_latest_actions(actions), index)


def compute_expected_counters(actions: DataFrame, index: DataFrame) -> DataFrame:
    """Return a single row with the counters that writing the actions would produce."""
    per_key = actions.groupBy("_id").agg(
        F.count("*").alias("sent"),
        F.count("error").alias("failed"),
        F.max(F.when(F.col("error").isNull(), F.col("version"))).alias("version"),
    )
    sent, failed = (F.coalesce(F.sum(name), F.lit(0)) for name in ("sent", "failed"))
    indexed = F.count_if(is_newer_version(F.col("version"), F.col("stored_version")))
    return per_key.join(get_stored_versions(index), "_id", "left").agg(
        sent.alias("selected"),
        indexed.alias("docs_indexed"),
        (sent - indexed - failed).alias("version_conflicts"),
        failed.alias("docs_failed"),
    )


def count_action_outcomes(actions: DataFrame, written: DataFrame) -> DataFrame:
    """Return each distinct header with the count and outcome of its unwritten `copies`.

    `wins` is true if one copy was written. Counting headers distinguishes a written action from
    its duplicates. It also shuffles by the full header, so neither a hot key nor a heavily
    duplicated record is concentrated in one task.
    """
    action_headers = headers(actions)
    decrements = written.select("_id", "version", "sequence", F.lit(-1).alias("copies"))
    counts = (
        action_headers.withColumn("copies", F.lit(1))
        .unionByName(decrements, allowMissingColumns=True)
        .groupBy(*action_headers.columns)
        .agg(F.sum("copies").alias("copies"), (F.min("copies") < 0).alias("wins"))
    )
    status = F.when(F.col("error").isNull(), outcomes.VERSION_CONFLICT).otherwise(
        outcomes.INVALID
    )
    return _with_status(counts, status)


def filter_unwritten(outcome_counts: DataFrame) -> DataFrame:
    return outcome_counts.filter(F.col("copies") > 0).drop("wins")


def rejected(actions: DataFrame, written: DataFrame) -> DataFrame:
    """Return the headers of unwritten actions, with `copies`, `status` and `outcome`."""
    return filter_unwritten(count_action_outcomes(actions, written))


def simulate_write_outcomes(action_headers: DataFrame, index: DataFrame) -> DataFrame:
    """Simulate the index's response to each header when written in `sequence` order.

    Adds `prior_version` (the version stored when the action arrives), `status` and `outcome`.
    `sequence` must be unique and non-null: null represents the stored document, which sorts first.
    """
    is_valid = F.col("error").isNull()
    history = action_headers.filter(is_valid).unionByName(
        index.select("_id", "version"), allowMissingColumns=True
    )
    with_prior_version = with_preceding_max(
        history, "prior_version", F.col("version"), ["_id"], ["sequence"]
    )
    results = with_prior_version.filter(F.col("sequence").isNotNull()).unionByName(
        action_headers.filter(~is_valid), allowMissingColumns=True
    )
    status = (
        F.when(~is_valid, outcomes.INVALID)
        .when(F.col("prior_version").isNull(), outcomes.CREATED)
        .when(F.col("version") > F.col("prior_version"), outcomes.REPLACED)
        .otherwise(outcomes.VERSION_CONFLICT)
    )
    return _with_status(results, status)


def _with_status(df: DataFrame, status: Column) -> DataFrame:
    return df.withColumns({"status": status, "outcome": outcomes.outcome_of(status)})
