"""Reports on the update feed. Rows with the same `update_id` are duplicates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.nested import Field
from docferry.functions.payload import (
    PayloadLayout,
    to_json_with_nulls,
    build_model_payload,
)
from docferry.functions.times import MILLIS_PER_DAY, floor_div
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.operators.documents import build_versioned_actions, filter_has_document
from docferry.operators.selection import activity_dates
from docferry.operators.skew import with_preceding_max
from docferry.operators.versioning import filter_writable


def find_updates_missed_by_nightly_runs(
    updates: DataFrame, run_at: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find updates that are missed if each UTC day is reindexed once, at `run_at` the next day.

    The reason is 'undated' if the update has no activity date, or 'late' if it arrived after the
    run for its latest activity date. `lookback_days` is the extra lookback that the first run
    after its arrival would need to select it.
    """
    last_active_day = floor_div(F.greatest(*activity_dates()), MILLIS_PER_DAY)
    last_processed_day = (
        F.unix_date((F.col("received_at") - F.lit(run_at)).cast("date")) - 1
    )
    lookback_days = F.col("lookback_days")
    return (
        filter_has_document(updates)
        .withColumn("lookback_days", last_processed_day - last_active_day + 1)
        .filter(lookback_days.isNull() | (lookback_days > 0))
        .select(
            "update_id",
            F.col(ACCOUNT).alias("account_id"),
            F.when(lookback_days.isNull(), "undated").otherwise("late").alias("reason"),
            lookback_days,
        )
        .distinct()
    )


def detect_payload_changes(updates: DataFrame, layout: PayloadLayout) -> DataFrame:
    """Flag whether each writable update's payload differs from that of the previous version.

    Payloads are compared by SHA-256 digest, so only a few dozen bytes per update are shuffled.
    """
    actions = filter_writable(build_versioned_actions(updates, "update_id", drop=()))
    payload = to_json_with_nulls(
        build_model_payload(Field.of(actions, "_source"), layout)
    )
    digests = actions.select(
        F.col("sequence").alias("update_id"),
        F.col("_id").alias("account_id"),
        "version",
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    ).distinct()
    order_cols = ["version", "update_id"]
    entry = F.struct(*order_cols, "digest")
    return with_preceding_max(
        digests, "before", entry, ["account_id"], order_cols
    ).select(
        "update_id",
        "account_id",
        "version",
        F.col("before.update_id").alias("previous_update_id"),
        (~F.col("before.digest").eqNullSafe(F.col("digest"))).alias("needs_vector"),
    )


def find_version_regressions(updates: DataFrame, upsert_index: DataFrame) -> DataFrame:
    """Find accounts whose version decreases at any point when updates are upserted in order."""
    entries = (
        updates.select(ACCOUNT, "update_id", "version")
        .distinct()
        .unionByName(upsert_index.select(ACCOUNT, "version"), allowMissingColumns=True)
        .dropna(subset=[ACCOUNT, "version"])
    )
    # The indexed version has a null update id, so it sorts first.
    entry = F.struct("update_id", "version")
    return (
        with_preceding_max(entries, "before", entry, [ACCOUNT], ["update_id"])
        .groupBy(F.col(ACCOUNT).alias("account_id"))
        .agg(
            F.count_if(F.col("version") < F.col("before.version")).alias(
                "n_regressions"
            ),
            F.max_by("version", "update_id").alias("final_version"),
            F.max("version").alias("highest_version"),
        )
        .filter(F.col("n_regressions") > 0)
        .withColumn("ends_stale", F.col("final_version") < F.col("highest_version"))
    )


def rollup_update_counts(updates: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Count rows and approximate distinct accounts by state and country, by state, and overall.

    HyperLogLog sketches are built once per state and country, then merged for the coarser
    levels. The relative standard error is about 2 ** (-lg_config_k / 2).
    """
    document = F.col(DOCUMENT)
    sketches = (
        filter_has_document(updates)
        .filter(F.col(ACCOUNT).isNotNull())
        .groupBy(document["state"].alias("state"), document["country"].alias("country"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(ACCOUNT, lg_config_k).alias("accounts"),
        )
    )

    def aggregate_level(name: str, *keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
        )
        return merged.select(F.lit(name).alias("level"), "*")

    return (
        aggregate_level("state_country", "state", "country")
        .unionByName(aggregate_level("state", "state"), allowMissingColumns=True)
        .unionByName(aggregate_level("all"), allowMissingColumns=True)
    )
