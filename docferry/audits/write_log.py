"""Reports on search service responses, which are logged once per document write attempt.

Rows with the same `result_id` are duplicates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.outcomes import VERSION_CONFLICT, counters, outcome_of
from docferry.operators.skew import last_per_key

_SKETCH_GROUPS = 64


def get_latest_attempts(results: DataFrame, *aggs: Column) -> DataFrame:
    """Return the latest attempt for each action, with optional aggregates over all its attempts."""
    return last_per_key(results, ["action_id"], ["attempt", "result_id"], *aggs)


def get_action_outcomes(results: DataFrame) -> DataFrame:
    """Return each action's final outcome and attempt count. `error` is set only for failures."""
    outcome = outcome_of(F.col("status"))
    return get_latest_attempts(
        results, F.count_distinct("result_id").alias("tries")
    ).select(
        "action_id",
        "run_id",
        "account_id",
        "status",
        outcome.alias("outcome"),
        F.when(outcome == "failed", F.col("error")).alias("error"),
        "tries",
    )


def count_outcomes_by_run(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Count outcomes for every run in either table, using only each action's latest attempt."""
    attempts = results.select("action_id", "attempt", "result_id", "run_id", "status")
    actions = get_latest_attempts(attempts).withColumn(
        "outcome", outcome_of(F.col("status"))
    )
    # Keep a row for runs with no actions because other runs superseded all of their attempts.
    logged_runs = results.select("run_id").distinct()
    return (
        actions.unionByName(logged_runs, allowMissingColumns=True)
        .unionByName(runs.select("run_id", "mode"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.max("mode").alias("mode"),
            *counters(F.col("outcome")),
            F.count_if(F.col("attempt") > 1).alias("docs_retried"),
        )
    )


def find_conflict_heavy_hitters(
    results: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find accounts responsible for at least `share` of all logged version conflicts.

    Accounts below `share - error` are never returned. Frequent-items sketches estimate counts to
    within `error` of the total. They have a fixed size and are merged in two stages, which avoids
    a shuffle by account.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # A sketch tracking n items has an error bound of 3.5 / n of the total, here half of `error`.
    max_items_tracked = math.ceil(7 / error)
    threshold = share - error / 2
    sketches = (
        results.filter(
            (F.col("status") == VERSION_CONFLICT) & F.col("account_id").isNotNull()
        )
        .groupBy((F.spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group"))
        .agg(
            F.expr(f"approx_top_k_accumulate(account_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("conflicts"),
        )
    )
    # Group by a constant so that an empty log, which has no sketch to read, produces no rows.
    merged = sketches.groupBy(F.lit(True).alias("everything")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("conflicts").alias("total_conflicts"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / (share - error))})")
    is_heavy_hitter = F.col("approx_conflicts") >= threshold * F.col("total_conflicts")
    accounts = F.inline(top_k).alias("account_id", "approx_conflicts")
    return merged.select(accounts, "total_conflicts").filter(is_heavy_hitter)
