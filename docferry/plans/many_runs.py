"""Evaluate multiple runs over the same collection in one pass instead of one pass per run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.functions.nested import record
from docferry.functions.outcomes import is_bad_version
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.operators.documents import build_versioned_actions
from docferry.operators.selection import NestedSelection
from docferry.operators.versioning import is_newer_version, get_stored_versions
from docferry.plans.arguments import InvalidArguments, versioned_arguments
from docferry.sinks.table_indexes import VersionedIndex

log = logging.getLogger(__name__)

# The runs that select a record are encoded as a BIGINT bitmask.
_RUNS_PER_PASS = 63
_COUNTER_COLUMNS = ("selected", "docs_indexed", "version_conflicts", "docs_failed")


class _Run(NamedTuple):
    run_id: int
    selects: Column
    uses_nested_key: bool = False


def forecast_runs(runs: DataFrame, records: DataFrame, index: DataFrame) -> DataFrame:
    """Predict each run's result and counters as if it ran against the index in isolation.

    `runs` is a config table with a `run_id` and raw job arguments. These are validated exactly as
    in the job, and runs with invalid arguments are marked 'rejected'. Nothing is written.
    """
    valid_runs = {}
    for row in runs.toLocalIterator():
        try:
            valid_runs[row.run_id] = versioned_arguments(row.asDict())
        except InvalidArguments as error:
            log.warning("run %s is rejected: %s", row.run_id, error)

    planned_runs = [
        _Run(
            run_id, arguments.selection.predicate(records), arguments.mode == "fragile"
        )
        for run_id, arguments in valid_runs.items()
    ]
    key_stats = _aggregate_by_key_and_run(records, planned_runs, index)
    totals = _compute_run_counters(
        key_stats.withColumn("prior_version", F.col("stored_version"))
    )

    counts = {name: F.coalesce(name, F.lit(0)) for name in _COUNTER_COLUMNS}
    has_conflicts_or_failures = counts["selected"] > counts["docs_indexed"]
    result = (
        F.when(~F.col("run_id").isin(list(valid_runs)), "rejected")
        .when(F.col("mode") == "dry", "dry")
        .when((F.col("mode") == "fragile") & has_conflicts_or_failures, "aborted")
        .otherwise("done")
    )

    def build_counter(name: str, *zero_if: str) -> Column:
        count = F.when(F.col("result").isin(list(zero_if)), 0).otherwise(counts[name])
        return F.when(F.col("result") != "rejected", count).alias(name)

    return (
        runs.join(totals, "run_id", "left")
        .withColumn("result", result)
        .select(
            "run_id",
            "result",
            build_counter("selected"),
            build_counter("docs_indexed", "dry", "aborted"),
            build_counter("version_conflicts", "dry"),
            build_counter("docs_failed", "dry"),
        )
    )


def backfill_in_windows(
    records: DataFrame,
    selection: NestedSelection,
    bounds: Sequence[int],
    index: VersionedIndex,
    sequence: str = "record_id",
) -> DataFrame:
    """Backfill the index as if the job ran once per pair of adjacent date `bounds`.

    The index is written once. Returns each run's counters and resulting `index_size` by 1-based
    `window_no`. A record can match multiple windows; the repeats count as version conflicts.
    """
    if len(bounds) < 2:
        raise ValueError("it takes two bounds to make a window")
    windows = [
        _Run(
            window_no,
            replace(selection, active_from=start, active_before=end).predicate(records),
        )
        for window_no, (start, end) in enumerate(pairwise(bounds), start=1)
    ]
    first_window = F.coalesce(
        *[F.when(window.selects, window.run_id) for window in windows]
    )
    in_range = replace(
        selection, active_from=min(bounds), active_before=max(bounds)
    ).apply(records)
    selected = in_range.withColumn("first_window", first_window).dropna(
        subset="first_window"
    )
    actions = build_versioned_actions(selected, sequence, keep=["first_window"])
    initial_index = index.table.read() if index.table.exists() else actions.limit(0)
    index.merge(actions, ties=["first_window", "sequence"])

    # Each key has at most one aggregate row per backfill window.
    prior_runs = (
        Window.partitionBy("_id")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_version = F.greatest("stored_version", F.max("version").over(prior_runs))
    totals = _compute_run_counters(
        _aggregate_by_key_and_run(in_range, windows, initial_index).withColumn(
            "prior_version", prior_version
        )
    )

    # Index size is cumulative: a document counts in the window that adds it and all later ones.
    initial_size = initial_index.agg(F.count("*").alias("docs_added"))
    remaining_windows = F.sequence(
        F.coalesce("run_id", F.lit(1)).cast("int"), F.lit(len(windows))
    )
    is_current = F.col("run_id") == F.col("window_no")
    return (
        totals.unionByName(initial_size, allowMissingColumns=True)
        .withColumn("window_no", F.explode(remaining_windows))
        .groupBy("window_no")
        .agg(
            *[
                F.sum(F.when(is_current, F.col(name)).otherwise(0)).alias(name)
                for name in _COUNTER_COLUMNS
            ],
            F.sum("docs_added").alias("index_size"),
        )
    )


def _aggregate_by_key_and_run(
    records: DataFrame, runs: Sequence[_Run], index: DataFrame
) -> DataFrame:
    """Compute selected and failed counts, max version and stored version per key and run."""
    offsets = range(0, max(len(runs), 1), _RUNS_PER_PASS)
    batch_stats = [
        _aggregate_run_batch(records, runs[offset : offset + _RUNS_PER_PASS], index)
        for offset in offsets
    ]
    return reduce(DataFrame.union, batch_stats)


def _aggregate_run_batch(
    records: DataFrame, runs: Sequence[_Run], index: DataFrame
) -> DataFrame:
    """Aggregate a batch of runs, using a bitmask to avoid shuffling each record once per run.

    Partial aggregation reduces a hot key to one row per distinct bitmask.
    """

    def build_key_mask(key: Column, nested: bool) -> Column:
        bits = [
            F.when(run.selects, 1 << bit).otherwise(0)
            for bit, run in enumerate(runs)
            if run.uses_nested_key == nested
        ]
        return record(_id=key, runs=sum(bits, F.lit(0).cast("bigint")))

    key_masks = F.array(
        build_key_mask(F.col(ACCOUNT), False),
        build_key_mask(F.col(DOCUMENT)[ACCOUNT], True),
    )
    is_valid = F.col("_id").isNotNull() & ~is_bad_version(F.col("version"))
    run_ids = F.lit([run.run_id for run in runs]).cast("array<bigint>")
    return (
        records.select("version", key_masks.alias("keyed"))
        .select("version", F.inline_outer("keyed"))
        .filter(F.col("runs") != 0)
        .groupBy("_id", "runs")
        .agg(
            F.count("*").alias("selected"),
            F.count_if(~is_valid).alias("docs_failed"),
            F.max(F.when(is_valid, F.col("version"))).alias("version"),
        )
        .join(get_stored_versions(index), "_id", "left")
        .select("*", F.posexplode(run_ids).alias("bit", "run_id"))
        .filter(F.bit_get("runs", "bit") == 1)
        .groupBy("_id", "run_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("selected", "docs_failed")],
            *[F.max(name).alias(name) for name in ("version", "stored_version")],
        )
    )


def _compute_run_counters(key_stats: DataFrame) -> DataFrame:
    """Compute per-run counters by comparing each key's version with its `prior_version`."""
    prior_version = F.col("prior_version")
    is_indexed = is_newer_version(F.col("version"), prior_version)
    selected = F.sum("selected")
    indexed = F.count_if(is_indexed)
    failed = F.sum("docs_failed")
    return key_stats.groupBy("run_id").agg(
        selected.alias("selected"),
        indexed.alias("docs_indexed"),
        (selected - indexed - failed).alias("version_conflicts"),
        failed.alias("docs_failed"),
        F.count_if(is_indexed & prior_version.isNull()).alias("docs_added"),
    )
