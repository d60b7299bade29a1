"""Running per-account counts of the updates that a versioned index accepts and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docferry.functions.outcomes import COUNTERS
from docferry.operators.documents import build_versioned_actions
from docferry.operators.versioning import headers, simulate_write_outcomes
from docferry.sinks.buckets import default_bucket_count
from docferry.sinks.keyed_table import KeyedTable
from docferry.streaming.checkpoints import Checkpoint
from docferry.workspace import materialize


def create_counter_table(index_df: DataFrame, path: str) -> KeyedTable:
    """Create the per-account `version` and counter table, seeded with the index's versions."""
    zero_counters = {name: F.lit(0).cast("bigint") for name in COUNTERS.values()}
    initial_df = index_df.select("_id", "version").withColumns(zero_counters)
    spark = index_df.sparkSession
    return KeyedTable(
        spark, path, ["_id"], initial_df, buckets=default_bucket_count(spark)
    )


def start_conflict_tracking(
    updates: DataFrame, table: KeyedTable, checkpoint: Checkpoint
) -> StreamingQuery:
    """Count every delivered update and upsert the changed accounts' counters per micro-batch.

    Counters are stored in a table because per-key streaming state would send all updates for a hot
    account to one task. Each commit records its batch label, so a replay is not double-counted.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.last_label() != batch_label:
            counters_df = materialize(table.lookup(batch_df), "counters-before")
            table.merge(_advance(counters_df, batch_df), batch_label)

    headers_df = headers(build_versioned_actions(updates, "update_id", drop=()))
    return checkpoint.for_each_batch(
        headers_df.filter(F.col("_id").isNotNull()), process_batch
    )


def _advance(counters_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the counters after a batch. Only the first occurrence of an update can be indexed."""
    deduped_df = batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("copies"))
    outcome = F.col("outcome")
    copies = F.col("copies")
    n_indexed = (outcome == "indexed").cast("bigint")
    n_failed = F.when(outcome == "failed", copies).otherwise(0)
    increments_df = simulate_write_outcomes(deduped_df, counters_df).select(
        "_id",
        F.when(outcome == "indexed", F.col("version")).alias("version"),
        n_indexed.alias("docs_indexed"),
        (copies - n_indexed - n_failed).alias("version_conflicts"),
        n_failed.alias("docs_failed"),
    )
    totals = [F.sum(name).alias(name) for name in COUNTERS.values()]
    by_account = counters_df.unionByName(increments_df).groupBy("_id")
    return by_account.agg(F.max("version").alias("version"), *totals)
