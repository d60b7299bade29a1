"""Run each streaming job on a replay of the stored logs, restarting it between replay rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.clients.offline import DigestModel
from docferry.functions.outcomes import COUNTERS
from docferry.layout import ACCOUNT, DOCUMENT, VISIBLE_STATES
from docferry.operators.embedding import Embedder
from docferry.operators.selection import NestedSelection, TopLevelSelection
from docferry.queries.common import (
    CORE_MARKETS,
    body_detail,
    create_empty_index,
    copy_resume_index,
    load_stored_schema,
    table,
    copy_upsert_index,
    upsert_overview,
    versioned_overview,
    written_by,
)
from docferry.sinks.keyed_table import KeyedTable
from docferry.sources.json_lines import ParsedExport
from docferry.streaming.checkpoints import Checkpoint
from docferry.streaming.conflicts import create_counter_table, start_conflict_tracking
from docferry.streaming.delay import start_delay_tracking
from docferry.streaming.exports import start_export_ingest
from docferry.streaming.indexing import start_upserting, start_versioned_indexing
from docferry.streaming.progress import METRIC_KEYS, start_progress_metrics
from docferry.streaming.replay import ReplayFeed, replay
from docferry.workspace import scratch_path

# The subset of update fields that the monitoring jobs read.
_MONITORING_SCHEMA = f"""update_id bigint, received_at timestamp_ntz, {ACCOUNT} bigint,
    version bigint, {DOCUMENT} struct<state: string>"""


def stream_reindex_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream updates for the core markets into the versioned index."""
    feed = _create_update_feed(spark, data_dir)
    checkpoint = _create_checkpoint(spark)
    selection = NestedSelection(VISIBLE_STATES, CORE_MARKETS)
    index = copy_resume_index(spark, data_dir, bucketed=True)
    failures = KeyedTable(spark, scratch_path(spark, "failures"), ["sequence"])
    replay(
        [feed],
        lambda: start_versioned_indexing(
            feed.stream(), selection, index, checkpoint, failures=failures
        ),
    )
    return versioned_overview(
        index.read(), written_by(index), "state", "country", "summary"
    )


def stream_reindex_with_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed visible resumes from the update stream and write them to an initially empty index."""
    feed = _create_update_feed(spark, data_dir)
    checkpoint = _create_checkpoint(spark)
    index = create_empty_index(spark, bucketed=True)
    selection = NestedSelection(VISIBLE_STATES)
    embedder = Embedder(DigestModel)
    replay(
        [feed],
        lambda: start_versioned_indexing(
            feed.stream(), selection, index, checkpoint, embedder
        ),
    )
    return versioned_overview(index.read(), "summary", "vector")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream full and partial updates into the upsert index."""
    feed = _create_update_feed(spark, data_dir)
    checkpoint = _create_checkpoint(spark)
    selection = TopLevelSelection(VISIBLE_STATES)
    index = copy_upsert_index(spark, data_dir, bucketed=True)
    replay([feed], lambda: start_upserting(feed.stream(), selection, index, checkpoint))
    return upsert_overview(
        index.read(),
        "state",
        "summary",
        "additional_info",
        "n_companies",
        "n_skills",
        "has_vector",
    )


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files as they arrive and summarize the loaded and quarantined lines."""
    schema = load_stored_schema(spark, data_dir)
    checkpoint = _create_checkpoint(spark)
    input_path = scratch_path(spark, "inbox")
    output_path = scratch_path(spark, "parsed-export")
    feed = ReplayFeed(
        table(spark, data_dir, "account_dump"), "line_id", input_path, line="raw_line"
    )
    replay(
        [feed],
        lambda: start_export_ingest(spark, input_path, schema, output_path, checkpoint),
    )
    document = f"record.{DOCUMENT}"
    group_cols = (
        "verdict",
        body_detail(document, "state"),
        body_detail(document, "country"),
    )
    lines = ParsedExport.open(spark, output_path, schema).lines
    return lines.groupBy(*group_cols).agg(
        F.count("*").alias("n_lines"),
        F.max(f"{document}.lastModified").alias("newest_modified"),
    )


def stream_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's current version and its indexed, conflicting and failed updates."""
    feed = _create_update_feed(spark, data_dir, _MONITORING_SCHEMA)
    checkpoint = _create_checkpoint(spark)
    stored = table(spark, data_dir, "resume_index")
    counters = create_counter_table(stored, scratch_path(spark, "counters"))
    replay([feed], lambda: start_conflict_tracking(feed.stream(), counters, checkpoint))
    updated = counters.read().filter(F.greatest(*COUNTERS.values()) > 0)
    return updated.withColumnsRenamed(
        {"_id": "account_id", "version": "current_version"}
    )


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the attempts, conflicts and errors of each run in ten-minute windows."""
    feed = _create_result_feed(spark, data_dir)
    checkpoint = _create_checkpoint(spark)
    metrics = KeyedTable(spark, scratch_path(spark, "metrics"), METRIC_KEYS)
    replay([feed], lambda: start_progress_metrics(feed.stream(), metrics, checkpoint))
    return metrics.read()


def stream_indexing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join visible updates with write results to measure the indexing latency of each update."""
    update_feed = _create_update_feed(spark, data_dir, _MONITORING_SCHEMA)
    result_feed = _create_result_feed(spark, data_dir)
    selection = NestedSelection(VISIBLE_STATES)
    checkpoint = _create_checkpoint(spark)
    delays = KeyedTable(spark, scratch_path(spark, "delays"), ["update_id"])
    replay(
        [update_feed, result_feed],
        lambda: start_delay_tracking(
            selection.apply(update_feed.stream()),
            result_feed.stream(),
            delays,
            checkpoint,
        ),
    )
    return delays.read()


def _create_update_feed(
    spark: SparkSession, data_dir: str, ddl: str | None = None
) -> ReplayFeed:
    updates = table(spark, data_dir, "account_updates", ddl and StructType.fromDDL(ddl))
    return ReplayFeed(updates, "update_id", scratch_path(spark, "inbox"))


def _create_result_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(
        table(spark, data_dir, "write_results"),
        "result_id",
        scratch_path(spark, "inbox"),
    )


def _create_checkpoint(spark: SparkSession) -> Checkpoint:
    return Checkpoint(scratch_path(spark, "checkpoint"))
