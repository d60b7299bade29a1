"""Tests for streaming delivery and failure scenarios not covered by an in-order replay."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from docferry.clients.offline import DigestModel
from docferry.operators.embedding import Embedder
from docferry.operators.selection import NestedSelection, TopLevelSelection
from docferry.queries.catalog import expected_sql
from docferry.queries.common import table
from docferry.queries.streams import replays
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.table_indexes import UpsertIndex, VersionedIndex
from docferry.streaming import progress
from docferry.streaming.checkpoints import Checkpoint
from docferry.streaming.delay import start_delay_tracking
from docferry.streaming.event_log import LoggedBatch
from docferry.streaming.indexing import start_upserting, start_versioned_indexing
from docferry.streaming.replay import ReplayFeed, replay
from tests.helpers import assert_same_rows, collect_by_key, run_sql
from tests.records import make_df, record, records

PUBLIC = NestedSelection(("PUBLIC",))
REPLAY_QUERIES = [
    replays.stream_reindex_versioned,
    replays.stream_upsert,
    replays.stream_version_conflicts,
    replays.stream_progress_metrics,
    replays.stream_indexing_delay,
]


@pytest.fixture
def checkpoint(tmp_path):
    return Checkpoint(str(tmp_path / "checkpoint"))


@pytest.fixture
def feed(spark, tmp_path):
    return ReplayFeed(updates(spark), "update_id", str(tmp_path / "inbox"))


def updates(spark, *rows):
    return records(spark, *rows).withColumnRenamed("record_id", "update_id")


def deliver(feed, df):
    feed.deliver(*replace(feed, rows=df).waves(1))


def test_model_error_does_not_advance_stream(spark, tmp_path, feed, checkpoint):
    index = VersionedIndex(spark, str(tmp_path / "index"))

    def run_indexing(model):
        query = start_versioned_indexing(
            feed.stream(), PUBLIC, index, checkpoint, Embedder(model)
        )
        query.awaitTermination()

    deliver(feed, updates(spark, record(1, 7)))
    with pytest.raises(StreamingQueryException, match=r"accounts \[7\]"):
        run_indexing(lambda: lambda payloads: [])
    assert not index.table.exists()
    run_indexing(DigestModel)
    assert len(collect_by_key(index.read(), "_id")[7]["_source"]["resumeVector"]) == 16


def test_running_query_records_each_failed_update_once(spark, tmp_path, feed):
    index = VersionedIndex(spark, str(tmp_path / "index"))
    failures = KeyedTable(spark, str(tmp_path / "failures"), ["sequence"])
    checkpoint = Checkpoint(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    deliver(feed, updates(spark, record(1, None), record(2, 7)))
    query = start_versioned_indexing(
        feed.stream(), PUBLIC, index, checkpoint, failures=failures
    )
    try:
        query.processAllAvailable()
        assert list(collect_by_key(index.read(), "_id")) == [7]
        deliver(feed, updates(spark, record(1, None), record(3, 7, -1)))
        query.processAllAvailable()
    finally:
        query.stop()
    failed_rows = collect_by_key(failures.read(), "sequence")
    error_types = {key: row["error"].split(":")[0] for key, row in failed_rows.items()}
    assert error_types == {1: "no_key", 3: "bad_version"}


def test_late_upsert_fills_nulls_and_preserves_newer_values(
    spark, tmp_path, feed, checkpoint
):
    index = UpsertIndex(spark, str(tmp_path / "index"))
    selection = TopLevelSelection(("PUBLIC",))
    late_update = record(1, 7, 1, summary="old", additionalInfo="x")
    for update in record(2, 7, 2, summary="new"), late_update:
        deliver(feed, updates(spark, update))
        start_upserting(feed.stream(), selection, index, checkpoint).awaitTermination()
    assert index.read().select(
        "version", "doc.summary", "doc.additionalInfo"
    ).collect() == [(2, "new", "x")]


@pytest.mark.parametrize("arrival", ["results first", "updates first", "shuffled"])
def test_delays_are_independent_of_arrival_order(
    spark, datasets, tmp_path, checkpoint, arrival
):
    data = datasets["awkward"]
    update_feed = ReplayFeed(
        table(spark, data, "account_updates"), "update_id", str(tmp_path / "updates")
    )
    result_feed = ReplayFeed(
        table(spark, data, "write_results"), "result_id", str(tmp_path / "results")
    )
    delays = KeyedTable(spark, str(tmp_path / "delays"), ["update_id"])
    selection = NestedSelection(("PUBLIC", "LIMITED"))

    def assign_batch_by_day(column):
        return F.when(F.day(column) < 3, 2).when(F.day(column) < 6, 1).otherwise(3)

    batch_exprs = {
        "results first": (assign_batch_by_day("received_at"), F.lit(0)),
        "updates first": (F.lit(0), assign_batch_by_day("logged_at")),
        "shuffled": (F.pmod(F.hash("update_id"), 4), F.pmod(F.hash("result_id"), 4)),
    }[arrival]
    for batch_id in range(4):
        for source, batch_expr in zip((update_feed, result_feed), batch_exprs):
            deliver(source, source.rows.filter(batch_expr == batch_id))
        streams = selection.apply(update_feed.stream()), result_feed.stream()
        start_delay_tracking(*streams, delays, checkpoint).awaitTermination()
    assert_same_rows(
        delays.read(), run_sql(expected_sql(replays.stream_indexing_delay), data)
    )


def test_late_and_duplicate_attempts_are_counted_once(spark, tmp_path, checkpoint):
    def make_result(result_id, day):
        schema = "result_id bigint, run_id bigint, attempt int, status int, logged_at timestamp_ntz"
        row = {
            "result_id": result_id,
            "run_id": 1,
            "logged_at": f"2025-01-0{day}T00:09:59",
        }
        return make_df(spark, schema, [row])

    source = ReplayFeed(make_result(0, 1), "result_id", str(tmp_path / "inbox"))
    metrics = KeyedTable(spark, str(tmp_path / "metrics"), progress.METRIC_KEYS)
    for batch_df in (
        make_result(1, 1),
        make_result(2, 9),
        make_result(1, 1).union(make_result(3, 1)),
    ):
        deliver(source, batch_df)
        progress.start_progress_metrics(
            source.stream(), metrics, checkpoint
        ).awaitTermination()
    attempts_by_window = {
        str(row.window_start): row.n_tries for row in metrics.read().collect()
    }
    assert attempts_by_window == {"2025-01-01 00:00:00": 2, "2025-01-09 00:00:00": 1}


def test_event_log_reads_only_affected_keys_and_periods(spark, tmp_path):
    def append(*events):
        df = make_df(
            spark, "key int, period int", [{"key": k, "period": p} for k, p in events]
        )
        return LoggedBatch(spark, df, str(tmp_path / "log"), ["key"])

    append((7, 1), (7, 2), (7, 5), (7, 9), (8, 1))
    related_df = append((7, 1), (7, 8)).related(0, 1)
    assert sorted(related_df.collect()) == [(7, 1), (7, 2), (7, 8), (7, 9)]


@pytest.mark.parametrize("count", [0, 1, 2, 100])
def test_replay_batches_contain_each_row_once_in_order(spark, tmp_path, count):
    batches = ReplayFeed(
        spark.range(count), "id", str(tmp_path / "inbox"), rows_per_file=20
    ).waves(3)
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist() for batch in batches for path in batch
    ]
    assert sum(map(sorted, ids_per_file), []) == list(range(count))
    assert len(batches) == min(max(count, 1), 3)
