from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docferry.functions.times import epoch_millis
from docferry.operators.documents import build_versioned_actions
from docferry.operators.embedding import Embedder
from docferry.operators.selection import NestedSelection
from docferry.plans import many_runs, rebuild, recovery, repairs
from docferry.plans.arguments import JobArguments, versioned_arguments
from docferry.plans.backfill_windows import plan_windows
from docferry.plans.reindex import reindex
from docferry.plans.resumable import ResumableRun
from docferry.queries.common import copy_resume_index, table
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.table_indexes import VersionedIndex
from docferry.sinks.target import StrictWriteAborted
from tests.helpers import collect_by_key
from tests.records import make_df, make_numbered_records, record, records, make_index_df
from tests.services import make_call_recorder, make_stub_model_factory

VISIBLE = ("PUBLIC", "LIMITED")
NO_MODEL_FAILURES = {"model_failures": 0}


def collect_versions(index):
    return {
        key: row["version"] for key, row in collect_by_key(index.read(), "_id").items()
    }


def test_stopped_run_resumes_without_source_and_preserves_newer_versions(
    spark, tmp_path
):
    path = str(tmp_path / "index")
    actions_df = build_versioned_actions(make_numbered_records(spark, 30), "record_id")
    stopped_run = ResumableRun(
        VersionedIndex(spark, path, make_index_df(spark, {99: 1}), run="nightly")
    )
    assert not stopped_run.attempt(actions_df, should_stop=lambda: True)
    assert not stopped_run.is_complete()

    other_writer = VersionedIndex(spark, path)
    pending_ids = set(range(30)) - collect_versions(other_writer).keys()
    assert 0 < len(pending_ids) < 30
    other_writer.merge(
        build_versioned_actions(
            records(spark, record(0, min(pending_ids), 8)), "record_id"
        )
    )

    resumed_run = ResumableRun(
        VersionedIndex(spark, path, run="nightly"), installments=2
    )
    assert resumed_run.attempt(actions_df.limit(0)) and resumed_run.is_complete()
    assert collect_versions(other_writer) == dict.fromkeys([*range(30), 99], 1) | {
        min(pending_ids): 8
    }
    commits = sorted(Path(path).iterdir())
    assert resumed_run.attempt(actions_df) and sorted(Path(path).iterdir()) == commits


@pytest.mark.parametrize("fatal_note", ["part-0", "part-2", "complete"])
def test_run_interrupted_between_steps_can_be_restarted(spark, tmp_path, fatal_note):
    class InterruptedRun(ResumableRun):
        def _note(self, marker):
            if marker == fatal_note:
                raise KeyboardInterrupt
            super()._note(marker)

    index = VersionedIndex(spark, str(tmp_path / "index"), run="nightly")
    actions_df = build_versioned_actions(
        make_numbered_records(spark, 30), "record_id", drop=()
    )
    record_call, get_calls = make_call_recorder(tmp_path)
    embedder = Embedder(make_stub_model_factory(record_call))
    with pytest.raises(KeyboardInterrupt):
        InterruptedRun(index, embedder=embedder).attempt(actions_df)
    assert not ResumableRun(index).is_complete()
    assert ResumableRun(index, embedder=embedder).attempt(actions_df)
    assert collect_versions(index) == dict.fromkeys(range(30), 1)
    assert sorted(sum(get_calls(), [])) == list(range(30))


def test_backfill_matches_sequential_window_runs(spark, datasets):
    data_dir = datasets["awkward"]
    source_df = table(spark, data_dir, "accounts")
    bounds = [epoch_millis(2024, month) for month in (1, 4, 10, 12)]
    backfill_index = copy_resume_index(spark, data_dir)
    sequential_index = copy_resume_index(spark, data_dir)
    counters = many_runs.backfill_in_windows(
        source_df, NestedSelection(VISIBLE), bounds, backfill_index
    )
    counters = collect_by_key(counters, "window_no")

    for window_no, window in enumerate(pairwise(bounds), start=1):
        report = reindex(
            source_df,
            JobArguments(NestedSelection(VISIBLE, None, *window)),
            sequential_index,
        )
        window_stats = {
            "window_no": window_no,
            "index_size": sequential_index.read().count(),
        }
        assert (
            counters[window_no] | {"result": "done"} | NO_MODEL_FAILURES
            == report.summary() | window_stats
        )

    def collect_index_entries(index):
        return sorted(index.read().select("_id", "version", "sequence").collect())

    assert collect_index_entries(backfill_index) == collect_index_entries(
        sequential_index
    )


def test_forecast_matches_actual_runs(spark, datasets):
    data_dir = datasets["awkward"]
    run_configs = [
        {
            "run_id": 1,
            "states": "PUBLIC,LIMITED",
            "countries": "ROW",
            "mode": "default",
        },
        {"run_id": 2, "states": "PUBLIC", "countries": "all", "mode": "dry"},
        {"run_id": 3, "states": "PUBLIC", "countries": "US,CA", "mode": "fragile"},
        {"run_id": 4, "states": "unheard of", "countries": "all", "mode": "fragile"},
    ]
    runs_df = make_df(
        spark,
        "run_id bigint, states string, countries string, mode string",
        run_configs,
    )
    source_df = table(spark, data_dir, "accounts")
    forecast = many_runs.forecast_runs(
        runs_df, source_df, table(spark, data_dir, "resume_index")
    )
    forecast = collect_by_key(forecast, "run_id")

    for config in run_configs:
        try:
            report = reindex(
                source_df,
                versioned_arguments(config),
                copy_resume_index(spark, data_dir),
            )
        except StrictWriteAborted as exc:
            report = exc.report
        assert forecast[config["run_id"]] | NO_MODEL_FAILURES == report.summary() | {
            "run_id": config["run_id"]
        }


def test_rebuild_overwrites_previous_rebuild(spark, tmp_path):
    countries = {1: "US", 2: "us", 3: None, 4: "US"}
    snapshot_df = records(
        spark, *[record(n, n, country=country) for n, country in countries.items()]
    )
    changes_df = records(
        spark, record(1, 1, 2, country="DE"), record(2, 4, 2, state="DELETED")
    )
    updates_df = changes_df.withColumnRenamed("record_id", "update_id")

    def collect_targets():
        stored_df = KeyedTable(spark, str(tmp_path), ["_id"]).read()
        body_fields = stored_df.select("_source.*").columns
        assert "anycompany" in body_fields and "allJobDescs" not in body_fields
        return {
            key: row["target"] for key, row in collect_by_key(stored_df, "_id").items()
        }

    rebuild.rebuild_by_region(snapshot_df, updates_df.limit(0), str(tmp_path))
    assert collect_targets() == {
        1: "home",
        2: "rest_of_world",
        3: "unrouted",
        4: "home",
    }
    assert len(list(tmp_path.glob("*/target=*"))) == 3
    rebuild.rebuild_by_region(snapshot_df, updates_df, str(tmp_path))
    assert collect_targets() == {1: "rest_of_world", 2: "rest_of_world", 3: "unrouted"}


def test_dead_letter_queue_refresh_is_idempotent(spark, datasets, tmp_path):
    results_df = table(spark, datasets["awkward"], "write_results")
    initial_entries = collect_by_key(
        recovery.refresh_dead_letter_queue(results_df, str(tmp_path)), "action_id"
    )
    recovery.refresh_dead_letter_queue(results_df, str(tmp_path))
    assert (
        collect_by_key(
            KeyedTable(spark, str(tmp_path), ["action_id"]).read(), "action_id"
        )
        == initial_entries
    )
    assert any("\n" in (entry["error"] or "") for entry in initial_entries.values())


def test_redrive_changes_only_accounts_it_indexes(spark, datasets):
    data_dir = datasets["awkward"]
    index = copy_resume_index(spark, data_dir)
    initial_versions = collect_versions(index)
    results_df = table(spark, data_dir, "write_results")
    source_df = table(spark, data_dir, "accounts")
    indexed_df = recovery.redrive(results_df, source_df, index).filter(
        F.col("outcome") == "indexed"
    )
    indexed_versions = dict(indexed_df.select("_id", "version").collect())
    assert (
        indexed_versions
        and collect_versions(index) == initial_versions | indexed_versions
    )


def test_tombstone_has_no_body_and_rejects_only_stale_updates(spark, tmp_path):
    index = VersionedIndex(spark, str(tmp_path / "index"), run="first")
    job_args = JobArguments(NestedSelection(VISIBLE))
    reindex(make_numbered_records(spark, 3), job_args, index)
    private_update_df = records(spark, record(1, 1, 5, state="PRIVATE")).withColumn(
        "update_id", F.lit(1)
    )
    tombstoned_df = repairs.tombstone_stale_documents(
        records(spark, record(0, 0)), private_update_df, index
    )
    assert sorted(tombstoned_df.select("account_id", "reason").collect()) == [
        (1, "hidden"),
        (2, "gone"),
    ]
    assert collect_versions(index) == {0: 1}
    assert (
        spark.read.parquet(*index.table.folders_in_use())
        .dropna(subset="_source")
        .count()
        == 1
    )

    report = reindex(records(spark, record(1, 1, 5), record(2, 2, 2)), job_args, index)
    assert collect_by_key(report.rejected, "_id")[1]["outcome"] == "conflict"
    assert collect_versions(index) == {0: 1, 2: 2}


def test_repair_drift_reembeds_only_changed_payloads(spark, tmp_path):
    record_call, get_calls = make_call_recorder(tmp_path)
    index = VersionedIndex(spark, str(tmp_path / "index"))
    source_df = make_numbered_records(spark, 3)
    job_args = JobArguments(NestedSelection(VISIBLE), with_embedding=True)
    reindex(source_df, job_args, index, lambda: lambda payloads: [[-1]] * len(payloads))
    corrected_records = record(1, 1, summary="text 1", country=None), record(
        2, 2, allJobDescs=["d"]
    )
    corrections_df = records(spark, *corrected_records).withColumnRenamed(
        "record_id", "correction_id"
    )

    repaired_df = repairs.repair_drift(
        source_df, corrections_df, index, Embedder(make_stub_model_factory(record_call))
    )
    assert dict(repaired_df.select("_id", "fields").collect()) == {
        1: ["country"],
        2: ["summary"],
    }
    bodies = {
        key: row["_source"] for key, row in collect_by_key(index.read(), "_id").items()
    }
    assert {key: body["resumeVector"] for key, body in bodies.items()} == {
        0: [-1],
        1: [-1],
        2: [2],
    }
    assert (
        bodies[1]["country"] is None
        and "allJobDescs" not in bodies[2]
        and get_calls() == [[2]]
    )


def test_saved_backfill_plan_contains_valid_job_arguments(spark, datasets, tmp_path):
    accounts_df = table(spark, datasets["sf0.001"], "accounts")
    plan_windows(accounts_df, NestedSelection(VISIBLE), 3, str(tmp_path / "plan"))
    for window in spark.read.parquet(str(tmp_path / "plan")).collect():
        selection = versioned_arguments(window.arguments.asDict()).selection
        assert selection.apply(accounts_df).count() == window.n_selected > 0
