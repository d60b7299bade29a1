import contextvars
import random

import pytest
from pyspark.sql import functions as F

from docferry import files, workspace
from docferry.sinks.keyed_table import KeyedTable, TableNotFoundError
from tests.helpers import collect_by_key
from tests.records import make_df


def pairs(spark, values):
    return make_df(
        spark, "key int, x int", [{"key": key, "x": x} for key, x in values.items()]
    )


def collect_values(df):
    return {key: row["x"] for key, row in collect_by_key(df, "key").items()}


def test_merge_matches_dict_semantics_across_compactions(spark, tmp_path):
    expected = {key: 0 for key in range(10)}
    rng = random.Random(0)
    table = KeyedTable(
        spark, str(tmp_path), ["key"], pairs(spark, expected), max_layers=3
    )
    for step in range(1, 7):
        changes = dict.fromkeys(rng.sample(range(15), rng.randrange(6)), step)
        assert collect_values(table.merge(pairs(spark, changes))) == changes
        expected |= changes
        reopened_table = KeyedTable(spark, str(tmp_path), ["key"])
        assert collect_values(reopened_table.read()) == expected
        lookup_keys_df = pairs(spark, {1: 0, 2: 0, 99: 0})
        assert collect_values(reopened_table.lookup(lookup_keys_df)) == {
            1: expected[1],
            2: expected[2],
        }


def test_only_first_commit_writes_full_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], pairs(spark, {1: 1, 2: 2}))
    table.merge(pairs(spark, {3: 3}))
    table.merge(pairs(spark, {1: 4}))
    commits = [
        collect_values(spark.read.parquet(str(commit_dir)))
        for commit_dir in sorted(tmp_path.iterdir())
    ]
    assert commits == [{1: 1, 2: 2, 3: 3}, {1: 4}]


def test_small_merges_do_not_rewrite_large_layer(spark, tmp_path):
    large_df = spark.range(50_000).select(
        F.col("id").cast("int").alias("key"), F.lit(0).alias("x")
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], large_df, max_layers=2)
    for step in range(1, 6):
        table.merge(pairs(spark, {step: step}))
    assert table.folders_in_use() == [f"{tmp_path}/commit-000000000{n}" for n in (1, 5)]
    assert collect_values(table.read().filter("x > 0")) == {
        step: step for step in range(1, 6)
    }

    table.merge(large_df.filter("key > 3"))
    assert len(table.folders_in_use()) == 1
    assert collect_values(table.read().filter("x > 0")) == {1: 1, 2: 2, 3: 3}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(pairs(spark, {1: 1}), "first")
    with pytest.raises(Exception, match="broken"):
        table.merge(
            pairs(spark, {1: 2}).withColumn("x", F.raise_error("broken")), "second"
        )
    assert (collect_values(table.read()), table.last_label()) == ({1: 1}, "first")
    table.merge(pairs(spark, {2: 2}))
    assert collect_values(table.read()) == {1: 1, 2: 2}


def test_read_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(pairs(spark, {1: 1}))
    snapshot_df = table.read()
    table.replace(pairs(spark, {2: 2}))
    assert (collect_values(snapshot_df), collect_values(table.read())) == (
        {1: 1},
        {2: 2},
    )


def test_schema_evolution_adds_nested_fields(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(
        make_df(spark, "key int, x struct<a: int>", [{"key": 1, "x": {"a": 1}}])
    )
    table.merge(
        make_df(spark, "key int, x struct<b: int>", [{"key": 2, "x": {"b": 2}}])
    )
    assert collect_values(table.read()) == {
        1: {"a": 1, "b": None},
        2: {"a": None, "b": 2},
    }


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        KeyedTable(spark, str(tmp_path), ["key"]).read()


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert workspace.scratch_path(spark, "x").startswith(checkpoint_dir or "/")


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    [existing_file] = workspace.materialize(pairs(spark, {1: 1}), "before").inputFiles()
    with workspace.scratch_scope(spark):
        [scoped_file] = workspace.materialize(
            pairs(spark, {1: 1}), "inside"
        ).inputFiles()
    assert files.exists(spark, existing_file) and not files.exists(spark, scoped_file)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_own_folders", {})
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        contextvars.Context().run(workspace.scratch_path, spark, "x")
