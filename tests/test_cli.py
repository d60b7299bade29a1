import json

import pytest
from pyspark.sql.types import StructType

from docferry.cli import main
from docferry.sinks.table_indexes import UpsertIndex, VersionedIndex
from tests.helpers import collect_by_key
from tests.records import RECORD_SCHEMA, record


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a runner that loads a small export into a table and returns (exit code, report)."""
    input_records = [
        record(1, 1, 2),
        record(2, 1, 1),
        record(3, None),
        record(4, 4, country="DE"),
    ]
    # The last line is deliberately truncated.
    lines = [*map(json.dumps, input_records), '{"record_id": 5, "acc']
    (tmp_path / "export.json").write_text("\n".join(lines))
    (tmp_path / "schema.json").write_text(StructType.fromDDL(RECORD_SCHEMA).json())

    def run_job(command, *options):
        source_args = [
            "--source",
            str(tmp_path / "export.json"),
            "--source-format",
            "json-lines",
        ]
        target_args = ["--table", str(tmp_path / "index")]
        exit_code = main(
            [command, *source_args, *target_args, "--states", "PUBLIC", *options]
        )
        return exit_code, json.loads(capsys.readouterr().out or "null")

    return run_job


@pytest.fixture
def declared(tmp_path):
    return ["--source-schema", str(tmp_path / "schema.json"), "--countries", "US"]


def test_reindex_export_with_embedding(spark, tmp_path, run, declared):
    model_args = ["--index-mode", "WITH_EMBEDDING"]
    model_args += ["--model-factory", "docferry.clients.offline:DigestModel"]
    counts = {
        "selected": 3,
        "docs_indexed": 1,
        "version_conflicts": 1,
        "docs_failed": 1,
    }
    expected_report = {"result": "done", **counts, "model_failures": 0}
    assert run("reindex", *declared, *model_args) == (0, expected_report)
    [counters_path] = tmp_path.glob("index-reports/*/counters-*.json")
    assert json.loads(counters_path.read_text()) == expected_report

    [document] = VersionedIndex(spark, str(tmp_path / "index")).read().collect()
    assert (document.version, len(document["_source"].resumeVector)) == (2, 16)
    assert list(tmp_path.glob("index-reports/*/export-*/verdict=quarantined"))


def test_upsert_with_inferred_schema(spark, tmp_path, run):
    exit_code, report = run("upsert")
    assert (exit_code, report["docs_indexed"], report["docs_failed"]) == (0, 3, 1)
    stored_rows = collect_by_key(
        UpsertIndex(spark, str(tmp_path / "index")).read(), "accountId"
    )
    assert {key: row["version"] for key, row in stored_rows.items()} == {1: 1, 4: 1}
    [counters_path] = tmp_path.glob("index-reports/export-*.json")
    assert json.loads(counters_path.read_text()) == {"lines_quarantined": 1}
    [quarantine_path] = tmp_path.glob("index-reports/export-*/verdict=quarantined")
    assert (
        spark.read.parquet(str(quarantine_path)).first().bad_line
        == '{"record_id": 5, "acc'
    )


@pytest.mark.parametrize("versions", [("10", "9"), ("9", "10")])
def test_string_versions_compare_numerically_with_inferred_schema(
    spark, tmp_path, run, versions
):
    for version in versions:
        input_records = [
            record(1, "7", version),
            record(2, 8, 1),
            record(3, 9, "soon"),
            record(4, 9, 1.5),
        ]
        (tmp_path / "export.json").write_text("\n".join(map(json.dumps, input_records)))
        exit_code, report = run("reindex", "--countries", "all")
        assert (exit_code, report["docs_failed"]) == (0, 2)
    index_df = VersionedIndex(spark, str(tmp_path / "index")).read()
    assert sorted(index_df.select("_id", "version").collect()) == [(7, 10), (8, 1)]


@pytest.mark.parametrize(
    "options",
    [
        ["reindex"],
        ["upsert", "--batch-size", "5"],
        ["upsert", "--index", "resumes"],
        ["upsert", "--connector-name", "colour=red"],
    ],
)
def test_rejects_unsupported_connector_options(spark, datasets, tmp_path, options):
    source_args = ["--source", f"{datasets['sf0.001']}/accounts.parquet"]
    target_args = ["--connector", "json", "--connector-option", f"path={tmp_path}/out"]
    job_args = [
        "--states",
        "PUBLIC",
        "--countries",
        "US",
        "--reports",
        f"{tmp_path}/reports",
    ]
    assert main([*options, *source_args, *target_args, *job_args]) == 2
    assert not list(tmp_path.iterdir())


def test_passes_batch_size_to_connector(spark, datasets, tmp_path):
    source_args = [
        "--source",
        f"{datasets['sf0.001']}/accounts.parquet",
        "--states",
        "PUBLIC",
    ]
    target_args = [
        "--connector",
        "json",
        "--index",
        f"{tmp_path}/out",
        "--reports",
        f"{tmp_path}/r",
    ]
    mapping_args = [
        "--connector-name",
        "target=path",
        "--connector-name",
        "max_entries=maxRecordsPerFile",
    ]
    assert (
        main(["upsert", *source_args, *target_args, *mapping_args, "--batch-size", "5"])
        == 0
    )
    assert (
        max(file.read_bytes().count(b"\n") for file in tmp_path.glob("out/part-*")) == 5
    )


def test_records_without_id_are_ordered_by_content(tmp_path, run, declared):
    schema_without_id = StructType.fromDDL(
        RECORD_SCHEMA.replace("record_id bigint,", "")
    )
    (tmp_path / "schema.json").write_text(schema_without_id.json())
    assert run("reindex", *declared)[1]["docs_indexed"] == 1


def test_dry_run_writes_no_output(tmp_path, run, declared):
    assert run("reindex", *declared, "--mode", "dry")[1]["selected"] == 3
    assert not list(tmp_path.glob("index*"))


def test_failures_exit_with_code_one(run, declared):
    assert run("reindex", *declared, "--mode", "fragile") == (1, None)
    run("reindex", *declared)
    exit_code, report = run("reindex", *declared, "--mode", "fragile")
    assert (exit_code, report["result"]) == (1, "aborted")


@pytest.mark.parametrize(
    "options", [["--mode", "DRY"], ["--index-mode", "WITH_EMBEDDING"]]
)
def test_invalid_arguments_exit_with_code_two(tmp_path, run, declared, options):
    assert run("reindex", *declared, *options) == (2, None)
    assert not list(tmp_path.glob("index*"))


def test_queries_can_be_listed_and_run(spark, datasets, tmp_path, capsys):
    assert main(["queries"]) == 0 and "run_counters" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "run_counters",
                "--data",
                datasets["sf0.001"],
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0
    assert main(["query", "unheard_of", "--data", output_path]) == 2
