import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from docferry.clients.offline import DigestModel
from docferry.operators import versioning
from docferry.operators.documents import build_upsert_envelopes, build_versioned_actions
from docferry.operators.selection import NestedSelection, TopLevelSelection
from docferry.plans.arguments import InvalidArguments, JobArguments
from docferry.plans.reindex import reindex, reindex_by_upsert
from docferry.sinks.keyed_table import TableNotFoundError
from docferry.sinks.table_indexes import UpsertIndex, VersionedIndex
from docferry.sinks.target import RunReport, StrictWriteAborted, UnsupportedWrite
from docferry.workspace import scratch_path
from tests.helpers import collect_by_key
from tests.records import make_df, record, records, make_index_df

TOLERANT_ARGS = JobArguments(NestedSelection(("PUBLIC",)))
STRICT_ARGS = JobArguments(TOLERANT_ARGS.selection, mode="fragile")
EMBEDDING_ARGS = JobArguments(TOLERANT_ARGS.selection, with_embedding=True)
UPSERT_ARGS = JobArguments(TopLevelSelection(("PUBLIC",)))

few_examples = hypothesis_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def index(spark, tmp_path):
    return VersionedIndex(
        spark, str(tmp_path / "index"), make_index_df(spark, {1: 5, 9: 1})
    )


@pytest.fixture
def mixed_load(spark):
    writes = [
        (1, 4),
        (1, 5),
        (1, 7),
        (1, 6),
        (2, 0),
        (2, 0),
        (3, None),
        (None, 1),
        (4, -1),
    ]
    return records(
        spark, *[record(n, *pair, summary=str(n)) for n, pair in enumerate(writes, 1)]
    )


def get_index_state(index):
    documents = collect_by_key(index.read(), "_id")
    return {
        key: (row["version"], row["_source"]["summary"])
        for key, row in documents.items()
    }


def test_tolerant_run_reports_all_conflicts_and_failures(index, mixed_load):
    report = reindex(mixed_load, TOLERANT_ARGS, index)

    assert report == RunReport(
        "done", 9, docs_indexed=2, version_conflicts=4, docs_failed=3
    )
    assert get_index_state(index) == {1: (7, "3"), 2: (0, "5"), 9: (1, "stored")}
    rejected = report.rejected.collect()
    reasons = {
        row.sequence: (row.error or row.outcome).split(":")[0] for row in rejected
    }
    failures = {7: "bad_version", 8: "no_key", 9: "bad_version"}
    assert reasons == dict.fromkeys([1, 2, 4, 6], "conflict") | failures


def test_reindex_is_idempotent(index, mixed_load):
    reindex(mixed_load, TOLERANT_ARGS, index)
    before = collect_by_key(index.read(), "_id")
    assert reindex(mixed_load, TOLERANT_ARGS, index) == RunReport("done", 9, 0, 6, 3)
    assert collect_by_key(index.read(), "_id") == before


def test_duplicate_writes_conflict_and_null_sequence_sorts_last(spark, index):
    df = records(
        spark, record(None, 2, summary="unnumbered"), *[record(8, 2, summary="8")] * 3
    )
    assert reindex(df, TOLERANT_ARGS, index) == RunReport("done", 4, 1, 3, 0)
    assert get_index_state(index)[2] == (1, "8")


def test_dry_run_skips_writes_and_does_not_require_model(tmp_path, index, mixed_load):
    dry_run_args = JobArguments(
        TOLERANT_ARGS.selection, mode="dry", with_embedding=True
    )
    assert reindex(mixed_load, dry_run_args, index) == RunReport("dry", 9)
    assert list(tmp_path.iterdir()) == []


def test_aborted_strict_run_leaves_index_unchanged(spark, index, mixed_load):
    reindex(records(spark, record(1, 5, summary="first")), STRICT_ARGS, index)
    before = get_index_state(index)
    with pytest.raises(StrictWriteAborted) as exc:
        reindex(mixed_load, STRICT_ARGS, index)

    assert exc.value.report == RunReport("aborted", 9, 0, 4, 3)
    assert sorted(collect_by_key(exc.value.report.rejected, "sequence")) == [
        1,
        2,
        4,
        6,
        7,
        8,
        9,
    ]
    assert get_index_state(index) == before


def test_strict_run_writes_full_documents_keyed_by_nested_id(spark, index):
    df = records(spark, record(1, None, 6, accountId=1, allJobDescs=["d"]))
    assert reindex(df, STRICT_ARGS, index) == RunReport("done", 1, docs_indexed=1)
    body = collect_by_key(index.read(), "_id")[1]["_source"]
    assert (body["allJobDescs"], body["resumeVector"], "version" in body) == (
        ["d"],
        None,
        False,
    )


def test_strict_run_requires_existing_index(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        reindex(
            records(spark, record(1, 1)),
            STRICT_ARGS,
            VersionedIndex(spark, str(tmp_path / "new")),
        )


def test_embedding_run_reports_unpaired_job_lists(spark, index):
    df = records(spark, record(1, 2, allJobDescs=["d"]), record(2, 3))
    report = reindex(df, EMBEDDING_ARGS, index, DigestModel)
    assert list(collect_by_key(report.unpaired, "account_id")) == [2]


def test_embedding_run_does_not_commit_when_model_is_missing_or_fails(
    index, mixed_load
):
    with pytest.raises(InvalidArguments):
        reindex(mixed_load, EMBEDDING_ARGS, index)
    with pytest.raises(PythonException):
        reindex(mixed_load, EMBEDDING_ARGS, index, lambda: lambda payloads: [])
    assert get_index_state(index) == {1: (5, "stored"), 9: (1, "stored")}


def test_indexed_document_bodies_are_complete(spark, datasets, tmp_path):
    source_df, index_df = (
        spark.read.parquet(f"{datasets['sf0.01']}/{name}.parquet")
        for name in ("accounts", "resume_index")
    )
    reindex(
        source_df,
        TOLERANT_ARGS,
        VersionedIndex(spark, str(tmp_path / "index"), index_df),
    )

    source_rows = collect_by_key(source_df, "record_id")
    before = collect_by_key(index_df, "_id")
    after = collect_by_key(VersionedIndex(spark, str(tmp_path / "index")).read(), "_id")
    assert before.keys() < after.keys()
    for key, row in after.items():
        if row["written_by"] is None:
            assert row["_source"] == before[key]["_source"]
        else:
            document = source_rows[row["sequence"]]["esDocument"]
            del document["allJobDescs"], document["allNormalizedJobTitles"]
            assert row["_source"] == document | {"resumeVector": None}


def test_upsert_run_merges_fields_and_reports_null_keys(spark, tmp_path):
    index = UpsertIndex(spark, str(tmp_path / "index"))
    first = record(9, 1, 5, summary="old", additionalInfo="keep", anycompany=["a", "b"])
    reindex_by_upsert(records(spark, first), UPSERT_ARGS, index)
    second = record(1, 1, 3, summary="", anycompany=["c"], allJobDescs=["d"])
    report = reindex_by_upsert(
        records(spark, second, record(2, None)), UPSERT_ARGS, index
    )

    assert report == RunReport("done", 2, docs_indexed=1, docs_failed=1)
    assert list(collect_by_key(report.rejected, "sequence")) == [2]
    [(version, doc)] = index.read().select("version", "doc").collect()
    assert (version, doc.summary, doc.additionalInfo, doc.anycompany) == (
        3,
        "",
        "keep",
        ["c"],
    )
    assert "allJobDescs" not in doc


@pytest.mark.parametrize("track_order", [False, True])
def test_upserts_support_schema_evolution_in_array_elements(
    spark, tmp_path, track_order
):
    index = UpsertIndex(spark, str(tmp_path / "index"))
    schema_cases = [
        ("b: int, a: int", {"a": 1, "b": 2}),
        ("a: int, c: int", {"a": 3, "c": 4}),
    ]
    for batch_id, (fields, element) in enumerate(schema_cases):
        doc_ddl = f"esDocument struct<items: array<struct<{fields}>>>"
        rows = [
            {
                "record_id": batch_id,
                "accountId": key,
                "esDocument": {"items": [element]},
            }
            for key in (batch_id, 9)
        ]
        df = make_df(
            spark,
            f"record_id bigint, accountId bigint, version bigint, {doc_ddl}",
            rows,
        )
        index.merge(build_upsert_envelopes(df, "record_id"), track_order)

    actual = {
        key: row["doc"]["items"]
        for key, row in collect_by_key(index.read(), "accountId").items()
    }
    older = [{"a": 1, "b": 2, "c": None}]
    newer = [{"a": 3, "b": None, "c": 4}]
    assert actual == {0: older, 1: newer, 9: newer}


keys = st.sampled_from([None, 1, 1, 1, 2, 3])
versions = st.sampled_from([None, -1, 0, 1, 2, 3, 4])


@few_examples
@given(st.lists(st.tuples(keys, versions), min_size=8, max_size=40), st.integers(0, 20))
def test_batched_versioned_writes_match_sequential_writes(
    spark, as_on_a_cluster, writes, split
):
    state, statuses = {1: (2, "stored")}, {}
    for n, (key, version) in enumerate(writes):
        if key is None or version is None or version < 0:
            statuses[n] = 400
        elif key in state and version <= state[key][0]:
            statuses[n] = 409
        else:
            statuses[n], state[key] = 200 if key in state else 201, (version, str(n))

    rows = [record(n, *pair, summary=str(n)) for n, pair in enumerate(writes)]
    index_df = make_index_df(spark, {1: 2})
    headers_df = versioning.headers(
        build_versioned_actions(records(spark, *rows), "record_id")
    )
    outcomes_df = versioning.simulate_write_outcomes(headers_df, index_df)
    assert dict(outcomes_df.select("sequence", "status").collect()) == statuses

    index = VersionedIndex(spark, scratch_path(spark, "index"), index_df)
    for batch in (rows[:split], rows[split:]):
        index.merge(
            build_versioned_actions(records(spark, *reversed(batch)), "record_id")
        )
    assert get_index_state(index) == state


def coalesce_update(old, new):
    if isinstance(new, dict):
        merged = (old or {}) | {
            name: coalesce_update((old or {}).get(name), new[name]) for name in new
        }
        return {name: value for name, value in merged.items() if value is not None}
    return old if new is None else new


labels = st.sampled_from([None, [], [{"label": "a"}], [None, {"label": "b"}]])
attributes = st.fixed_dictionaries(
    {"occupations": labels, "skills": st.sampled_from([None, []])}
)
es_documents = st.fixed_dictionaries(
    {
        "summary": st.sampled_from([None, "", "a", "b"]),
        "allAttrs": st.none() | attributes,
    }
)
upserts = st.fixed_dictionaries(
    {
        "accountId": st.integers(1, 3),
        "version": versions,
        "esDocument": st.none() | es_documents,
    }
)


@few_examples
@given(st.lists(upserts, min_size=6, max_size=20), st.randoms())
def test_tracked_upserts_handle_out_of_order_and_duplicate_delivery(spark, writes, rng):
    expected = {}
    for upsert in writes:
        change = {"version": upsert["version"], "doc": upsert["esDocument"]}
        expected = coalesce_update(expected, {upsert["accountId"]: change})

    rows = [upsert | {"record_id": n} for n, upsert in enumerate(writes)]
    deliveries = rng.sample(rows, len(rows)) + rows[:3]
    index = UpsertIndex(spark, scratch_path(spark, "index"))
    for batch in (deliveries[0::3], deliveries[1::3], deliveries[2::3]):
        index.merge(
            build_upsert_envelopes(records(spark, *batch), "record_id"),
            track_order=True,
        )
    stored = collect_by_key(index.read(), "accountId")
    actual = {
        key: {"version": row["version"], "doc": row["doc"]}
        for key, row in stored.items()
    }
    assert coalesce_update({}, actual) == expected


@pytest.mark.parametrize("dtype", ["string", "double"])
def test_string_and_double_versions_compare_as_integers(spark, index, dtype):
    version_col = F.lit(["9", "10", "10.5"])[F.col("record_id")].cast(dtype)
    df = records(spark, *[record(n, 1) for n in range(3)]).withColumn(
        "version", version_col
    )
    assert reindex(df, TOLERANT_ARGS, index) == RunReport("done", 3, 1, 1, 1)
    assert collect_by_key(index.read(), "_id")[1]["version"] == 10


def test_rejects_mismatched_key_type(spark, index):
    df = records(spark, record(1, 1, 9)).withColumn("accountId", F.lit("01"))
    with pytest.raises(UnsupportedWrite, match="bigint keys"):
        reindex(df, TOLERANT_ARGS, index)
    assert not index.table.has_commits()


def test_upsert_run_reports_model_failures(spark, tmp_path):
    index = UpsertIndex(spark, str(tmp_path / "index"))
    df = records(spark, record(1, 1), record(2, 2), record(3, None))
    arguments = JobArguments(UPSERT_ARGS.selection, with_embedding=True)
    report = reindex_by_upsert(df, arguments, index, lambda: lambda payloads: [])
    assert report == RunReport(
        "done", 3, docs_indexed=2, docs_failed=1, model_failures=2
    )
    assert sorted(collect_by_key(report.unembedded, "accountId")) == [1, 2]
