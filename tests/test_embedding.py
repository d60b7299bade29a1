import json
import threading
import time
from functools import partial

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from docferry.clients.offline import DigestModel, compute_hash_embeddings
from docferry.clients.protocols import ModelRejectedError, RetryPolicy
from docferry.operators.batching import BatchLimits
from docferry.operators.documents import build_versioned_actions
from docferry.operators.embedding import Embedder, embed_documents
from docferry.plans import vector_upkeep
from docferry.sinks.table_indexes import VersionedIndex
from tests.helpers import collect_by_key, collect_rows
from tests.records import make_df, make_numbered_records, record, records, make_index_df
from tests.services import make_call_recorder, make_stub_model_factory


def make_failing_model_factory(failing_ids, error, on_success=lambda account_ids: None):
    def on_call(account_ids):
        if set(account_ids) & set(failing_ids):
            raise error
        on_success(account_ids)

    return make_stub_model_factory(on_call)


def collect_vectors(df):
    return {key: row["vector"] for key, row in collect_by_key(df, "record_id").items()}


def test_hash_embedding_matches_known_value():
    jobs = [{"jobTitle": "b"}, {"jobTitle": None}, {"title": "c"}]
    resume = {"summary": "a", "experiences": jobs}
    assert compute_hash_embeddings([resume])[0, 0] == 0.619476318359375


def test_batches_are_full_and_downstream_filter_does_not_repeat_calls(spark, tmp_path):
    record_call, get_calls = make_call_recorder(tmp_path)
    embedded_df = embed_documents(
        make_numbered_records(spark, 250),
        Embedder(make_stub_model_factory(record_call)),
    )
    assert len(embedded_df.filter(F.col("vector").isNotNull()).collect()) == 250
    assert sorted(map(len, get_calls())) == [50, 100, 100]


def test_batches_can_be_limited_by_bytes(spark, tmp_path):
    record_call, get_calls = make_call_recorder(tmp_path)
    sizes = [1, 1, 900, 1]
    df = records(
        spark, *[record(n, n, summary="é" * size) for n, size in enumerate(sizes)]
    )
    embed_documents(
        df,
        Embedder(make_stub_model_factory(record_call), limits=BatchLimits(100, 1500)),
    ).collect()
    assert sorted(get_calls()) == [[0, 1], [2], [3]]


def test_four_calls_run_concurrently_and_vectors_match_rows(spark, tmp_path):
    record_call, get_in_flight_counts = make_call_recorder(tmp_path)

    def make_model():
        in_flight = []
        barrier = threading.Barrier(4, timeout=30)

        def model(payloads):
            [account_id] = [json.loads(payload)["accountId"] for payload in payloads]
            in_flight.append(account_id)
            barrier.wait()
            record_call(len(in_flight))
            time.sleep(0.02 * (4 - account_id % 4))
            in_flight.remove(account_id)
            return [[account_id]]

        return model

    embedded_df = embed_documents(
        make_numbered_records(spark, 12), Embedder(make_model, limits=BatchLimits(1))
    )
    assert collect_vectors(embedded_df) == {n: [n] for n in range(12)}
    assert max(get_in_flight_counts()) == 4


@pytest.mark.parametrize(("batch_size", "concurrency"), [(1, 1), (7, 3), (100, 4)])
def test_result_does_not_depend_on_batching(
    spark, as_on_a_cluster, batch_size, concurrency
):
    input_records = [record(n, n) if n % 5 else {"record_id": n} for n in range(120)]
    embedder = Embedder(
        make_stub_model_factory(len),
        limits=BatchLimits(batch_size),
        concurrency=concurrency,
    )
    embedded_df = embed_documents(
        records(spark, *input_records).repartition(2), embedder
    )
    assert collect_vectors(embedded_df) == {
        n: [n] if n % 5 else None for n in range(120)
    }


def test_model_is_not_initialized_without_payloads(spark):
    embedded_df = embed_documents(
        records(spark, {"record_id": 1}).repartition(4), Embedder(lambda: 1 / 0)
    )
    assert collect_vectors(embedded_df) == {1: None}


def test_model_error_fails_job_and_reports_account_ids(spark):
    embedder = Embedder(
        make_failing_model_factory([4], OSError("down")), limits=BatchLimits(3)
    )
    with pytest.raises(PythonException, match=r"accounts \[3, 4, 5\].*down"):
        embed_documents(make_numbered_records(spark, 9), embedder).collect()


@pytest.mark.parametrize("answer", [[[1.0]], [[1.0]] * 3, [["x"], ["y"]], None])
def test_malformed_response_raises_model_error(spark, answer):
    with pytest.raises(PythonException, match=r"accounts \[0, 1\]"):
        embed_documents(
            make_numbered_records(spark, 2), Embedder(lambda: lambda payloads: answer)
        ).collect()


def test_on_error_null_returns_null_vectors_for_failed_batch(spark):
    embedder = Embedder(
        make_failing_model_factory([4], OSError("down")),
        limits=BatchLimits(3),
        on_error="null",
    )
    rows = collect_rows(embed_documents(make_numbered_records(spark, 8), embedder))
    assert [row["record_id"] for row in rows if row["vector"] is None] == [3, 4, 5]
    assert [
        row["record_id"] for row in rows if "down" in (row["model_error"] or "")
    ] == [3, 4, 5]
    assert len(rows) == 8 and len({row["call_id"] for row in rows}) == 3


def test_rejected_documents_are_isolated_and_dead_lettered(spark, tmp_path):
    record_call, get_successful_calls = make_call_recorder(tmp_path)
    failing_ids = [0, 41, 42, 149]
    path = str(tmp_path / "out")
    embedder = Embedder(
        make_failing_model_factory(failing_ids, ModelRejectedError("no"), record_call),
        on_error="isolate",
    )
    results_df = vector_upkeep.embed_with_dead_letters(
        make_numbered_records(spark, 150), "record_id", embedder, path
    )

    assert collect_vectors(results_df) == {
        n: None if n in failing_ids else [n] for n in range(150)
    }
    assert sorted(sum(get_successful_calls(), [])) == [
        n for n in range(150) if n not in failing_ids
    ]
    dead_letters = collect_by_key(
        spark.read.parquet(f"{path}/outcome=refused"), "record_id"
    )
    assert sorted(dead_letters) == failing_ids
    assert dead_letters[41]["refused_record"]["esDocument"]["summary"] == "text 41"


def test_timeouts_are_retried_up_to_retry_limit(spark, tmp_path):
    record_call, get_calls = make_call_recorder(tmp_path)

    def raise_timeout(account_ids):
        record_call(account_ids)
        raise TimeoutError

    embedder = Embedder(
        make_stub_model_factory(raise_timeout),
        on_error="isolate",
        retry=RetryPolicy(2, 0),
    )
    with pytest.raises(PythonException, match="TimeoutError"):
        embed_documents(make_numbered_records(spark, 2), embedder).collect()
    assert get_calls() == [[0, 1]] * 3


def test_retry_policy_uses_capped_exponential_backoff():
    assert list(RetryPolicy(5, 0.5, 3).waits()) == [0.5, 1, 2, 3, 3]


@pytest.mark.parametrize(
    "make",
    [
        partial(BatchLimits, 0),
        partial(BatchLimits, 1, 0),
        partial(RetryPolicy, -1),
        partial(Embedder, DigestModel, concurrency=0),
        partial(Embedder, DigestModel, on_error="ignore"),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()


def test_embed_backlog_embeds_only_latest_accepted_actions(spark, tmp_path, caplog):
    record_call, get_calls = make_call_recorder(tmp_path)
    backlog = [
        record(1, 1, 1),
        record(2, 1, 2),
        record(2, 1, 2),
        record(3, 2, 5),
        record(4, 3, -1),
    ]
    index = VersionedIndex(spark, str(tmp_path / "index"), make_index_df(spark, {2: 5}))
    actions_df = build_versioned_actions(records(spark, *backlog), "record_id", drop=())
    with caplog.at_level("INFO", "docferry"):
        [latest_action] = collect_rows(
            vector_upkeep.embed_backlog(
                actions_df, index, Embedder(make_stub_model_factory(record_call))
            )
        )

    assert (latest_action["sequence"], latest_action["n_skipped"], get_calls()) == (
        2,
        1,
        [[1]],
    )
    assert collect_by_key(index.read(), "_id")[1]["_source"]["resumeVector"] == [1]
    assert "sent 1 payloads to the model and saved 2" in caplog.text
    [counters_path] = tmp_path.rglob("counters-*.json")
    assert counters_path.read_text() == '{"sent": 1, "saved": 2}'


def test_fill_missing_vectors_embeds_only_documents_without_vector(spark, tmp_path):
    record_call, get_calls = make_call_recorder(tmp_path)
    stored_vectors = {1: [9.0], 2: None, 3: [], 4: None}
    index_df = make_df(
        spark,
        "_id bigint, version bigint, _source struct<summary: string, resumeVector: array<float>>",
        [
            {
                "_id": key,
                "version": 1,
                "_source": {"summary": "stored", "resumeVector": vector},
            }
            for key, vector in stored_vectors.items()
        ],
    )
    source_df = records(
        spark, record(1, 1), record(2, 2), record(3, 3), record(4, 4, version=2)
    )
    filled_df = vector_upkeep.fill_missing_vectors(
        index_df,
        source_df,
        Embedder(make_stub_model_factory(record_call)),
        1,
        str(tmp_path / "index"),
    )

    assert {
        key: row["_source"] for key, row in collect_by_key(filled_df, "_id").items()
    } == {
        key: {"summary": "stored", "resumeVector": vector}
        for key, vector in {1: [9], 2: [2], 3: [3], 4: None}.items()
    }
    assert sorted(sum(get_calls(), [])) == [2, 3]
