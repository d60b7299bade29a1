import io
import json
import time
import urllib.error
import urllib.request
from functools import partial

import pytest
from pyspark.errors import PythonException

from docferry.clients.connectors import SETTING_NAMES, Connector, WriteSettings
from docferry.clients.offline import DigestModel
from docferry.clients.protocols import (
    BulkAction,
    BulkItemResponse,
    ModelRejectedError,
    RetryPolicy,
)
from docferry.clients.web import (
    Credentials,
    Endpoint,
    HostedModel,
    Response,
    SearchService,
    http_post,
)
from docferry.operators.batching import BatchLimits
from docferry.operators.bulk import BulkWriter
from docferry.operators.documents import build_versioned_actions
from docferry.operators.selection import NestedSelection, TopLevelSelection
from docferry.plans.arguments import JobArguments
from docferry.plans.reindex import reindex, reindex_by_upsert
from docferry.sinks.remote_indexes import ConnectorIndex, ServiceIndex
from docferry.sinks.target import RunReport, StrictWriteAborted
from tests.helpers import collect_by_key, collect_rows
from tests.records import make_numbered_records, record, records
from tests.services import bulk_transport, make_call_recorder, model_transport

NESTED = NestedSelection(("PUBLIC",))
TOP_LEVEL = TopLevelSelection(("PUBLIC",))


def make_scripted_service(directory, statuses_by_key=None, limits=BatchLimits(1000)):
    """Return a stub index and a function that lists its recorded calls.

    The stub responds to each key with its configured statuses in order, then with 201.
    """
    record_call, get_calls = make_call_recorder(directory)

    def create_client():
        record_call("connected")
        remaining = {
            key: iter(statuses) for key, statuses in (statuses_by_key or {}).items()
        }

        def client(actions):
            record_call([[action.key, action.request] for action in actions])
            status_iterators = [
                remaining.get(action.key, iter([])) for action in actions
            ]
            return [
                BulkItemResponse(next(statuses, 201)) for statuses in status_iterators
            ]

        return client

    writer = BulkWriter(create_client, limits, RetryPolicy(3, 0))
    return ServiceIndex("resumes", writer, str(directory / "reports")), get_calls


def get_sent_keys(get_calls):
    return [[key for key, _ in call] for call in get_calls()[1:]]


def parse_first_request(get_calls):
    return [json.loads(line) for line in get_calls()[1][0][1].splitlines()]


def test_only_throttled_actions_are_retried_and_reading_outcomes_does_not_resend(
    spark, tmp_path
):
    index, get_calls = make_scripted_service(
        tmp_path, {0: [409], 1: [429], 2: [429] * 9, 3: [503]}
    )
    outcomes_df = index.send(
        build_versioned_actions(make_numbered_records(spark, 5), "record_id")
    )
    assert outcomes_df.count() == 5
    actual = {
        key: (row["tries"], row["outcome"])
        for key, row in collect_by_key(outcomes_df, "_id").items()
    }

    assert actual == {
        0: (1, "conflict"),
        1: (2, "indexed"),
        2: (4, "failed"),
        3: (1, "failed"),
        4: (1, "indexed"),
    }
    assert get_sent_keys(get_calls) == [[0, 1, 2, 3, 4], [1, 2], [2], [2]]


def test_single_client_sends_batches_limited_by_count_and_bytes(spark, tmp_path):
    index, get_calls = make_scripted_service(tmp_path, limits=BatchLimits(1000, 2000))
    sizes = [1, 1, 1, 1, 5000, 1, 700, 700]
    df = records(
        spark, *[record(n, n, summary="x" * size) for n, size in enumerate(sizes)]
    )
    reindex(df, JobArguments(NESTED, batch_size=3), index)
    assert get_sent_keys(get_calls) == [[0, 1, 2], [3], [4], [5, 6], [7]]
    assert get_calls().count("connected") == 1


def test_tolerant_run_sends_complete_actions_and_counts_outcomes(spark, tmp_path):
    index, get_calls = make_scripted_service(tmp_path, {2: [409], 3: [413]})
    valid_rows = [record(n, n, 7, summary="a\nb", allJobDescs=["d"]) for n in (1, 2, 3)]
    df = records(spark, *valid_rows, record(4, None), record(5, 5, None))
    report = reindex(df, JobArguments(NESTED, with_embedding=True), index, DigestModel)

    assert report == RunReport(
        "done", 5, docs_indexed=1, version_conflicts=1, docs_failed=3
    )
    assert get_sent_keys(get_calls) == [[1, 2, 3]]
    header, body = parse_first_request(get_calls)
    metadata = {"_index": "resumes", "_id": 1, "version_type": "external", "version": 7}
    assert header == {"index": metadata}
    assert body["summary"] == "a\nb" and body["anycompany"] is None
    assert len(body["resumeVector"]) == 16 and "allJobDescs" not in body
    assert collect_by_key(report.rejected, "sequence")[4]["error"].startswith("no_key")


def test_strict_run_stops_at_first_rejection(spark, tmp_path):
    index, get_calls = make_scripted_service(tmp_path, {2: [409]}, BatchLimits(2))
    with pytest.raises(PythonException, match="document 2"):
        reindex(
            make_numbered_records(spark, 8), JobArguments(NESTED, mode="fragile"), index
        )
    assert get_sent_keys(get_calls) == [[0, 1], [2, 3]]


def test_upserts_for_same_key_merge_into_one_request_without_null_fields(
    spark, tmp_path
):
    index, get_calls = make_scripted_service(tmp_path)
    earlier_row = record(0, 1, None, summary="old", additionalInfo="x")
    df = records(spark, record(1, 1, None, summary=""), record(2, None), earlier_row)
    report = reindex_by_upsert(df, JobArguments(TOP_LEVEL), index)

    assert report == RunReport("done", 3, docs_indexed=2, docs_failed=1)
    assert get_sent_keys(get_calls) == [[1]]
    body = earlier_row["esDocument"] | {"summary": ""}
    assert parse_first_request(get_calls) == [
        {"update": {"_index": "resumes", "_id": 1}},
        {"doc": {"accountId": 1, "doc": body}, "doc_as_upsert": True},
    ]


def test_connector_receives_flat_rows_or_envelopes(spark, tmp_path):
    df = records(spark, record(1, 1, 3, accountId=9, allJobDescs=["d"]))

    def run_and_read_output(job, arguments, name):
        path = str(tmp_path / name)
        index = ConnectorIndex(
            Connector.data_source("json"), {"path": path}, f"{path}-reports"
        )
        assert job(df, arguments, index) == RunReport("done", 1, docs_indexed=1)
        return collect_rows(spark.read.json(path))

    body = {"accountId": 9, "state": "PUBLIC", "country": "US"}
    flat_rows = run_and_read_output(
        reindex, JobArguments(NESTED, mode="fragile"), "flat"
    )
    assert flat_rows == [body | {"version": 3, "allJobDescs": ["d"]}]
    envelopes = run_and_read_output(
        reindex_by_upsert, JobArguments(TOP_LEVEL), "enveloped"
    )
    assert envelopes == [{"accountId": 1, "version": 3, "doc": body}]


@pytest.mark.parametrize("kind", ["service", "connector"])
@pytest.mark.parametrize("offender", [record(9, None), record(9, 5, -1), record(9, 1)])
def test_strict_write_aborts_before_sending_any_rows(spark, tmp_path, kind, offender):
    service, get_calls = make_scripted_service(tmp_path)
    connector = Connector(lambda df, options: pytest.fail("rows have left"))
    index = (
        service
        if kind == "service"
        else ConnectorIndex(connector, {}, str(tmp_path / "reports"))
    )
    df = records(spark, record(1, 1), record(2, 2), offender)
    with pytest.raises(StrictWriteAborted) as exc_info:
        reindex(df, JobArguments(NESTED, mode="fragile"), index)
    assert (
        list(collect_by_key(exc_info.value.report.rejected, "sequence")) == [9]
        and not get_calls()
    )


@pytest.mark.parametrize(("batch_size", "max_entries"), [(None, "1000"), (250, "250")])
def test_write_settings_map_to_connector_option_names(
    spark, tmp_path, batch_size, max_entries
):
    captured_options = {}
    option_names = {setting: f"x.{setting}" for setting in SETTING_NAMES}
    connector = Connector(
        lambda df, options: captured_options.update(options), option_names
    )
    index = ConnectorIndex(
        connector, {"host": "h"}, str(tmp_path), WriteSettings("resumes")
    )
    df = records(spark, record(1, 1), record(2, None))
    report = reindex_by_upsert(
        df, JobArguments(TOP_LEVEL, batch_size=batch_size), index
    )
    assert list(collect_by_key(report.rejected, "sequence")) == [2]
    assert captured_options == {
        "host": "h",
        "x.target": "resumes",
        "x.operation": "upsert",
        "x.id_field": "accountId",
        "x.max_entries": max_entries,
        "x.max_bytes": "5242880",
        "x.retries": "5",
        "x.retry_wait": "10s",
    }


def test_connector_error_is_logged_and_fails_job(spark, tmp_path, caplog):
    index = ConnectorIndex(Connector.data_source("no_such_source"), {}, str(tmp_path))
    with pytest.raises(Exception, match="no_such_source"):
        reindex_by_upsert(
            make_numbered_records(spark, 1), JobArguments(TOP_LEVEL), index
        )
    assert "the run failed" in caplog.text


def test_reindex_end_to_end_with_http_clients(spark, tmp_path):
    model_factory = partial(HostedModel, Endpoint("test:", transport=model_transport))
    service_factory = partial(
        SearchService, Endpoint("test:", transport=bulk_transport)
    )
    index = ServiceIndex("resumes", BulkWriter(service_factory), str(tmp_path))
    arguments = JobArguments(NESTED, with_embedding=True)
    report = reindex(make_numbered_records(spark, 210), arguments, index, model_factory)
    assert report == RunReport("done", 210, docs_indexed=180, version_conflicts=30)


def make_stub_endpoint(responses, lifetime=3600):
    """Return a stub endpoint that serves `responses` in order, and its request log."""
    requests = []
    response_iter = iter(responses)
    token_ids = iter(range(100))

    def issue_credentials():
        # Dummy tokens for testing only.
        return Credentials(
            {"Authorization": f"token-{next(token_ids)}"}, time.time() + lifetime
        )

    def transport(url, body, headers, timeout):
        requests.append((headers["Authorization"], body.decode()))
        return Response(*next(response_iter))

    return Endpoint("test:", issue_credentials, transport), requests


@pytest.mark.parametrize(("lifetime", "tokens"), [(3600, [0, 0]), (30, [0, 1])])
def test_credentials_are_refreshed_shortly_before_expiry(lifetime, tokens):
    endpoint, requests = make_stub_endpoint([(200, "[[1], null]")] * 2, lifetime)
    model = HostedModel(endpoint)
    assert [model(["{}", '{"a":1}']) for _ in tokens] == [[[1], None]] * 2
    assert requests == [(f"token-{n}", '{"resumes":[{},{"a":1}]}') for n in tokens]


def test_rejected_credentials_are_refreshed_once():
    endpoint, requests = make_stub_endpoint(
        [(401, ""), (200, "[]"), (403, ""), (403, "")]
    )
    model = HostedModel(endpoint)
    assert model([]) == []
    with pytest.raises(RuntimeError, match="403"):
        model([])
    assert [token for token, _ in requests] == [
        "token-0",
        "token-1",
        "token-1",
        "token-2",
    ]


@pytest.mark.parametrize(
    ("response", "error"),
    [
        ((429, ""), ConnectionError),
        ((503, ""), ConnectionError),
        ((413, ""), ModelRejectedError),
        ((404, ""), RuntimeError),
        ((200, '{"vectors": []}'), ValueError),
        ((200, "[[1"), ValueError),
    ],
)
def test_model_responses_map_to_errors(response, error):
    with pytest.raises(error):
        HostedModel(make_stub_endpoint([response])[0])(["{}"])


def test_service_client_returns_one_response_per_action():
    conflict = {"status": 409, "error": {"type": "conflict", "reason": "older"}}
    response_body = json.dumps(
        {"items": [{"index": {"status": 201}}, {"update": conflict}]}
    )
    endpoint, requests = make_stub_endpoint([(200, response_body), (400, "bad")])
    service = SearchService(endpoint)
    actions = [BulkAction(1, 1, 1, "a\n"), BulkAction(2, 2, 1, "b\n")]

    assert service(actions) == [
        BulkItemResponse(201),
        BulkItemResponse(409, "conflict: older"),
    ]
    assert service(actions) == [BulkItemResponse(400, "request_refused: bad")] * 2
    assert requests[0][1] == "a\nb\n"


def test_oversized_request_is_split_in_half():
    too_large = (413, "large")
    success = (200, json.dumps({"items": [{"index": {"status": 201}}]}))
    endpoint, requests = make_stub_endpoint(
        [too_large, success, too_large, too_large, success]
    )
    responses = SearchService(endpoint)([BulkAction(1, 1, 1, text) for text in "abc"])
    assert [response.status for response in responses] == [201, 413, 201]
    assert [body for _, body in requests] == ["abc", "a", "bc", "b", "c"]


def test_http_errors_become_responses_and_network_errors_are_transient(monkeypatch):
    throttled = urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"x"))
    errors = [urllib.error.URLError("no route"), throttled]

    def urlopen(request, timeout):
        raise errors.pop()

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert http_post("https://model.invalid", b"", {}, 1) == Response(429, "x")
    with pytest.raises(ConnectionError):
        http_post("https://model.invalid", b"", {}, 1)
