"""Check queries with implementation-defined batching or approximations against exact results."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docferry.audits import feed, model_log, write_log
from docferry.clients.offline import compute_hash_embeddings
from docferry.operators.batching import BatchLimits
from docferry.operators.model_io import decode_responses, encode_requests, failed_calls
from docferry.queries.catalog import expected_sql
from docferry.queries.documents import payloads
from docferry.queries.embedding import model_calls
from docferry.queries.health import reports
from docferry.queries.indexing import maintenance, upserts
from tests.helpers import collect_by_key, collect_rows, run_sql
from tests.records import make_numbered_records


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data(request, datasets):
    return datasets[request.param]


def expected_payloads(query, data_dir):
    return {
        row.pop("record_id"): row
        for row in run_sql(expected_sql(query), data_dir).to_pylist()
    }


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return list(groups.values())


def test_encoded_payloads_round_trip(spark, data):
    encoded = collect_by_key(payloads.encode_payloads(spark, data), "record_id")
    parsed = {key: json.loads(row["resume_json"]) for key, row in encoded.items()}
    assert parsed == expected_payloads(payloads.model_payload_structured, data)


def test_requests_contain_each_payload_once_and_are_batched_efficiently(spark, data):
    encoded = collect_by_key(payloads.encode_model_requests(spark, data), "record_id")
    parsed = {key: json.loads(row["resume_json"]) for key, row in encoded.items()}
    assert parsed == expected_payloads(payloads.model_payload_parallel, data)
    assert all(
        row["account_id"] == parsed[key]["accountId"] for key, row in encoded.items()
    )
    requests = group_rows(encoded.values(), "request_id")
    for request in requests:
        assert sorted(row["position"] for row in request) == list(
            range(min(len(request), 100))
        )
    assert len(encoded) >= 50 * len(requests)


def test_request_body_is_single_object_with_ordered_resumes(spark):
    requests = encode_requests(
        make_numbered_records(spark, 5), "record_id", BatchLimits(3)
    ).collect()
    assert [request.record_ids for request in requests] == [[0, 1, 2], [3, 4]]
    body = json.loads(requests[1].body)
    assert list(body) == ["resumes"]
    assert [resume["summary"] for resume in body["resumes"]] == ["text 3", "text 4"]


def test_only_calls_with_oversized_document_return_null_vectors(spark, data):
    resumes = expected_payloads(payloads.model_payload_structured, data)
    embedded = collect_by_key(model_calls.embed_null_on_error(spark, data), "record_id")
    assert embedded.keys() == resumes.keys()
    calls = group_rows(embedded.values(), "call_id")
    assert len(embedded) >= 50 * len(calls)
    for call in calls:
        assert len(call) <= 100
        has_failed = any(row["oversized"] for row in call)
        for row in call:
            resume = resumes[row["record_id"]]
            assert row["oversized"] == (len(resume["summary"]) > 10_000)
            assert row["vector"] == (
                None if has_failed else list(compute_hash_embeddings([resume])[0])
            )


def test_batches_are_packed_efficiently_within_row_and_byte_limits(spark, data):
    expected = run_sql(
        "SELECT line_id, strlen(raw_line) AS n FROM account_dump WHERE n > 0", data
    )
    sizes = dict(zip(*expected.to_pydict().values()))
    lines = collect_by_key(model_calls.size_capped_batches(spark, data), "line_id")
    assert {key: row["n_bytes"] for key, row in lines.items()} == sizes
    batches = group_rows(lines.values(), "batch_id")
    for batch in batches:
        assert len(batch) <= 100
        assert len(batch) == 1 or sum(row["n_bytes"] for row in batch) <= 131_072
    assert len(batches) <= 2 * (len(sizes) / 100 + sum(sizes.values()) / 131_072)


def test_text_size_quantiles_are_within_rank_tolerance(spark, data):
    sizes = defaultdict(list)
    documents = run_sql(
        "SELECT esDocument.* FROM accounts WHERE esDocument IS NOT NULL", data
    )
    for row in documents.to_pylist():
        texts = [row["summary"], row["additionalInfo"], *(row["allJobDescs"] or [])]
        sizes[row["country"]].append(sum(len(text.encode()) for text in texts if text))

    actual = collect_by_key(
        reports.approx_payload_size_quantiles(spark, data), "country"
    )
    assert actual.keys() == sizes.keys()
    for country, row in actual.items():
        exact, n = sorted(sizes[country]), len(sizes[country])
        assert (row["n_docs"], row["total_bytes"], row["max_bytes"]) == (
            n,
            sum(exact),
            exact[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = [rank for rank, size in enumerate(exact, 1) if size == row[name]]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1


def test_slice_sizes_are_within_tolerance_at_every_rollup_level(spark, data):
    expected_rows = run_sql(
        """
        SELECT ['state_country', 'state', '', 'all'][grouping(s, c) + 1] AS level, s, c,
               count(*) AS n_rows, count(DISTINCT accountId) AS accounts
        FROM (SELECT accountId, esDocument.state AS s, esDocument.country AS c FROM account_updates
              WHERE accountId IS NOT NULL AND esDocument IS NOT NULL)
        GROUP BY ROLLUP (s, c)
        """,
        data,
    ).to_pylist()
    rows = collect_rows(reports.approx_slice_sizes(spark, data))
    rows_by_slice = {(row["level"], row["state"], row["country"]): row for row in rows}
    assert len(rows) == len(expected_rows)
    for expected in expected_rows:
        row = rows_by_slice[expected["level"], expected["s"], expected["c"]]
        assert row["n_rows"] == expected["n_rows"]
        assert row["approx_accounts"] == pytest.approx(
            expected["accounts"], rel=0.05, abs=2
        )


def test_slice_sizes_are_within_tolerance_for_a_million_accounts(spark):
    document = F.expr(
        "named_struct('state', string(id % 3), 'country', string(id % 7))"
    )
    columns = {"accountId": F.col("id") % 10**6, "esDocument": document}
    updates_df = spark.range(2_000_000).withColumns(columns)
    [grand_total] = (
        feed.rollup_update_counts(updates_df).filter(F.col("level") == "all").collect()
    )
    assert grand_total.approx_accounts == pytest.approx(10**6, rel=0.02)


def check_hot_accounts(actual_df, conflicts):
    total = sum(conflicts.values())
    reported = collect_by_key(actual_df, "account_id")
    assert {
        account for account, n in conflicts.items() if n >= 0.002 * total
    } <= reported.keys()
    for account, row in reported.items():
        assert conflicts[account] >= 0.001 * total
        assert abs(row["approx_conflicts"] - conflicts[account]) <= 0.001 * total
        assert row["total_conflicts"] == total


def test_hot_accounts(spark, data):
    expected = run_sql(
        "FROM write_results WHERE status = 409 AND account_id IS NOT NULL", data
    )
    conflicts = Counter(expected["account_id"].to_pylist())
    check_hot_accounts(reports.approx_conflict_hot_accounts(spark, data), conflicts)


def test_hot_accounts_when_cardinality_exceeds_sketch_capacity(spark):
    account = F.expr("if(id % 4 = 0, -bigint(sqrt(pmod(hash(id), 40000))), id)")
    results_df = spark.range(800_000).select(
        account.alias("account_id"), F.lit(409).alias("status")
    )
    conflicts = Counter(results_df.toArrow()["account_id"].to_pylist())
    assert max(conflicts.values()) > 0.002 * 800_000
    check_hot_accounts(write_log.find_conflict_heavy_hitters(results_df), conflicts)


def fit_latency(spark, calls):
    columns = ["call_id", "status", "account_ids", "request_bytes", "latency_ms"]
    rows = [
        (n, 200, [1] * n_docs, n_bytes, ms)
        for n, (n_docs, n_bytes, ms) in enumerate(calls)
    ]
    return tuple(
        model_log.fit_latency_model(spark.createDataFrame(rows, columns)).first()
    )


def test_latency_fit_recovers_exact_coefficients(spark):
    calls = [(n % 7, 1024 * n * n, 40 + 3 * (n % 7) + 2 * n * n) for n in range(50)]
    assert fit_latency(spark, calls) == pytest.approx((50, 40, 3, 2, 0), abs=1e-7)


@pytest.mark.parametrize(
    "inputs", [lambda n: (3, n), lambda n: (n, 777), lambda n: (n, 777 * n + 5)]
)
def test_latency_fit_is_null_without_unique_solution(spark, inputs):
    calls = [(*inputs(n), n * n) for n in range(9)]
    assert fit_latency(spark, calls) == (9, None, None, None, None)


def test_failed_calls_are_reported_with_accounts_and_reason(spark):
    # Synthetic responses: one valid, the rest deliberately invalid.
    responses = [
        (200, "[null]"),
        (None, None),
        (500, "[[1]]"),
        (200, "[[1"),
        (200, "[]"),
    ]
    calls_df = spark.createDataFrame(
        [(n, [n], *response) for n, response in enumerate(responses)],
        "call_id int, account_ids array<bigint>, status int, response string",
    )
    report_df = failed_calls(decode_responses(calls_df)).select(
        "account_ids", "problem"
    )
    assert sorted(report_df.collect()) == [
        ([1], "timeout"),
        ([2], "error_status"),
        ([3], "malformed_response"),
        ([4], "wrong_vector_count"),
    ]


def test_connector_receives_each_entry_once_in_efficient_batches(spark, data):
    entries = collect_rows(upserts.upsert_through_connector(spark, data))
    expected = run_sql(
        "SELECT accountId, version, esDocument.summary FROM accounts"
        " WHERE state IN ('PUBLIC', 'LIMITED') AND accountId IS NOT NULL",
        data,
    )
    sent = Counter(tuple(row.values())[:3] for row in entries)
    assert sent == Counter(tuple(row.values()) for row in expected.to_pylist())
    requests = group_rows(entries, "request_id")
    assert all(len(request) <= 250 for request in requests)
    assert all(
        sum(row["n_bytes"] for row in request) <= 5 * 2**20 for request in requests
    )
    assert len(requests) <= 1 + 2 * len(entries) / 250


def test_backfill_windows_are_balanced_and_have_exact_counts(spark, data):
    date_lists = run_sql(
        "SELECT [d FOR d IN [esDocument.lastModified, esDocument.jsLastAppliedDate]"
        " IF d IS NOT NULL] FROM accounts WHERE esDocument.state IN ('PUBLIC', 'LIMITED')",
        data,
    )[0].to_pylist()
    ranges = [(min(dates), max(dates)) for dates in date_lists if dates]
    windows = sorted(maintenance.plan_backfill_windows(spark, data).collect())
    assert [row.window_no for row in windows] == list(range(1, 13 if ranges else 1))
    for previous_end, row in zip([None, *(row.to_date for row in windows)], windows):
        assert row.from_date == previous_end and (row.to_date is None) == (
            row.window_no == 12
        )
        start = -math.inf if row.from_date is None else row.from_date
        end = math.inf if row.to_date is None else row.to_date
        assert row.n_due == sum(start <= last < end for _, last in ranges)
        assert row.n_selected == sum(
            last >= start and first < end for first, last in ranges
        )
        assert row.n_undated == len(date_lists) - len(ranges)
        ranks = [
            n
            for n, last in enumerate(sorted(last for _, last in ranges), 1)
            if last == end
        ]
        rank_errors = [abs(rank - row.window_no * len(ranges) / 12) for rank in ranks]
        assert row.to_date is None or min(rank_errors) <= 0.001 * len(ranges) + 1
