"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import random
import re

import pytest

from docferry.llm import queries
from docferry.llm.secret_scan import (
    ENCODINGS,
    run_randomness_tests,
    natural_text_probability,
    fit_cutoffs,
    infer_encoding,
    redact_secrets,
    runs_test,
    scan_secrets,
    serial_test,
    uniformity_test,
)
from tests.helpers import collect_by_key, explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    enumerate_texts,
    read_rows,
    sha256,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CASES = [
    "😀 é PassWord : 'hunter22' and token=short then API_KEY=\"a.b-c_d=\"",
    "secret=token=abcdefgh passwd:\tnot-after-a-tab token=token abcdefgh",
    "ſecret=abcdefgh toKen=abcdefgh",
    "AKIA" + "Z" * 15 + " AKIAAKIA" + "Z" * 12 + " akia" + "Z" * 16,
    "token = " + "ab12" * 6 + " " + "a" * 23 + " x" + "0f" * 12 + "x",
]


def find_pattern_spans(text, group=2):
    text = text or ""
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    spans = [("assign", *m.span(group)) for m in assignments if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text)]
    min_lengths = {"assign": 6, "access": 20, "hex": 24}
    return sorted(
        (s for s in spans if s[2] - s[1] >= min_lengths[s[0]]), key=lambda span: span[1]
    )


def random_key(seed, encoding, length):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def test_pattern_spans_match_reference_regex(spark):
    rows = enumerate_texts(CASES + EDGE_CASE_TEXTS)
    actual = collect_by_key(scan_secrets(make_text_df(spark, rows)), "doc_id")
    for doc_id, text in rows:
        assert [
            tuple(span.values()) for span in actual[doc_id]["secrets"]
        ] == find_pattern_spans(text)


def test_query_reports_all_pattern_spans_and_ignores_prose(spark, datasets):
    result_df = queries.secret_spans(spark, datasets["sf0.01"])
    assert "Exchange" not in explain_plan(result_df)
    actual = collect_by_key(result_df, "doc_id")
    for doc in read_rows(datasets["sf0.01"], "documents"):
        spans, row = find_pattern_spans(doc["text"], group=0), actual[doc["doc_id"]]
        assert row["base_sha256"] == sha256(
            ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        )
        assert row["n_hex"] == sum(kind == "hex" for kind, _, _ in spans)
        for start, end in re.findall(r"random:(\d+):(\d+)", row["spans"]):
            assert not doc["text"][int(start) : int(end)].isalpha()


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = ["😀 PassWord : 'hunter22'", "token=short", "api_key=" + "ab12" * 6, None]
    make_text_df(spark, enumerate_texts(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    spans = ["assign:2:22", "", "assign:0:32,hex:8:32", ""]
    assert [row[1:4] for row in rows] == [(1, 0, 0), (0, 0, 0), (1, 0, 1), (0, 0, 0)]
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (s, sha256(s)) for s in spans
    ]


def test_detects_standalone_random_keys_but_not_long_words(spark):
    encodings = ["base16_upper", "base32", "base36", "base62", "base64", "base64_url"]
    keys = [
        random_key(seed, encodings[seed % 6], 32 + seed % 33) for seed in range(300)
    ]
    words = [
        "internationalisations",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/lib/python3/site-packages",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "the-state-of-the-art-in-twenty-twenty",
        "0101010101010101010101",
    ]
    scanned_df = scan_secrets(
        make_text_df(spark, enumerate_texts([f"use {text}." for text in keys + words]))
    )
    flagged_ids = {row.doc_id for row in scanned_df.collect() if row.secrets}
    assert len(flagged_ids) >= 0.97 * len(keys) and max(flagged_ids) < len(keys)


def test_randomness_tests_reject_patterns_and_accept_random_keys():
    assert uniformity_test("0ff00f" * 6, ENCODINGS["base16"]) < 1e-6
    assert runs_test([i % 8 + 8 * (i % 2) for i in range(40)], 16) < 1e-6
    assert serial_test(list(range(40))) < 1e-6
    keys = [random_key(seed, "base62", 40) for seed in range(3000)]
    assert (
        sum(run_randomness_tests(key, ENCODINGS["base62"]) < 0.01 for key in keys)
        < 0.02 * 3000
    )


def test_natural_text_probability_is_lower_for_longer_random_keys():
    key = random_key(2, "base36", 60)
    alphabet = ENCODINGS["base36"]
    assert (
        natural_text_probability(key, alphabet)
        < natural_text_probability(key[:20], alphabet) / 1000
    )


def test_weak_candidate_is_not_significant_among_many_same_length_words(spark):
    weak_candidate = "qzhvkwhxjmbqfpdwyrlg"
    assert fit_cutoffs(make_text_df(spark, [(1, weak_candidate)]), 0.01, 0.001)
    natural_text = "internationalisation " * 1000
    assert not fit_cutoffs(
        make_text_df(spark, [(1, weak_candidate), (2, natural_text)]), 0.01, 0.001
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_infers_smallest_matching_alphabet(encoding):
    assert infer_encoding(ENCODINGS[encoding]) == encoding


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_row = (None, "é token='" + "ab12" * 6 + "-x' end")
    rows = [secret_row, secret_row, *enumerate_texts(EDGE_CASE_TEXTS)]
    docs_df = with_clashing_columns(make_text_df(spark, rows), "secrets", "found")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        "é token='[SECRET]' end"
    ] * 2 + EDGE_CASE_TEXTS
    assert [len(row.secrets) for row in scan_secrets(docs_df).collect()][:3] == [
        2,
        2,
        0,
    ]


def test_handles_empty_input(spark):
    assert scan_secrets(make_text_df(spark, [])).collect() == []
