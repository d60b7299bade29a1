import random

import numpy as np
import pyarrow as pa
import pytest

from docferry.llm import de_bruijn, queries
from docferry.llm.de_bruijn import ShuffleConfig, compact_paths, find_repeated_edges
from docferry.llm.substring_dedup import remove_repeats
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    enumerate_texts,
    generate_text,
    read_rows,
    sha256,
    with_clashing_columns,
    split_words,
)


def brute_force_dedup(rows, window_size):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return deduplicated


def assert_matches_brute_force(result_df, rows, window_size):
    expected = brute_force_dedup(rows, window_size)
    actual = collect_by_key(result_df, "doc_id")
    assert {
        doc_id: split_words(row["kept_text"]) for doc_id, row in actual.items()
    } == expected
    for doc_id, row in actual.items():
        words = split_words(row["text"])
        removed = {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        }
        assert [word for i, word in enumerate(words) if i not in removed] == expected[
            doc_id
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))


@pytest.mark.parametrize(
    "layout",
    [ShuffleConfig(32, 7, 1), ShuffleConfig(32, 2, 3), ShuffleConfig(7, 3, 2)],
    ids=str,
)
def test_branching_graph_matches_brute_force_despite_hash_collisions(
    spark, as_on_a_cluster, layout
):
    rng = random.Random(3)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 200)]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(50)))) for doc_id in ids
    ]
    assert_matches_brute_force(
        remove_repeats(make_text_df(spark, rows), 8, layout), rows, 8
    )


def test_handles_edge_case_texts_and_high_frequency_passage(spark):
    passage = generate_text(1, 55)
    long_text = generate_text(2, 50_000)
    texts = [
        f"{generate_text(n, 9)}\n{passage * (n % 3 == 0)} {generate_text(n + 1000, 4)}"
        for n in range(90)
    ]
    rows = enumerate_texts(
        [
            *EDGE_CASE_TEXTS,
            *texts,
            long_text,
            long_text.replace(" ", "\t "),
            generate_text(1, 19),
        ]
    )
    docs_df = with_clashing_columns(
        make_text_df(spark, rows), "removed", "n_words", "row", "start", "place"
    )
    result_df = remove_repeats(docs_df)
    assert_matches_brute_force(result_df, rows, 20)
    assert set(docs_df.columns) < set(result_df.columns)


def test_compact_paths_splits_shared_passage_at_branch_points(spark):
    words = generate_text(1, 30).split()
    rows = enumerate_texts(
        [" ".join(part) for part in (words, ["x", *words], words[10:20])]
    )
    paths_df = compact_paths(
        find_repeated_edges(
            make_text_df(spark, rows).coalesce(1), 4, ShuffleConfig(32, 4, 1)
        ),
        4,
    )
    sources = paths_df.filter("not is_copy").select("doc_id", "start", "end").collect()
    assert sorted(map(tuple, sources)) == [(0, 0, 13), (0, 10, 20), (0, 17, 30)]


def test_window_routing_is_deterministic_on_retry_with_reordered_input():
    windows = np.stack([np.arange(600) % 400, np.arange(600) // 7, np.arange(600) % 7])

    def get_windows_by_destination(order):
        routed = de_bruijn._route_windows(
            windows[:, order], 5, 1, ShuffleConfig(32, 4, 2)
        )
        batches = {
            routed[0][i].as_py(): pa.table(routed[i : i + 1])
            for i in range(len(routed))
        }
        return {
            destination: {*zip(*de_bruijn._unpack_windows(batch))}
            for destination, batch in batches.items()
        }

    assert get_windows_by_destination(np.arange(600)) == get_windows_by_destination(
        np.random.default_rng(0).permutation(600)
    )


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "d e f"), (2, "a b c"), (2, "a b c")]
    rows += [(3, " x\ta b  c\ny\n")] * 2 + [(None, "a b c")]
    actual = collect_rows(
        remove_repeats(make_text_df(spark, rows), 3).select("doc_id", "kept_text")
    )
    expected = [(doc_id, " x\ty\n" if doc_id == 3 else text) for doc_id, text in rows]
    assert sorted(repr(tuple(row.values())) for row in actual) == sorted(
        map(repr, expected)
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_text_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, datasets):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_rows(datasets["sf0.01"], "documents")
    ]
    actual = queries.repeated_passages(spark, datasets["sf0.01"]).collect()
    expected = {
        doc_id: sha256(" ".join(words))
        for doc_id, words in brute_force_dedup(rows, 20).items()
    }
    assert {row.doc_id: row.kept_sha256 for row in actual} == expected
