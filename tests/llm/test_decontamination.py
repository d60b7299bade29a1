import random

import pytest
import regex

from docferry.llm import decontamination, queries
from docferry.llm.decontamination import (
    decontaminate,
    find_contaminated_pairs,
    flag_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    enumerate_texts,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def brute_force_overlaps(docs, items):
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    return {
        (doc_id, item_id): len(item_shingles & doc_shingles) / len(item_shingles)
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in docs)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    }


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_contaminated_pairs_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "_BROADCAST_HASHES", broadcast_limit)
    rng = random.Random(5)
    template = "which of the following is true"
    items = enumerate_texts(
        [f"{template} {generate_text(n, n)}" for n in (0, 1, 3, 8, 15, 30, 31, 63, 200)]
    )
    texts = []
    for seed in range(1000, 1300):
        words = rng.choice(items)[1].split()
        words = words[rng.randrange(len(words) // 4 + 1) :]
        if seed % 2:
            words.insert(rng.randrange(len(words)), generate_text(seed, 300))
        texts.append(f"{generate_text(seed, seed % 40)} {' '.join(words)} {template}")
    docs = enumerate_texts(texts)
    pairs = find_contaminated_pairs(
        make_text_df(spark, docs), make_text_df(spark, items, "item_id")
    ).collect()
    expected = brute_force_overlaps(docs, items)
    assert {
        (row.document.doc_id, row.item_id): row.containment for row in pairs
    } == expected
    assert 0.8 in expected.values() and len(pairs) == len(expected)


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(1, 20)
    items = [(4, item), (4, item), (2, item.title()), (3, f"{item} or")]
    items += [(None, item.partition(" ")[2]), (5, None), (6, "!?"), (7, "Two, words")]
    items = with_clashing_columns(
        make_text_df(spark, items, "item_id"), "doc_id", "hash", "words"
    )
    obfuscated = f"{generate_text(2, 30_000)} {item.upper().replace(' ', '!!\n')} {generate_text(3, 30_000)}"
    contaminated = [(None, item), (50, obfuscated), (51, item), (51, item)]
    clean = [(None, "clean"), (50, "clean"), (52, "more than two words")]
    rows = enumerate_texts(EDGE_CASE_TEXTS) + contaminated + clean
    docs_df = with_clashing_columns(
        make_text_df(spark, rows), "document", "item_id", "key", "row"
    )

    flagged = flag_contamination(docs_df, items).collect()
    matches = sorted((row.item_id, row.n_items) for row in flagged if row.contaminated)
    assert matches == [(2, 3)] * 4 + [(7, 1)] and len(flagged) == len(rows)
    clean_df = decontaminate(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert {row[:2] for row in clean_df.collect()} == set(rows) - {
        *contaminated,
        (4, " Two  words\n"),
    }


def test_handles_empty_input(spark):
    docs_df = make_text_df(spark, [(1, "a b c d e")])
    items_df = make_text_df(spark, [(1, "a b c d e")], "item_id")
    assert decontaminate(docs_df, items_df.limit(0)).count() == 1
    assert flag_contamination(docs_df.limit(0), items_df).collect() == []


def test_query_matches_brute_force(spark, datasets):
    data_dir = datasets["sf0.01"]
    docs = [(doc["doc_id"], doc["text"]) for doc in read_rows(data_dir, "documents")]
    expected = brute_force_overlaps(
        docs, [tuple(item.values()) for item in read_rows(data_dir, "benchmark")]
    )
    actual = queries.benchmark_contamination(spark, data_dir).collect()
    assert {row.doc_id for row in actual if row.contaminated} == {
        doc_id for doc_id, _ in expected
    }
    assert expected and len(actual) == len(docs)
