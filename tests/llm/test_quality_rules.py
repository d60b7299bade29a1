from collections import Counter

from docferry.llm import queries
from docferry.llm.quality_rules import apply_quality_rules
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    enumerate_texts,
    generate_text,
    read_rows,
    with_clashing_columns,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_counts_match_reference_on_edge_cases(spark):
    half_repeated = " ".join(
        [generate_text(1, 25), generate_text(2, 50), generate_text(1, 25)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c <&>",
        half_repeated,
        generate_text(3, 49),
        generate_text(4, 60_000),
    ]
    rows = [
        *enumerate_texts(texts),
        (None, generate_text(5, 50)),
        (None, generate_text(5, 50)),
    ]
    docs_df = with_clashing_columns(
        make_text_df(spark, rows), "kept", "n_words", "value"
    )
    actual = collect_rows(apply_quality_rules(docs_df, make_text_df(spark, [])))
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row in actual:
        assert reference_counts(row["text"]).items() <= row.items()
        assert row["kept"] != row["base_failed"] and row["value"] == "mine"


def test_rejects_outliers_against_trusted_corpus_regardless_of_length(spark):
    clean = enumerate_texts(
        [generate_text(seed, 60 * (1 + seed % 20)) for seed in range(200)]
    )
    outliers = enumerate_texts(
        [generate_text(n, n).replace(" ", " | ") for n in (60, 6000)], 1000
    )
    result_df = apply_quality_rules(
        make_text_df(spark, clean + outliers), make_text_df(spark, clean[:100])
    )
    assert {row.doc_id for row in result_df.filter("not kept").collect()} == {
        1000,
        1001,
    }


def test_handles_empty_input(spark):
    assert (
        apply_quality_rules(make_text_df(spark, []), make_text_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference_counts_and_agrees_with_labels(spark, datasets):
    actual = collect_by_key(
        queries.quality_verdicts(spark, datasets["sf0.01"]), "doc_id"
    )
    for doc in read_rows(datasets["sf0.01"], "documents"):
        assert reference_counts(doc["text"]).items() <= actual[doc["doc_id"]].items()
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(datasets["sf0.01"], "labels")
    }
    flags_by_label = {0: [], 1: [], None: []}
    for doc_id, row in actual.items():
        if not row["base_failed"]:
            flags_by_label[labels.get(doc_id)].append(row["kept"])
    pass_rates = {
        label: sum(flags) / len(flags) for label, flags in flags_by_label.items()
    }
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.99 and pass_rates[None] >= 0.85
