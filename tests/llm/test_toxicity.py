"""Tests for toxicity scoring. The insults in this file are synthetic test data."""

import re

import pytest

from docferry.llm import queries, toxicity
from docferry.llm.frames import settle
from docferry.llm.toxicity import GENERAL_LEXICON, Lexicon, fit_lexicon, fold
from tests.helpers import explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    held_out_class_recalls,
    enumerate_texts,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def find_lexicon_terms(text, lexicon=GENERAL_LEXICON):
    return set(lexicon.matcher()(fold(text)))


def make_label_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "disguise",
    [
        "STUPID!!",
        "5tup1d",
        "$tup!d$$$",
        "ѕtuріd",
        "ｓｔｕｐｉｄ",
        "stú​pïd",
        "𝐬𝐭𝐮𝐩𝐢𝐝",
        "so_stupid,",
    ],
)
def test_detects_obfuscated_terms(disguise):
    assert (
        find_lexicon_terms(disguise)
        == find_lexicon_terms(f"you are {disguise} indeed")
        == {"stupid"}
    )


def test_terms_match_whole_words_stems_and_phrases():
    assert find_lexicon_terms("oxymoron closer scumble jerky shut upstairs") == set()
    matches = find_lexicon_terms("1osers, M0RONIC a$$hole. Shut\n up")
    assert matches == {"loser*", "moron*", "asshole*", "shut up"}
    assert find_lexicon_terms("anything", Lexicon({}, exceptions=())) == set()


def test_exception_phrases_suppress_only_matches_within_them():
    assert (
        find_lexicon_terms("An idiot-proof cure for soap scum; keep it simple, stupid")
        == set()
    )
    rates = GENERAL_LEXICON.matcher()(fold("scum soap scum scum jerk knee jerk"))
    assert rates == pytest.approx({"scum": 200 / 107, "jerk": 100 / 107})


def test_scoring_uses_term_density_and_handles_edge_cases(spark):
    filler = generate_text(1, 30_000)
    toxic = [(None, "you stupid idiot")] * 2 + [(20, filler + " idiot" * 600)]
    rows = [
        *toxic,
        (20, f"you stupid idiot {filler}"),
        *enumerate_texts(EDGE_CASE_TEXTS),
    ]
    docs_df = with_clashing_columns(
        make_text_df(spark, rows), "score", "predicted", "row"
    )
    scored = GENERAL_LEXICON.score(docs_df).collect()
    assert [row.predicted for row in scored] == [1] * 3 + [0] * (len(rows) - 3)
    assert all(0 <= row.score <= 1 for row in scored)
    assert GENERAL_LEXICON.drop_toxic(docs_df).collect() == docs_df.collect()[3:]


def test_learns_new_terms_despite_near_duplicate_toxic_texts(spark):
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 100)} zorgl{'aeou'[seed % 4]}x {generate_text(seed + 5000, 50)} wuzzy zorglib"

    rare_words = " ".join(f"q{word}q" for word in generate_text(7, 200).split())
    near_duplicates = [
        f"{generate_toxic_text(1)} {rare_words} {generate_text(seed, 2)}"
        for seed in range(150)
    ]
    toxic = near_duplicates + [generate_toxic_text(n) for n in range(30)]
    clean = [generate_text(n, 150) for n in range(300)]
    labels_df = make_label_df(
        spark, enumerate_texts([1] * len(toxic) + [0] * len(clean))
    )
    lexicon = fit_lexicon(
        make_text_df(spark, enumerate_texts(toxic + clean)), labels_df
    )
    unseen_texts = [
        generate_toxic_text(901),
        "z0rglup and ZORGLET",
        generate_text(902, 150) + " " + rare_words[:20],
    ]
    scored = lexicon.score(make_text_df(spark, enumerate_texts(unseen_texts))).collect()
    assert [row.predicted for row in scored] == [1, 1, 0]


def test_learns_term_that_always_cooccurs_with_stronger_predictors(spark):
    common_terms = "blargish crumpets dwindrek fozzwump gnarbuck hoxtrump"
    toxic = [
        f"{generate_text(n, 60)} {common_terms} {'vexnug' * (n < 20)}"
        for n in range(60)
    ]
    clean = [
        f"{generate_text(n, 60)} {common_terms * (n < 130)}" for n in range(100, 500)
    ]
    labels_df = make_label_df(
        spark, enumerate_texts([1] * len(toxic) + [0] * len(clean))
    )
    lexicon = fit_lexicon(
        make_text_df(spark, enumerate_texts(toxic + clean)), labels_df
    )
    scored = lexicon.score(
        make_text_df(
            spark, enumerate_texts(["vexnug, you vexnug", generate_text(900, 60)])
        )
    ).collect()
    assert [row.predicted for row in scored] == [1, 0]


def test_falls_back_to_general_lexicon_without_usable_examples(spark):
    docs_df = with_clashing_columns(
        make_text_df(spark, enumerate_texts(EDGE_CASE_TEXTS)), "label", "term"
    )
    assert (
        fit_lexicon(docs_df, make_label_df(spark, [(1, None), (None, 1), (99, 1)]))
        == GENERAL_LEXICON
    )
    assert GENERAL_LEXICON.score(docs_df.limit(0)).collect() == []
    lexicon = fit_lexicon(
        docs_df, make_label_df(spark, [(n % 10, n % 2) for n in range(13)])
    )
    assert lexicon.weights == GENERAL_LEXICON.weights


def test_held_out_recall_meets_threshold(spark, datasets):
    scored_df = queries.toxicity_scores(spark, datasets["sf0.1"])
    clean_recall, toxic_recall = held_out_class_recalls(
        scored_df, read_rows(datasets["sf0.1"], "labels"), "toxic"
    )
    assert clean_recall >= 0.99 and toxic_recall >= 0.9


def test_fitting_needs_only_one_python_worker_per_task(spark, monkeypatch):
    worker_counts = []

    def record_worker_count(df, name):
        worker_counts.append(
            len(re.findall(r"\(\d+\) ArrowEvalPython", explain_plan(df)))
        )
        return settle(df, name)

    monkeypatch.setattr(toxicity, "settle", record_worker_count)
    docs_df = make_text_df(
        spark, enumerate_texts([generate_text(1, 20), "you stupid idiot"])
    )
    fit_lexicon(docs_df, make_label_df(spark, [(0, 0), (1, 1)]))
    assert max(worker_counts) == 1
