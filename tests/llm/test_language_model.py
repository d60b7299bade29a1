import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docferry.llm import language_model, queries, word_classes
from docferry.llm.language_model import fit_class_model
from docferry.llm.parcels import unpack
from docferry.llm.word_classes import Exchange, gains, log_likelihood
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    lower_ascii,
    enumerate_texts,
    generate_text,
    read_rows,
    with_clashing_columns,
    split_words,
)

END_TOKEN = None


def reference_tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


def get_word_classes(model, words):
    words = [word for word in words if word is not END_TOKEN]
    units, _ = model.frequent.value.look_up(pa.array(words, pa.binary()))
    assignments_df = model.vocabulary.dropna().select(
        F.col("word").cast("string"), "class"
    )
    vocab_classes = dict(assignments_df.collect())
    broadcast_classes = model.classes[units].tolist()
    return {
        word: vocab_classes.get(word, fallback)
        for word, fallback in zip(words, broadcast_classes)
    } | {END_TOKEN: 0}


def expected_unigram_scores(counts, total, text):
    tokens = reference_tokenize(text)
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score),
    )


def test_gains_match_log_likelihood_delta():
    rng = np.random.default_rng(1)
    units = rng.integers(8, size=300)
    classes = np.arange(8) % 3
    pairs = list(zip(units, np.roll(units, -1)))

    def count_class_bigrams(assignments):
        counts = np.zeros((4, 4))
        for left, right in pairs:
            counts[assignments[left], assignments[right]] += 1
        return counts

    isolated_counts = count_class_bigrams([3, *classes[1:]])
    actual = gains(
        isolated_counts[:3, :3],
        isolated_counts[3, :3],
        isolated_counts[:3, 3],
        isolated_counts[3, 3],
    )
    expected = np.array(
        [
            log_likelihood(count_class_bigrams([new_class, *classes[1:]]))
            for new_class in range(3)
        ]
    )
    assert actual - actual[0] == pytest.approx(expected - expected[0])


@pytest.mark.parametrize("n_classes", [2, 5, 64])
def test_exchange_matches_sequential_updates_with_few_exact_gain_calls(
    monkeypatch, n_classes
):
    rng = np.random.default_rng(n_classes)
    n_units = 1500
    tokens = np.append(
        rng.integers(200, size=2_000_000), np.arange(210, n_units).repeat(5)
    )
    right = rng.permutation(tokens).repeat(1 + (rng.random(len(tokens)) < 0.02))
    left = np.roll(right, 1)
    exchange = Exchange(n_units, 1, n_classes)
    aggregated = word_classes._sum_by_key(
        [unpack(exchange.count(left, right)["parcel"][0].as_py(), 2)]
    )
    shard = exchange._lay_out(0, *aggregated).to_pylist()[0] | {"inbox": None}
    unit_bigrams = np.bincount(left * n_units + right, minlength=n_units**2).reshape(
        n_units, n_units
    )
    classes = exchange._first_classes(np.arange(n_units))
    class_bigrams = (
        np.eye(n_classes)[classes].T @ unit_bigrams @ np.eye(n_classes)[classes]
    )
    calls = []
    monkeypatch.setattr(
        word_classes, "gains", lambda *args: calls.append(1) or gains(*args)
    )
    actual = exchange._exchanged(shard, classes, class_bigrams)

    def update_counts(unit, sign):
        class_bigrams[classes[unit]] += sign * successors
        class_bigrams[:, classes[unit]] += sign * predecessors
        class_bigrams[classes[unit], classes[unit]] += sign * unit_bigrams[unit, unit]

    off_diagonal = unit_bigrams - np.diag(unit_bigrams.diagonal())
    for unit in np.unique(right)[1:]:
        successors, predecessors = (
            np.bincount(classes, matrix[unit], n_classes)
            for matrix in (off_diagonal, off_diagonal.T)
        )
        update_counts(unit, -1)
        classes[unit] = (
            1
            + gains(class_bigrams, successors, predecessors, unit_bigrams[unit, unit])[
                1:
            ].argmax()
        )
        update_counts(unit, 1)
    assert actual.tolist() == classes.tolist()
    assert len(calls) < n_units / 2


def test_exchange_recovers_parts_of_speech_in_toy_grammar(spark):
    rng = random.Random(1)
    pos_groups = [
        [f"{prefix}{n}" for n in range(20)] for prefix in ("the", "noun", "verb")
    ]
    texts = [
        " ".join(rng.choice(words) for words in pos_groups * 10) for _ in range(100)
    ]
    model = fit_class_model(make_text_df(spark, enumerate_texts(texts)), n_classes=8)
    classes_per_pos = [
        set(get_word_classes(model, words).values()) - {0} for words in pos_groups
    ]
    assert sum(map(len, classes_per_pos)) == len(set.union(*classes_per_pos))


def test_words_are_clustered_by_context_regardless_of_frequency_or_length(spark):
    # The synthetic words share a suffix. Filler text keeps each below a millionth of the corpus.
    nouns, verbs = ([f"{stem}ing", f"{stem * 20}ing"] for stem in ("noun", "verb"))
    texts = [f"the {noun} is" for noun in nouns] * 10 + [
        f"we {verb} it" for verb in verbs
    ] * 10
    texts += ["the cat is " * 20_000, "we see it " * 20_000] * 90
    model = fit_class_model(make_text_df(spark, enumerate_texts(texts)), passes=2)
    assert len(model.frequent.value.words) == 6

    grammatical = [f"the {noun} is" for noun in nouns] + [
        f"we {verb} it" for verb in verbs
    ]
    swapped = [f"the {verb} is" for verb in verbs] + [f"we {noun} it" for noun in nouns]
    scored = collect_by_key(
        model.score(make_text_df(spark, enumerate_texts(grammatical + swapped))),
        "doc_id",
    )
    assert all(scored[n]["score"] > scored[n + 4]["score"] + 1 for n in range(4))


def test_scores_match_reference_on_edge_cases(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(language_model, "_BROADCAST_SHARE", 0.003)
    monkeypatch.setattr(word_classes, "_SHARD_WORDS", 500)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "ONE one",
        *(generate_text(seed, 80) for seed in range(60)),
    ]
    docs_df = with_clashing_columns(
        make_text_df(spark, enumerate_texts(train_texts)), "word"
    )
    model = fit_class_model(docs_df, n_classes=6, passes=1)
    rows = enumerate_texts(
        [*EDGE_CASE_TEXTS, "unseen WORDS one", generate_text(99, 30_000)]
    )
    rows += [(3, "one"), (None, "ha")]
    scored = model.score(
        with_clashing_columns(make_text_df(spark, rows), "row", "score")
    ).collect()

    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    class_of = get_word_classes(
        model,
        [*counts, *(word for _, text in rows for word in reference_tokenize(text))],
    )
    transitions = Counter(
        pair
        for text in train_texts
        for pair in pairwise(map(class_of.get, [END_TOKEN, *reference_tokenize(text)]))
    )
    class_totals = Counter(map(class_of.get, counts.elements()))
    class_vocab_sizes = Counter(map(class_of.get, counts))

    def bigram_probability(prev_token, token):
        prev_class = class_of[prev_token]
        token_class = class_of[token]
        emission = (
            1
            if token is END_TOKEN
            else (counts[token] + 1)
            / (class_totals[token_class] + class_vocab_sizes[token_class] + 1)
        )
        return (
            (transitions[prev_class, token_class] + 1)
            / (class_totals[prev_class] + 6)
            * emission
        )

    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        score = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([END_TOKEN, *reference_tokenize(text)])
        )
        assert row[1:5] == expected_unigram_scores(counts, counts.total(), text)
        assert (row.score, row.perplexity) == pytest.approx(
            (score, 10 ** (-score / row.n_tokens))
        )


def test_handles_empty_input(spark):
    model = fit_class_model(make_text_df(spark, []), passes=1)
    (row,) = model.score(make_text_df(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert (
        row.perplexity == pytest.approx(64)
        and model.score(make_text_df(spark, [])).collect() == []
    )


def test_query_matches_reference_counts_and_beats_unigrams_on_held_out_text(
    spark, datasets
):
    docs = read_rows(datasets["sf0.01"], "documents")
    actual = collect_by_key(
        queries.language_model_scores(spark, datasets["sf0.01"]), "doc_id"
    )
    held_out_ids = {
        doc["doc_id"] for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 2
    }
    train_texts = [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids]
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    total = counts.total()
    for doc in docs:
        expected = (
            doc["doc_id"] in held_out_ids,
            *expected_unigram_scores(counts, total, doc["text"]),
        )
        assert tuple(actual[doc["doc_id"]].values())[1:6] == expected
    beats_baseline = [
        actual[doc_id]["score"] > actual[doc_id]["base_score"]
        for doc_id in held_out_ids
    ]
    assert sum(beats_baseline) >= 0.95 * len(beats_baseline)
