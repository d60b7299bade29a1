"""Score documents for toxicity with a weighted lexicon.

Texts and terms are normalized with `fold`, so matching ignores case, accents, homoglyphs and
leetspeak. An Aho-Corasick automaton then finds all terms and exception phrases in one pass. The
score is a logistic function of the weighted match count per hundred words.

A term is a word, a phrase, or a stem such as `idiot*`. The default lexicon is a short general
list. `fit_lexicon` learns additional terms from labelled documents and fits all weights.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.frames import (
    LABEL,
    TEXT,
    annotate,
    broadcast_if_small,
    sample_labelled_docs,
    settle,
)
from docferry.llm.tokens import Tokens, hash_ngrams, hash_pairs
from docferry.workspace import scratch_scope

# Common English insults and threats, and harmless phrases that contain one of them.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "jerk",
    "kill yourself",
    "loser*",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
)
HARMLESS_PHRASES = (
    "bastard sword",
    "clean and jerk",
    "idiot light",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "losers bracket",
    "pond scum",
    "shut up shop",
    "soap scum",
    "trash bag",
    "trash can",
    "winners and losers",
)

# Maps each letter to its Cyrillic, Greek, Latin and digit homoglyphs. Since 1 can represent
# either i or l, those two letters are normalized to the same character.
HOMOGLYPHS = {
    "a": "аαɑ4",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһΗ",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "пηΝ",
    "o": "оοø0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
}
_SYMBOLS_FOR_LETTERS = {"$": "s", "@": "a", "!": "i"}

_STEM_LENGTHS = (4, 5, 6, 7)
_LONGEST_TERM = 40
# Smoothing added to every word count, so a single match cannot saturate a short text's score.
_EXTRA_WORDS = 100
# Critical value of the G-test at a significance level of 0.001.
_MIN_EVIDENCE = 10.83
# MinHash signature length and shingle size in words, for near-duplicate detection.
_N_MIN_HASHES, _SHINGLE_WORDS = 15, 3

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Matches a symbol between letters or a leading dollar sign. Other symbols count as punctuation.
_SYMBOL_IN_WORD = re.compile(r"[$@!](?<=\w[$@!]|[^\w]\$)(?=\$?\w)")


class _LazyFoldingTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        decomposed = "".join(
            _HOMOGLYPH_TO_LETTER.get(c, c)
            for c in unicodedata.normalize("NFKD", chr(codepoint))
        )
        base_chars = (
            c
            for c in decomposed.casefold()
            if unicodedata.category(c) not in ("Mn", "Mc", "Cf")
        )
        self[codepoint] = "".join(
            _HOMOGLYPH_TO_LETTER.get(c, c) if c.isalnum() else " " for c in base_chars
        )
        return self[codepoint]


_FOLDING_TABLE = _LazyFoldingTable()


def fold(text: str) -> str:
    """Normalize case, accents, homoglyphs and leetspeak, and join the words with single spaces."""
    substituted = _SYMBOL_IN_WORD.sub(
        lambda match: _SYMBOLS_FOR_LETTERS[match[0]], f" {text}"
    )
    return " ".join(substituted.translate(_FOLDING_TABLE).split())


def _fold_texts(texts: pa.Array) -> list[str]:
    return [fold(text.decode(errors="replace")) for text in texts.to_pylist()]


def _pattern(term: str) -> str:
    return f" {fold(term)}" if term.endswith("*") else f" {fold(term)} "


def _logistic(logit):
    return (1 + np.tanh(logit / 2)) / 2


@dataclass(frozen=True)
class Lexicon:
    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = HARMLESS_PHRASES

    def matcher(self) -> Callable[[str], dict[str, float]]:
        """Build a function that maps normalized text to each term's rate per hundred words."""
        automaton = ahocorasick.Automaton()
        entries = [
            *zip(self.weights, self.weights),
            *((text, None) for text in self.exceptions),
        ]
        for text, term in entries:
            if fold(text):
                automaton.add_word(_pattern(text), (len(_pattern(text)), term))
        automaton.make_automaton()

        def compute_rates(normalized: str) -> dict[str, float]:
            matches = list(automaton.iter(f" {normalized} ")) if len(automaton) else []
            exception_ends = {
                position: end
                for end, (length, term) in matches
                if term is None
                for position in range(end - length, end)
            }
            counts = Counter(
                term
                for end, (length, term) in matches
                if end > exception_ends.get(end - length, -1)
            )
            length_norm = (normalized.count(" ") + 1 + _EXTRA_WORDS) / 100
            return {term: count / length_norm for term, count in counts.items()}

        return compute_rates

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and the matched `terms`.

        All rows, including duplicates, and all other columns are preserved. Existing columns with
        these names are overwritten. Null or empty text scores the same as text with no matches,
        and long text is not truncated. Does not trigger a shuffle.
        """
        compute_rates = self.matcher()

        def score_batch(texts: pa.Array) -> dict:
            term_rates = [
                compute_rates(normalized) for normalized in _fold_texts(texts)
            ]
            totals = [
                math.fsum(self.weights[t] * rate for t, rate in rates.items())
                for rates in term_rates
            ]
            scores = _logistic(self.bias + np.array(totals))
            predicted = (scores >= 0.5).astype(np.int32)
            return {
                "score": scores,
                "predicted": predicted,
                "terms": list(map(sorted, term_rates)),
            }

        return annotate(
            docs, score_batch, "score double, predicted int, terms array<string>"
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `score` classifies as non-toxic, with their columns unchanged."""
        scored = self.score(docs.select(TEXT, F.struct("*").alias("row")))
        return scored.filter("predicted = 0").select("row.*")


GENERAL_LEXICON = Lexicon(dict.fromkeys(INSULTS, 7.0))


def _min_hashes(texts: pa.Array) -> dict:
    """Compute each text's MinHash signature. A text below the shingle size forms one shingle."""
    tokens = Tokens(texts)
    seeds = np.arange(_N_MIN_HASHES)[:, None]
    signatures = []
    for word_hashes in np.split(tokens.hashes, tokens.first[1:])[:-1]:
        shingles = hash_ngrams(word_hashes, min(_SHINGLE_WORDS, len(word_hashes)))
        signatures.append(
            hash_pairs(seeds, shingles).min(axis=1, initial=2**64 - 1).view(np.int64)
        )
    return {"hashes": signatures}


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a `weight` column that sums to about 1 per cluster of same-label near-duplicates.

    An example's cluster size is estimated as the median size of its MinHash buckets.
    """
    signatures = annotate(examples, _min_hashes, "hashes array<long>")
    # The arrays are never empty, but a plain explode would hash every text twice to filter out
    # empty ones. That starts a second Python worker per task, which holds memory in all later jobs.
    min_hashes = signatures.select(
        "example", LABEL, F.explode_outer("hashes").alias("hash")
    )
    min_hashes = settle(min_hashes, "hashes")
    shared_buckets = broadcast_if_small(
        min_hashes.groupBy(LABEL, "hash").count().filter("count > 1")
    )
    bucket_sizes = min_hashes.join(shared_buckets, [LABEL, "hash"], "left").fillna(
        {"count": 1}
    )
    weights = bucket_sizes.groupBy("example").agg(
        (1 / F.median("count")).alias("weight")
    )
    return examples.join(broadcast_if_small(settle(weights, "weights")), "example")


def _term_occurrences(examples: DataFrame) -> DataFrame:
    """Explode each example into one `term` row per distinct word and per stem of that word."""
    word = F.col("word")
    words = F.explode(F.array_distinct(F.split(TEXT, " "))).alias("word")
    word_rows = examples.select("weight", LABEL, words)
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms = F.array(F.when(F.length(word).between(1, _LONGEST_TERM), word), *stems)
    return word_rows.select("weight", LABEL, F.explode(terms).alias("term")).dropna(
        subset="term"
    )


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    """Return terms significantly associated with the toxic label, by descending G statistic."""
    # Decimal sums are independent of row order, which keeps the term ranking deterministic.
    weight = F.col("weight").cast("decimal(13, 12)")
    aggregations = [
        F.sum(weight * F.col(LABEL)).cast("double").alias("toxic"),
        F.sum(weight).cast("double").alias("n"),
    ]
    toxic_fraction = (
        examples.agg(*aggregations).select(F.col("toxic") / F.col("n")).first()[0]
    )
    if toxic_fraction in (None, 0, 1):
        return []

    def g_test_component(observed: Column, class_prior: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("n") * class_prior))
        ).otherwise(0)

    toxic = F.col("toxic")
    clean = F.col("n") - F.col("toxic")
    term_counts = _term_occurrences(examples).groupBy("term").agg(*aggregations)
    g_statistic = 2 * (
        g_test_component(toxic, toxic_fraction)
        + g_test_component(clean, 1 - toxic_fraction)
    )
    candidates = term_counts.filter(
        toxic / toxic_fraction > 3 * clean / (1 - toxic_fraction)
    )
    candidates = candidates.select(g_statistic.alias("evidence"), "term")
    significant = candidates.filter(F.col("evidence") >= _MIN_EVIDENCE).collect()
    return [row.term for row in sorted(significant, reverse=True)]


def _fit_weights(examples: pa.Table, start: Lexicon, l1: float, l2: float) -> Lexicon:
    """Fit a logistic regression with non-negative term weights by coordinate descent.

    `l2` regularizes each weight toward its value in `start`. `l1` prunes uninformative new terms.
    """
    labels = examples[LABEL].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    features = {term: ([], []) for term in start.weights}
    for row, term_rates in enumerate(examples["rates"].to_pylist()):
        for term, rate in term_rates:
            features[term][0].append(row)
            features[term][1].append(rate)
    features = {
        term: (np.array(rows, int), np.array(x)) for term, (rows, x) in features.items()
    }
    features[None] = np.arange(len(labels)), np.ones(len(labels))
    priors = {**start.weights, None: start.bias}

    weights = dict(priors)
    logits = np.zeros(len(labels))
    for term, (rows, x) in features.items():
        logits[rows] += weights[term] * x
    for _ in range(60):
        for term, (rows, x) in features.items():
            probs = _logistic(logits[rows])
            weighted_x = x * sample_weights[rows]
            gradient = weighted_x @ (probs - labels[rows]) + l2 * (
                weights[term] - priors[term]
            )
            gradient += l1 * (priors[term] == 0)
            step = min(
                1, max(-1, -gradient / (weighted_x @ (x * probs * (1 - probs)) + l2))
            )
            step = step if term is None else max(step, -weights[term])
            weights[term] += step
            logits[rows] += step * x
    bias = weights.pop(None)
    return Lexicon(
        {t: float(w) for t, w in weights.items() if w > 0}, bias, start.exceptions
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = GENERAL_LEXICON,
    max_examples: int = 40_000,
    l1: float = 0.2,
    l2: float = 0.02,
) -> Lexicon:
    """Extend a lexicon and refit its weights on the documents in `labels` (`doc_id`, `label`).

    Samples at most `max_examples` labelled ids with `sample_labelled_docs`, then deduplicates on
    normalized text and label. Near-duplicates share one example's weight so they cannot dominate
    the fit. If there are no examples, the result equals `start`.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_docs(docs, labels, max_examples).select(TEXT, LABEL)
        normalized = annotate(
            sample, lambda texts: {TEXT: _fold_texts(texts)}, f"{TEXT} string"
        )
        deduplicated = normalized.distinct().withColumn(
            "example", F.xxhash64(TEXT, LABEL)
        )
        examples = _with_sample_weights(settle(deduplicated, "examples"))

        existing_patterns = set(map(_pattern, start.weights))
        new_terms = [
            t
            for t in _select_candidate_terms(examples)
            if _pattern(t) not in existing_patterns
        ]
        extended = Lexicon(
            {**start.weights, **dict.fromkeys(new_terms, 0)},
            start.bias,
            start.exceptions,
        )
        compute_rates = extended.matcher()
        featurized = annotate(
            examples,
            lambda texts: {
                "rates": [compute_rates(text.decode()) for text in texts.to_pylist()]
            },
            "rates map<string, double>",
        )
        training_data = featurized.select("example", LABEL, "weight", "rates").toArrow()
    return _fit_weights(training_data.sort_by("example"), extended, l1, l2)
