"""Detect credentials in text using regex patterns and randomness tests.

Three patterns match assignments such as `token = "..."`, access keys and long hex strings. Any
other long run of key characters is a *candidate* and is evaluated in three steps:

1. Infer its encoding as the smallest known alphabet that contains all of its characters.
2. Run randomness tests (chi-squared uniformity, runs and serial correlation) and reject it if it is
   clearly non-random over that alphabet.
3. Short words can pass these tests by chance, so compute the probability that natural text of the
   same length would look as uniform. The Benjamini-Hochberg procedure then selects a cutoff for
   each encoding and length band from corpus-wide counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.llm.frames import TEXT, annotate

# Secret kind -> (regex, minimum length). The secret is the last capture group, or the full match
# if the regex has no groups.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
MASK = "[SECRET]"

# Alphabets of common encodings, in ascending order of size.
ENCODINGS = {
    "decimal": digits,
    "base16": digits + "abcdef",
    "base16_upper": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64_url": ascii_uppercase + ascii_lowercase + digits + "-_",
    "mixed": ascii_uppercase + ascii_lowercase + digits + "+/-_",
}

# Map each character to the first member of its class: digits, uppercase letters, lowercase
# consonants or lowercase vowels.
_SYMBOL_POOLS = {
    ord(character): pool[0]
    for pool in (digits, ascii_uppercase, "bcdfghjklmnpqrstvwxyz", "aeiou")
    for character in pool
}
# Index of coincidence of English text, and its ratio to that of uniformly random letters.
_TEXT_COINCIDENCE, _TEXT_EXCESS = 0.066, 1.72
# P-values are quantized on a log scale: evidence e means p <= 10 ** (-e / 10).
_STEPS_PER_DECADE, _MOST_EVIDENCE = 10, 300
_BANDS_PER_DOUBLING = 4

Cutoffs = dict[tuple[str, int], int]


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    encoding: str
    band: int
    evidence: int
    start: int
    end: int


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _chi_squared_z(statistic: float, dof: float) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)


def _poisson_at_most(count: int, mean: float) -> float:
    return _normal_tail(_chi_squared_z(2 * mean, 2 * count + 2)) if count >= 0 else 0.0


def _count_equal_pairs(token: str) -> int:
    """Count pairs of equal symbols.

    The count is approximately Poisson distributed, and the chi-squared statistic is linear in it.
    """
    return sum(math.comb(count, 2) for count in Counter(token).values())


def uniformity_test(token: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared test that symbols are uniform over the alphabet."""
    return 1 - _poisson_at_most(
        _count_equal_pairs(token) - 1, math.comb(len(token), 2) / len(alphabet)
    )


def pooled_uniformity_test(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value over character classes, for more power on short tokens."""
    observed = Counter(token.translate(_SYMBOL_POOLS))
    sizes = Counter(alphabet.translate(_SYMBOL_POOLS))
    if len(sizes) < 2:
        return 1.0
    expected = {pool: len(token) * size / len(alphabet) for pool, size in sizes.items()}
    statistic = sum(
        (observed[pool] - count) ** 2 / count for pool, count in expected.items()
    )
    return _normal_tail(_chi_squared_z(statistic, len(sizes) - 1))


def runs_test(symbols: Sequence[int], alphabet_size: int) -> float:
    """Return the p-value of a Wald-Wolfowitz runs test on the alphabet's lower and upper halves."""
    in_upper_half = [2 * symbol >= alphabet_size for symbol in symbols]
    n = len(in_upper_half)
    mixed_pairs = 2 * in_upper_half.count(True) * in_upper_half.count(False)
    if not mixed_pairs:
        return 2.0 ** (1 - n)
    runs = 1 + sum(left != right for left, right in pairwise(in_upper_half))
    variance = mixed_pairs * (mixed_pairs - n) / (n**2 * (n - 1))
    return 2 * _normal_tail(abs(runs - 1 - mixed_pairs / n) / math.sqrt(variance))


def serial_test(symbols: Sequence[int]) -> float:
    """Return the p-value of a lag-1 serial correlation test."""
    n = len(symbols)
    mean = sum(symbols) / len(symbols)
    sum_sq = sum((symbol - mean) ** 2 for symbol in symbols)
    if not sum_sq:
        return 0.0
    correlation = (
        sum((left - mean) * (right - mean) for left, right in pairwise(symbols))
        / sum_sq
    )
    return 2 * _normal_tail(abs(correlation + 1 / n) * math.sqrt(n))


def run_randomness_tests(token: str, alphabet: str) -> float:
    """Return the minimum p-value across all tests, Sidak-corrected for multiple comparisons."""
    symbols = [alphabet.index(character) for character in token]
    p_values = (
        uniformity_test(token, alphabet),
        pooled_uniformity_test(token, alphabet),
        runs_test(symbols, len(alphabet)),
        serial_test(symbols),
    )
    return 1 - (1 - min(p_values)) ** len(p_values)


def natural_text_probability(token: str, alphabet: str) -> float:
    """Return the probability of a chi-squared statistic this low in natural text of this length."""
    expected = math.comb(len(token), 2) * max(
        _TEXT_COINCIDENCE, _TEXT_EXCESS / len(alphabet)
    )
    return _poisson_at_most(_count_equal_pairs(token), expected)


def infer_encoding(token: str) -> str:
    characters = set(token)
    return next(
        name for name, alphabet in ENCODINGS.items() if characters.issubset(alphabet)
    )


def _score_candidate(match: re.Match, significance: float) -> Candidate:
    token, evidence = match[0], 0
    encoding = infer_encoding(token)
    if run_randomness_tests(token, ENCODINGS[encoding]) >= significance:
        p_value = max(natural_text_probability(token, ENCODINGS[encoding]), 1e-300)
        evidence = min(int(-_STEPS_PER_DECADE * math.log10(p_value)), _MOST_EVIDENCE)
    band = int(_BANDS_PER_DOUBLING * math.log2(len(token)))
    return Candidate(encoding, band, evidence, *match.span())


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering texts with Arrow's faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py().decode(errors="replace")):
            yield row, match


def _find_candidates(texts: pa.Array, significance: float) -> list[list[Candidate]]:
    candidates_by_row = [[] for _ in range(len(texts))]
    for row, match in _find_matches(texts, CANDIDATE):
        candidates_by_row[row].append(_score_candidate(match, significance))
    return candidates_by_row


def _find_secrets(
    texts: pa.Array, cutoffs: Cutoffs, significance: float, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    pattern_spans = set()
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, match in _find_matches(texts, pattern):
            start, end = match.span(match.re.groups)
            if end - start >= min_length:
                spans_by_row[row].append(
                    Span(kind, match.start() if whole_matches else start, end)
                )
                pattern_spans.add((row, start, end))
    for row, (spans, candidates) in enumerate(
        zip(spans_by_row, _find_candidates(texts, significance))
    ):
        for encoding, band, evidence, start, end in candidates:
            is_secret = evidence >= cutoffs.get((encoding, band), math.inf)
            if is_secret and (row, start, end) not in pattern_spans:
                spans.append(Span("random", start, end))
        spans.sort(key=lambda span: span.start)
    return spans_by_row


def fit_cutoffs(
    docs: DataFrame, false_discovery_rate: float, significance: float
) -> Cutoffs:
    """Compute the minimum evidence needed to flag a secret, per encoding and length band.

    Groups with no passing candidates are omitted. Only a histogram of the candidates is shuffled,
    and its size is independent of the corpus size.
    """
    annotated = annotate(
        docs.select(TEXT),
        lambda texts: {"found": _find_candidates(texts, significance)},
        "found array<struct<encoding: string, band: int, evidence: int, start: int, end: int>>",
    )
    # Use inline_outer: with inline, Spark would rerun the search to filter out empty arrays.
    candidates = annotated.select(F.inline_outer("found")).dropna()
    histogram = candidates.groupBy("encoding", "band", "evidence").count()
    band_window = Window.partitionBy("encoding", "band")
    rank = F.sum("count").over(band_window.orderBy(F.desc("evidence")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(band_window)
    p_value = F.pow(10, -F.col("evidence") / _STEPS_PER_DECADE)
    significant = histogram.withColumn("passes", p_value <= critical_value).filter(
        "passes"
    )
    cutoffs = significant.groupBy("encoding", "band").agg(F.min("evidence")).collect()
    return {(encoding, band): evidence for encoding, band, evidence in cutoffs}


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    significance: float = 0.001,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`, an array of (`kind`, `start`, `end`) spans in code points, sorted by start.

    `kind` is a key of `PATTERNS`, whose order breaks ties on start, or `random` for secrets found
    only by the randomness tests. Spans may overlap. The tests reject truly random strings at a rate
    of about `significance`. An assignment's span covers only its value, or starts at its name if
    `whole_matches` is set. Texts are read twice and never shuffled.

    Preserves all rows, including duplicates, and all other columns. Null and empty texts have no
    secrets, long texts are not truncated, and an existing `secrets` column is overwritten.
    """
    cutoffs = fit_cutoffs(docs, false_discovery_rate, significance)
    return annotate(
        docs,
        lambda texts: {
            "secrets": _find_secrets(texts, cutoffs, significance, whole_matches)
        },
        "secrets array<struct<kind: string, start: int, end: int>>",
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    false_discovery_rate: float = 0.01,
    significance: float = 0.001,
) -> DataFrame:
    """Replace the secrets that `scan_secrets` detects with `mask`, merging overlapping spans.

    Preserves all rows and other columns. Null texts remain null.
    """
    cutoffs = fit_cutoffs(docs, false_discovery_rate, significance)

    def redact(texts: pa.Array, null_flags: pa.Array) -> dict:
        rows = zip(
            texts.to_pylist(),
            _find_secrets(texts, cutoffs, significance),
            null_flags.to_pylist(),
        )
        return {
            TEXT: [
                (
                    None
                    if is_null
                    else _mask_spans(text.decode(errors="replace"), spans, mask)
                )
                for text, spans, is_null in rows
            ]
        }

    return annotate(docs, redact, f"{TEXT} string", F.col(TEXT).isNull())
