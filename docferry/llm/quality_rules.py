"""Filter documents using two heuristic rules and their similarity to a trusted corpus.

Texts are tokenized into words and punctuation runs. Unigrams and bigrams are hashed into a fixed
number of buckets, giving one multinomial for the trusted documents and one for the full corpus. A
document's score is its mean log-likelihood ratio per n-gram between the two (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). Selection uses a threshold instead
of random sampling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.frames import annotate, blocks, sum_arrays, text_or_empty
from docferry.llm.text_statistics import count_statistics
from docferry.llm.tokens import BY_SPACE_AND_PUNCTUATION, Tokens, hash_ngrams

NGRAM_LENGTHS = (1, 2)


def _ngrams(tokens: Tokens, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start token indices and hash buckets of all n-grams, one length at a time."""
    for n in NGRAM_LENGTHS:
        starts = tokens.window_starts(n)
        hashes = hash_ngrams(tokens.hashes, n)[starts]
        yield starts, (hashes % np.uint64(n_buckets)).astype(np.int64)


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the corpus's n-grams per hash bucket. Shuffles only one row per task and bucket."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(n_buckets)
        for rows in blocks(batch[0]):
            for _, buckets in _ngrams(
                Tokens(batch[0][rows], BY_SPACE_AND_PUNCTUATION), n_buckets
            ):
                counts += np.bincount(buckets, minlength=n_buckets)
        return counts

    return sum_arrays(
        docs.select(text_or_empty().cast("binary").alias("text")),
        count_batch,
        (n_buckets,),
    )


def compute_log_ratios(
    trusted_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    """Return log(trusted probability / raw probability) for each bucket.

    Trusted counts are smoothed toward the raw distribution, so log ratios are near zero for a small
    trusted corpus and zero for an empty one.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    trusted_probs = (trusted_counts + len(raw_counts) * raw_probs) / (
        trusted_counts.sum() + len(raw_counts)
    )
    return np.log(trusted_probs / raw_probs)


def apply_quality_rules(
    docs: DataFrame,
    trusted_docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.25,
    n_buckets: int = 10_000,
) -> DataFrame:
    """Add counts from `count_statistics`, `log_ratio`, and the `base_failed` and `kept` flags.

    `base_failed` flags texts with too few words or too many words in repeated windows. Other texts
    are kept if their `log_ratio`, in nats per n-gram, is at least `min_log_ratio`. The default is
    negative so that nothing is dropped from a corpus of the same quality as `trusted_docs`.

    Preserves all rows and other columns, and counts every duplicate row. Null texts are treated as
    empty: they get zero counts and a zero log ratio, and fail. Long texts are not truncated. With
    no trusted text, only the two heuristic rules apply. Existing output columns are overwritten.
    """
    weights = compute_log_ratios(
        count_ngrams(trusted_docs, n_buckets), count_ngrams(docs, n_buckets)
    )

    def compute_metrics(texts: pa.Array) -> dict:
        tokens = Tokens(texts, BY_SPACE_AND_PUNCTUATION)
        log_ratio_sum = sum(
            tokens.sum_by_text(weights[buckets], starts)
            for starts, buckets in _ngrams(tokens, n_buckets)
        )
        n_ngrams = sum(np.maximum(tokens.counts - n + 1, 0) for n in NGRAM_LENGTHS)
        return count_statistics(texts) | {
            "log_ratio": log_ratio_sum / np.maximum(n_ngrams, 1)
        }

    docs_with_metrics = annotate(
        docs,
        compute_metrics,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        "log_ratio double",
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return docs_with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )
