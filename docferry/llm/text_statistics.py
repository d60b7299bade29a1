"""Exact full-text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from docferry.llm.tokens import BY_SPACE, Tokens, ranges_to_mask, factorize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_UTF8_START_BYTE = (np.arange(256) & 0xC0) != 0x80


def _flag_repeated_words(words: Tokens) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text."""
    starts = words.window_starts(REPEAT_WINDOW)
    window_ids = words.row[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids = factorize(
            window_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return ranges_to_mask(repeated_starts, repeated_starts + REPEAT_WINDOW, len(words))


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the following counts for each text in a block:

    - `n_words` and `word_chars`: words, and code points within words
    - `n_symbols`: characters in `SYMBOLS`
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words in three-word windows that occur more than once in the text
    - `byte_counts`: occurrences of each byte value
    """
    words = Tokens(texts)
    byte_counts = words.byte_counts()
    line_counts = np.array(
        [_line_counts(text) for text in texts.to_pylist()], np.int64
    ).reshape(-1, 2)
    return {
        "n_words": words.counts,
        "word_chars": byte_counts[:, _IS_UTF8_START_BYTE & (BY_SPACE > 0)].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_lines": line_counts[:, 0],
        "n_dup_lines": line_counts[:, 1],
        "n_repeat_words": words.sum_by_text(_flag_repeated_words(words)).astype(
            np.int64
        ),
        "byte_counts": byte_counts,
    }
