"""Vectorized tokenization and n-gram hashing for batches of texts, backed by flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

WORD = r"[^\x20\x09-\x0D]+"

# Byte class lookup tables. A token is a maximal run of one class, and class 0 marks delimiters.
BY_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)
BY_SPACE_AND_PUNCTUATION = BY_SPACE + np.array(
    [byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)], np.uint8
)

# Constants from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of 64-bit integers."""
    mixed = first.view(np.uint64) * np.uint64(_GOLDEN) + second.view(np.uint64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of `n` consecutive values in O(log n) passes."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, with one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any [start, end) range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's byte buffer and zero-based offsets. Inverse of `to_binary_array`."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Tokens:
    """A tokenized batch of UTF-8 texts, with tokens indexed consecutively across all texts."""

    def __init__(self, texts: pa.Array, byte_classes: np.ndarray = BY_SPACE):
        self.data, self.text_offsets = flatten_binary_array(texts)
        classes = np.frombuffer(
            self.data.tobytes().translate(byte_classes.tobytes()), np.uint8
        )
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.text_offsets] = True
        self.in_token = classes > 0
        self.starts = np.flatnonzero(is_boundary[:-1] & self.in_token)
        self.ends = np.flatnonzero(is_boundary[1:] & self.in_token) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def row(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        tokens = to_binary_array(
            self.data[self.in_token], lengths_to_offsets(self.ends - self.starts)
        )
        return tokens.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct tokens in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each token in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)[self.codes]

    def window_starts(self, n: int) -> np.ndarray:
        """Return the start index of every `n`-token window that lies within a single text."""
        end_rows = self.row[n - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)

    def sum_by_text(
        self, values: np.ndarray, token_indices: np.ndarray | slice = slice(None)
    ):
        """Sum `values` per text, given one value for each selected token (all by default)."""
        return np.bincount(self.row[token_indices], values, len(self.counts))

    def byte_counts(self) -> np.ndarray:
        """Return a 256-bin histogram of byte values for each text."""
        texts = np.split(self.data, self.text_offsets[1:])[:-1]
        return np.array([np.bincount(text, minlength=256) for text in texts]).reshape(
            -1, 256
        )
