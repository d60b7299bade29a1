"""Byte-level BPE with a finite-state transducer encoder and a streaming decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
An automaton can therefore scan bytes left to right, hypothesize token boundaries, and prune any
hypothesis with an invalid pair. `Transducer` is the deterministic form of that automaton.
"""

from __future__ import annotations

import base64
import codecs
import marshal
import math
from array import array
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.frames import annotate
from docferry.llm.tokens import flatten_binary_array, lengths_to_offsets
from docferry.workspace import ship_package

# Standard pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DECODE_CHUNK_SIZE = 1 << 16
# The latest marshal version in which equal values always serialize to identical bytes.
_WITHOUT_REFERENCES = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its id per line."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class MergeRules:
    """BPE merge rules derived from a rank table. Lower ranks are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.prefixes = {token[:end] for token in ranks for end in range(1, len(token))}
        self._merged: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            parts = self._split(token)
            self._merged[parts], self._parts[ranks[token]] = ranks[token], parts

    def _split(self, token: bytes) -> tuple[int, int]:
        """Return the pair of token ids that lower-ranked merges produce from this token's bytes."""
        for split_idx in range(1, len(token)):
            parts = token[:split_idx], token[split_idx:]
            if all(
                len(part) == 1 or self.ranks.get(part) in self._parts for part in parts
            ):
                left, right = map(self.ranks.get, parts)
                if self.may_follow(left, right):
                    return left, right
        raise ValueError(f"no merge of earlier tokens gives {token!r}")

    def may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens are the BPE encoding of their concatenated bytes.

        Undoes the merges on both sides of the token boundary in reverse order, checking for a rule
        that would have merged across it earlier. Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            left_rank = left if left in self._parts else -1
            if right in self._parts and right >= left_rank:
                rank_limit = right + 1
                right = self._parts[right][0]
            elif left_rank >= 0:
                rank_limit, left = left, self._parts[left][1]
            else:
                return True
        return False


# A candidate tokenization: its complete but not yet emitted tokens, and the pending bytes.
Hypothesis = tuple[tuple[int, ...], bytes]


class _ValueIndexer(list):
    """Assigns sequential indices to distinct values in insertion order."""

    def __init__(self) -> None:
        self._numbers: dict = {}

    def number(self, value: Hashable) -> int:
        if self._numbers.setdefault(value, len(self)) == len(self):
            self.append(value)
        return self._numbers[value]


class Transducer(dict):
    """Maps a piece of text to its token ids, packed as 32-bit integers.

    A state is the set of active hypotheses. A transition consumes one byte and emits the tokens
    that all hypotheses agree on. A hypothesis is pruned once its pending bytes are not a prefix of
    any token, so lookahead is bounded by the vocabulary regardless of input length. States and
    transitions are built lazily. Their cache and the cache of encoded pieces are cleared at
    `capacity`. To save memory, states are marshalled and transitions are stored as single integers.
    """

    def __init__(self, merges: MergeRules, capacity: int = 400_000):
        self.merges, self.capacity = merges, capacity
        self._reset()

    def _reset(self) -> None:
        self._states, self._outputs = _ValueIndexer(), _ValueIndexer()
        self._states.number(marshal.dumps([((), b"")], _WITHOUT_REFERENCES))
        self._transitions: dict[int, int] = {}

    def _advance(self, hypotheses: Sequence[Hypothesis], byte: int) -> list[Hypothesis]:
        """Advance the hypotheses by one byte. Only the last one returned has no pending bytes."""
        active, completed = [], None
        for tokens, pending in hypotheses:
            pending += bytes([byte])
            if pending in self.merges.prefixes:
                active.append((tokens, pending))
            if (
                completed is None
                and (token := self.merges.ranks.get(pending)) is not None
            ):
                if not tokens or self.merges.may_follow(tokens[-1], token):
                    completed = (*tokens, token)
        return [*active, (completed, b"")]

    def _build(self, state: int, byte: int) -> int:
        """Build a transition: the target state in the low 32 bits, the output index above them."""
        hypotheses, output = self._advance(marshal.loads(self._states[state]), byte), ()
        while (head := hypotheses[0][0][:1]) and all(
            ids[:1] == head for ids, _ in hypotheses
        ):
            hypotheses, output = [
                (ids[1:], pending) for ids, pending in hypotheses
            ], output + head
        if is_full := len(self._transitions) >= self.capacity:
            self._reset()
        target = self._states.number(marshal.dumps(hypotheses, _WITHOUT_REFERENCES))
        transition = self._outputs.number(output) << 32 | target
        if not is_full:
            self._transitions[state << 8 | byte] = transition
        return transition

    def run(self, data: Iterable[int]) -> Iterator[int]:
        """Encode a byte stream, yielding each token id as soon as it is unambiguous."""
        state = 0
        for byte in data:
            transition = self._transitions.get(state << 8 | byte) or self._build(
                state, byte
            )
            state = transition & 0xFFFFFFFF
            if output := self._outputs[transition >> 32]:
                yield from output
        yield from marshal.loads(self._states[state])[-1][0]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.capacity:
            self.clear()
        packed = self[piece] = array("i", self.run(piece.encode())).tobytes()
        return packed


def build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table. Unused ids and the maximum id + 1 map to U+FFFD."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)])


def decode_stream(
    chunks: Iterable[Sequence[int]], decode_table: pa.Array
) -> Iterator[str]:
    """Yield the decoded text for each chunk of token ids, then flush the decoder.

    A token may end mid-character, so an incremental UTF-8 decoder buffers incomplete sequences
    until the rest arrives. Unknown ids and invalid UTF-8 are replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    unk_id = len(decode_table) - 1
    for chunk in chunks:
        ids = np.asarray(chunk, np.int64)
        data, _ = flatten_binary_array(
            decode_table.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        yield decoder.decode(data.tobytes())
    yield decoder.decode(b"", final=True)


def _decode_batch(id_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for ids in np.split(
        id_lists.flatten().fill_null(-1).to_numpy(), np.cumsum(lengths)
    )[:-1]:
        chunks = (
            ids[i : i + _DECODE_CHUNK_SIZE]
            for i in range(0, len(ids), _DECODE_CHUNK_SIZE)
        )
        texts.append("".join(decode_stream(chunks, decode_table)).encode())
    return pa.array(texts, pa.string())


class Tokenizer:
    """Encodes and decodes columns using a rank file that only the driver needs to read.

    The compiled rules are broadcast and scale with the vocabulary size. Each Python worker extends
    its own transducer and reuses it across tasks. No shuffle is required.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        ship_package(spark)
        ranks = read_ranks(ranks_path)
        self._transducer = spark.sparkContext.broadcast(Transducer(MergeRules(ranks)))
        self._spelled = spark.sparkContext.broadcast(build_decode_table(ranks))
        self._pattern = regex.compile(pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `token_ids` column. Special tokens are treated as ordinary text.

        All rows, including duplicates, and all other columns are preserved. Null or empty text
        yields no tokens. Text is never truncated and is encoded in linear time, even if it is a
        single long word.
        """
        return annotate(
            docs, lambda texts: {"token_ids": self._ids(texts)}, "token_ids array<int>"
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token id arrays with `decode_stream`. A null array decodes to an empty string."""
        decode_table = self._spelled

        @F.arrow_udf("string")
        def decode_lists(id_lists: pa.Array) -> pa.Array:
            return _decode_batch(id_lists, decode_table.value)

        return decode_lists(token_ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like `encode`, but also add the `decoded` text, computed in the same Python worker."""

        def encode_and_decode(texts: pa.Array) -> dict:
            ids = self._ids(texts)
            return {
                "token_ids": ids,
                "decoded": _decode_batch(ids, self._spelled.value),
            }

        return annotate(docs, encode_and_decode, "token_ids array<int>, decoded string")

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        encode_piece = self._transducer.value.__getitem__
        pretokenize = partial(self._pattern.findall, concurrent=False)
        packed = [
            b"".join(map(encode_piece, pretokenize(text.decode(errors="replace"))))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64) // 4
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )
