"""Find repeated paths in the De Bruijn graph of a corpus.

Each k-word window is an edge from the node of its first k - 1 words to the node of its last k - 1.
Nodes are hashes, so a path is only a candidate duplicate passage and must be verified.

Identical edges are shuffled into groups of bounded size. Each task forwards only its first
occurrence of an edge and routes its local duplicates to a separate group, so frequent phrases
cannot cause skew. Every occurrence except the first is therefore grouped with an earlier one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.llm.frames import ID, blocks, prepare_workers, text_or_empty
from docferry.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    to_record_batch,
    group_by_destination,
    pack,
    partition_by_destination,
    unpack,
)
from docferry.llm.tokens import (
    Tokens,
    hash_ngrams,
    hash_pairs,
    factorize,
    lengths_to_offsets,
)

# Target bytes of input text per shuffle group.
_GROUP_BYTES = 8 << 20

_EDGE_SCHEMA = (
    "from_node long, to_node long, colour long, source long, at int,"
    "copy_docs array<long>, copy_starts array<int>"
)


@dataclass(frozen=True)
class ShuffleConfig:
    """Hashing and routing settings for windows. These affect performance, never results.

    Windows reach one of `fan_out ** hops` groups in `hops` shuffles, each of which determines one
    digit of the group id. A small fan-out keeps packed blocks large regardless of the group count.
    """

    node_bits: int
    fan_out: int
    hops: int

    @classmethod
    def for_corpus(
        cls, n_bytes: int, min_groups: int, max_fan_out: int = 1024
    ) -> ShuffleConfig:
        """Return a config in which about one window in a million has a hash collision."""
        n_groups = max(n_bytes / _GROUP_BYTES, min_groups, 2)
        hops = math.ceil(math.log(n_groups, max_fan_out))
        node_bits = min(32, math.ceil((n_bytes.bit_length() + 18) / 2))
        return cls(node_bits, math.ceil(n_groups ** (1 / hops)), hops)


def _extract_windows(
    texts: pa.Array, doc_ids: np.ndarray, k: int, node_bits: int
) -> np.ndarray:
    """Return a three-row array of each window's edge, document id and starting word offset."""
    tokens = Tokens(texts)
    starts = tokens.window_starts(k)
    nodes = hash_ngrams(tokens.hashes, k - 1) >> np.uint64(64 - node_bits)
    edges = nodes[starts] << np.uint64(32) | nodes[starts + 1]
    rows = tokens.row[starts]
    return np.stack([edges.view(np.int64), doc_ids[rows], starts - tokens.first[rows]])


def _pack_windows(windows: np.ndarray) -> bytes:
    edges, doc_ids, starts = windows
    return pack(np.stack([edges, np.diff(doc_ids, prepend=0), starts]))


def _unpack_windows(group: pa.Table) -> np.ndarray:
    parts = [unpack(block, 3) for block in group["parcel"].to_pylist()]
    for _, doc_ids, _ in parts:
        np.cumsum(doc_ids, out=doc_ids)
    return np.concatenate(parts, axis=1)


def _find_repeated_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return repeated windows' indices, sorted by edge and position, and a first-occurrence mask."""
    edges, doc_ids, starts = windows
    codes = factorize(edges)
    indices = np.flatnonzero(np.bincount(codes)[codes] > 1)
    indices = indices[np.lexsort((starts[indices], doc_ids[indices], codes[indices]))]
    return indices, np.diff(codes[indices], prepend=-1) != 0


def _hash31(*values: int) -> int:
    """Return a 31-bit hash of the given integers."""
    return xxhash.xxh3_64_intdigest(np.array(values)) >> 33


def _route_windows(
    windows: np.ndarray, group: int, hop: int, config: ShuffleConfig
) -> pa.RecordBatch:
    """Route distinct edges to the next hop, and repeated ones to a group with a negative id.

    Destinations do not depend on window order, which may change when a task is retried.
    """
    repeated_idx, is_earliest = _find_repeated_windows(windows)
    distinct = np.delete(windows, repeated_idx[~is_earliest], axis=1)
    digits = hash_pairs(distinct[0], np.array([hop])) % np.uint64(config.fan_out)
    base = group * config.fan_out % config.fan_out**config.hops
    parts = partition_by_destination(digits.view(np.int64), distinct)
    packed_blocks = {base + digit: _pack_windows(part) for digit, part in parts.items()}
    if len(repeated_idx):
        packed_blocks[~_hash31(group, hop)] = _pack_windows(
            windows[:, np.sort(repeated_idx)]
        )
    return to_record_batch(packed_blocks)


def _shuffle_hop(
    packed_blocks: DataFrame, hop: int, config: ShuffleConfig
) -> DataFrame:
    def route_group(group: pa.Table) -> pa.Table:
        group_id = group["destination"][0].as_py()
        if group_id < 0:
            return group
        return pa.table(_route_windows(_unpack_windows(group), group_id, hop, config))

    return group_by_destination(packed_blocks).applyInArrow(
        route_group, PACKED_BLOCK_SCHEMA
    )


def _build_edge_table(group: pa.Table) -> pa.Table:
    windows = _unpack_windows(group)
    repeated_idx, is_earliest = _find_repeated_windows(windows)
    edges, doc_ids, starts = windows[:, repeated_idx]
    first_idx = np.flatnonzero(is_earliest)
    counts = np.diff(first_idx, append=len(repeated_idx))
    shifts = starts - np.repeat(starts[first_idx], counts)
    offsets = lengths_to_offsets(counts - 1).astype(np.int32)
    return pa.table(
        {
            "from_node": edges[first_idx] >> 32 & 0xFFFFFFFF,
            "to_node": edges[first_idx] & 0xFFFFFFFF,
            "colour": np.add.reduceat(hash_pairs(doc_ids, shifts + 1), first_idx).view(
                np.int64
            ),
            "source": doc_ids[first_idx],
            "at": starts[first_idx].astype(np.int32),
            "copy_docs": pa.ListArray.from_arrays(offsets, doc_ids[~is_earliest]),
            "copy_starts": pa.ListArray.from_arrays(
                offsets, starts[~is_earliest].astype(np.int32)
            ),
        }
    )


def find_repeated_edges(docs: DataFrame, k: int, config: ShuffleConfig) -> DataFrame:
    """Return repeated edges with their first occurrence (`source`, `at`) and later occurrences.

    `colour` is a hash of all these positions relative to the first. Ids must be non-null, and rows
    with the same id must have the same text.
    """
    prepare_workers(docs.sparkSession)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_blocks = (
            batch[rows] for batch in batches for rows in blocks(batch["text"])
        )
        for index, block in enumerate(text_blocks):
            windows = _extract_windows(
                block["text"], block[ID].to_numpy(), k, config.node_bits
            )
            yield _route_windows(
                windows, _hash31(TaskContext.get().partitionId(), index), 0, config
            )

    # Sort so that a retried task produces the same blocks.
    texts = docs.select(
        F.col(ID).cast("long"), text_or_empty().cast("binary").alias("text")
    )
    packed_blocks = texts.sortWithinPartitions(ID).mapInArrow(
        route_partition, PACKED_BLOCK_SCHEMA
    )
    for hop in range(1, config.hops):
        packed_blocks = _shuffle_hop(packed_blocks, hop, config)
    return group_by_destination(packed_blocks).applyInArrow(
        _build_edge_table, _EDGE_SCHEMA
    )


def compact_paths(edges: DataFrame, k: int) -> DataFrame:
    """Merge edges into maximal non-branching paths and return one row per path occurrence.

    Two edges are consecutive if they share a node and all their occurrences are one word apart,
    meaning that none enters or leaves between them. Only path endpoints are kept after the join.
    Since a path is contiguous in its source document, its endpoints can be paired in order.

    Columns: `path`, `doc_id`, the word range `start` to `end`, and `is_copy`.
    """
    outgoing = edges.withColumnRenamed("from_node", "node").drop("to_node")
    incoming = edges.select(
        F.col("to_node").alias("node"),
        "colour",
        "source",
        (F.col("at") + 1).alias("at"),
        F.lit(True).alias("arrives"),
    )
    is_first = F.isnull("arrives")
    is_last = F.isnull("copy_docs")
    nodes = outgoing.join(incoming, ["node", "colour", "source", "at"], "full")
    desc_window = Window.partitionBy("source", "colour").orderBy(F.desc("at"))
    n_edges = F.min(F.when(is_last, F.col("at"))).over(desc_window) - F.col("at")
    paths = (
        nodes.filter(is_first | is_last).withColumn("n_edges", n_edges).filter(is_first)
    )

    occurrences = F.arrays_zip(
        F.array_prepend("copy_docs", F.col("source")).alias(ID),
        F.array_prepend("copy_starts", F.col("at")).alias("start"),
    )
    return paths.select(
        "source", "at", "colour", "n_edges", F.inline(occurrences)
    ).select(
        F.xxhash64("source", "at", "colour").alias("path"),
        ID,
        "start",
        (F.col("start") + F.col("n_edges") + (k - 1)).alias("end"),
        ((F.col(ID) != F.col("source")) | (F.col("start") != F.col("at"))).alias(
            "is_copy"
        ),
    )
