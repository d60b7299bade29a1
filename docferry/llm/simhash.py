"""Group near duplicates by the Hamming distance of their SimHash fingerprints.

The bits are split into d + 1 segments arranged in a ring. By the pigeonring principle (Qin and
Xiao, 2018), if two fingerprints differ in at most d bits, there is a start segment from which every
chain of l consecutive segments differs in at most l * d / (d + 1) bits. The chain's first segment
therefore matches exactly and its second differs in at most one bit, so these two form the bucket
key. Within a bucket, longer chains prune candidate pairs before the full distance is computed.

Exact duplicates collapse to one fingerprint. Oversized buckets are split recursively without losing
any matching pair, and each bucket emits only the edges needed to connect its matching members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, repeat
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from docferry.llm.frames import (
    ID,
    TEXT,
    annotate,
    broadcast_if_small,
    document_join_key,
    prepare_workers,
    settle,
)
from docferry.workspace import scratch_path, scratch_scope, write_and_reload

SEED = 42

# Number of slices in the chain's second segment. Each bucket key excludes one slice.
_SLICES = 4


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is
    a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return (
        np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits))
        .view(np.int64)
        .item()
    )


def _build_bitmask(bits: np.ndarray) -> int:
    return sum(1 << int(bit) for bit in bits) - ((63 in bits) << 64)


def _rotated_bit_segments(max_distance: int, start: int) -> list[np.ndarray]:
    """Return the bit positions of each segment, rotated so that segment `start` comes first."""
    segments = np.array_split(np.arange(64), max_distance + 1)
    return segments[start:] + segments[:start]


def _assign_initial_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    keys = []
    for start in range(max_distance + 1):
        first, second, *_ = _rotated_bit_segments(max_distance, start)
        for excluded in np.array_split(second, _SLICES):
            mask = F.lit(
                _build_bitmask(np.setdiff1d([*first, *second], excluded))
            ).cast("long")
            bucket = F.xxhash64(
                F.lit(start), mask, mask.bitwiseAND(F.col("fingerprint"))
            )
            keys.append(F.struct(F.lit(start).alias("start"), bucket.alias("bucket")))
    return fingerprints.select("fingerprint", F.inline(F.array(*keys)))


def _split_masks(varying_bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of a long round-robin across `n_masks` bitmasks."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_mask)


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the members of buckets of size 2 to `max_bucket_size`, one DataFrame per split level.

    The bits that vary within an oversized bucket are distributed across d + 1 masks. Two members
    within distance d agree on at least one mask, so they still share a bucket after the split.
    """
    bits, size = F.col("fingerprint"), F.col("size")
    while True:
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or(bits).bitwiseXOR(F.bit_and(bits)).alias("varying"),
        )
        masks = F.when(
            size > max_bucket_size, _split_masks(F.col("varying"), max_distance + 1)
        )
        buckets = settle(
            buckets.filter(size > 1).select("bucket", masks.alias("masks")), "buckets"
        )
        members = settle(members.join(buckets, "bucket"), "members")
        yield members.filter(F.isnull("masks")).drop("masks")
        if buckets.filter(F.isnotnull("masks")).isEmpty():
            return
        exploded = members.select(
            "fingerprint", "start", "bucket", F.explode("masks").alias("mask")
        )
        bucket = F.xxhash64("bucket", "mask", F.col("mask").bitwiseAND(bits))
        members = exploded.select("fingerprint", "start", bucket.alias("bucket"))


def _link_bucket_members(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each bucket by increasing offset and return edges connecting matches."""
    n_segments = max_distance + 1
    rings = (
        map(_build_bitmask, _rotated_bit_segments(max_distance, start))
        for start in range(n_segments)
    )
    chain_masks = np.array(
        [list(accumulate(ring, or_)) for ring in rings], np.int64
    ).view(np.uint64)
    sizes = buckets["members"].value_lengths().to_numpy()
    fingerprints = buckets["members"].flatten().to_numpy()
    starts = np.repeat(buckets["start"].to_numpy(), sizes)
    ends = np.repeat(np.cumsum(sizes), sizes)

    roots = np.arange(len(fingerprints))
    indices = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        indices = indices[indices + offset < ends[indices]]
        left = indices
        diff_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        for length in range(2, n_segments):
            chain_distance = np.bitwise_count(
                diff_bits & chain_masks[starts[left], length - 1]
            )
            is_candidate = chain_distance <= length * max_distance // n_segments
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        union_sets(roots, left, left + offset)
    return build_star_edges(fingerprints, roots)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 512
) -> DataFrame:
    """Build edges that connect near duplicates among distinct `fingerprint` values.

    The edges give the same connected components as linking every pair within `max_distance`.
    `max_bucket_size` caps how many fingerprints are compared pairwise and does not affect results.
    """
    if not 1 <= max_distance <= 15 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "the distance d must be 1 to 15, and a bucket must hold at least 2 ** d"
        )
    prepare_workers(fingerprints.sparkSession)
    levels = _split_oversized_buckets(
        _assign_initial_buckets(fingerprints, max_distance),
        max_distance,
        max_bucket_size,
    )
    buckets = reduce(DataFrame.unionByName, levels).groupBy("bucket", "start")
    buckets = buckets.agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), 1000):
                yield _link_bucket_members(batch.slice(offset, 1000), max_distance)

    return buckets.mapInArrow(build_edges, EDGE_SCHEMA)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    Groups are the connected components of fingerprints within `max_distance` bits. `document` is
    the row's `document_join_key`, and `representative` is the minimum such key in its group.

    Null and empty texts have fingerprint 0 and are grouped like any other. Long texts are not
    truncated. Duplicate rows are preserved, and a shared id alone does not link two texts. Null ids
    sort last, so `component_id` is null only if all ids in the group are null. Other columns are
    ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    spark = docs.sparkSession
    rows = annotate(
        docs.select(TEXT, document_join_key().alias("document")),
        compute_fingerprints,
        "fingerprint long",
    )
    rows = settle(rows.drop(TEXT), "fingerprints")
    result_path = scratch_path(spark, "groups")
    with scratch_scope(spark):
        sort_key = F.struct(F.col("document")[ID].isNull().alias("last"), "document")
        fingerprints = settle(
            rows.groupBy("fingerprint").agg(F.min(sort_key).alias("least")), "distinct"
        )
        roots = connected_components(
            link_fingerprints(fingerprints.select("fingerprint"), max_distance)
        )
        components = fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        components = settle(
            components.withColumn("parent", F.coalesce("parent", "fingerprint")),
            "rooted",
        )
        representatives = settle(
            components.groupBy("parent").agg(F.min("least").alias("head")), "heads"
        )
        groups = components.join(representatives, "parent")
        groups = groups.select(
            "fingerprint", F.col("head.document").alias("representative")
        )
        groups = write_and_reload(groups, result_path)
    return rows.join(groups, "fingerprint").select(
        F.col("document")[ID].alias(ID),
        "fingerprint",
        F.col("representative")[ID].alias("component_id"),
        "document",
        "representative",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group from `group_near_duplicates`, with its columns unchanged.

    Keeps the row with the minimum id, breaking ties by minimum text hash. Among rows with the same
    id and text, an arbitrary one is kept. Texts are shuffled once if the keys of the dropped rows
    are too large to broadcast, and are not shuffled otherwise.
    """
    doc_key = F.col("document")
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        doc_key, (doc_key == F.col("representative")).alias("stays")
    ).count()
    duplicate_keys = settle(key_counts.filter("count > 1 OR NOT stays"), "affected")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(doc_key)
        rows = docs.join(
            broadcast_if_small(keys), document_join_key() == keys["document"], how
        )
        return rows.select(
            document_join_key().alias("document"), F.struct("*").alias("row")
        )

    deduplicated = filter_by_keys(
        duplicate_keys.filter("stays"), "left_semi"
    ).dropDuplicates(["document"])
    return (
        filter_by_keys(duplicate_keys, "left_anti").union(deduplicated).select("row.*")
    )
