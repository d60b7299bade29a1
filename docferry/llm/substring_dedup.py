"""Deduplicate substrings by removing passages that occur earlier in the corpus.

`de_bruijn` finds the repeated paths. Each occurrence of a path is joined back to its document and
verified by comparing SHA-256 digests of its words. The few paths with hash collisions are split up
and rechecked window by window, so the result does not depend on the graph's hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.llm.de_bruijn import ShuffleConfig, compact_paths, find_repeated_edges
from docferry.llm.frames import (
    ID,
    TEXT,
    annotate,
    left_join_columns,
    settle,
    text_or_empty,
)
from docferry.llm.tokens import (
    Tokens,
    ranges_to_mask,
    lengths_to_offsets,
    to_binary_array,
)
from docferry.workspace import scratch_path, scratch_scope, write_and_reload


def _passage_digests(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> dict:
    digests = []
    for text, *bounds in zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        words = text.split()
        passages = (b" ".join(words[start:end]) for start, end in zip(*bounds))
        digests.append([hashlib.sha256(passage).digest()[:16] for passage in passages])
    return {"digest": digests}


def _with_digests(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a digest of the words in each span.

    Spans are collected per document, which is safe because there are only a few per word.
    """
    spans_by_doc = spans.groupBy(ID).agg(
        F.collect_set(F.struct(*spans.columns)).alias("place")
    )
    docs_with_spans = docs.join(settle(spans_by_doc, "wanted"), ID)
    bounds = F.col("place.start"), F.col("place.end")
    hashed = annotate(
        docs_with_spans, _passage_digests, "digest array<binary>", *bounds
    )
    return hashed.select(F.inline(F.arrays_zip("place", "digest"))).select(
        "place.*", "digest"
    )


def _find_duplicate_windows(
    spans: DataFrame, docs: DataFrame, window: int
) -> DataFrame:
    """Split the spans into windows and return all but the first occurrence of each window."""
    starts = F.explode(F.sequence("start", F.col("end") - window)).alias("start")
    windows = (
        spans.select(ID, starts).distinct().withColumn("end", F.col("start") + window)
    )
    windows = settle(_with_digests(windows, docs), "windows")
    first_occurrences = windows.groupBy("digest").agg(
        F.min(F.struct(ID, "start")).alias("first")
    )
    return windows.join(first_occurrences.select("first.*"), [ID, "start"], "left_anti")


def find_repeated_spans(
    docs: DataFrame, window: int = 20, config: ShuffleConfig | None = None
) -> DataFrame:
    """Return word spans (`doc_id`, `start`, `end`) covering exactly the windows seen earlier.

    A window is `window` consecutive words. Earlier means a smaller id, or a smaller start offset in
    the same document. Spans may overlap. By default, `config` is derived from the corpus size.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words, not {window}")
    spark = docs.sparkSession
    result_path = scratch_path(spark, "spans")
    with scratch_scope(spark):
        text_hash = F.xxhash64(text_or_empty())
        id_stats = docs.groupBy(ID).agg(
            (F.min(text_hash) != F.max(text_hash)).alias("ambiguous"),
            F.sum(F.octet_length(text_or_empty())).alias("n_bytes"),
        )
        id_stats = settle(id_stats, "ids")
        config = config or ShuffleConfig.for_corpus(
            id_stats.agg(F.sum("n_bytes")).first()[0] or 0,
            min_groups=4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        ambiguous_ids = settle(id_stats.filter("ambiguous").select(ID), "ambiguous")
        valid_docs = (
            docs.select(ID, TEXT).dropna(subset=ID).join(ambiguous_ids, ID, "left_anti")
        )

        edges = settle(find_repeated_edges(valid_docs, window, config), "edges")
        spans = settle(
            _with_digests(compact_paths(edges, window), valid_docs), "places"
        )
        digest_counts = (
            spans.select("path", "digest").distinct().groupBy("path").count()
        )
        collisions = settle(
            digest_counts.filter("count > 1").select("path"), "collisions"
        )
        verified = spans.filter("is_copy").join(collisions, "path", "left_anti")
        colliding_spans = settle(
            spans.join(collisions, "path", "left_semi"), "doubtful"
        )
        rechecked = _find_duplicate_windows(colliding_spans, valid_docs, window)
        columns = (ID, "start", "end")
        return write_and_reload(
            verified.select(*columns).union(rechecked.select(*columns)), result_path
        )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> dict:
    words = Tokens(texts)
    word_offsets = np.repeat(
        words.first[:-1], starts.value_lengths().fill_null(0).to_numpy()
    )
    bounds = (word_offsets + column.flatten().to_numpy() for column in (starts, ends))
    removed = np.flatnonzero(ranges_to_mask(*bounds, len(words)))

    # Delete each run of removed words with its trailing whitespace. Runs never cross texts.
    is_gap = np.diff(removed + words.row[removed], prepend=-2, append=-2) != 1
    first = removed[is_gap[:-1]]
    last = removed[is_gap[1:]]
    rows = words.row[first]
    next_word = np.append(words.starts, len(words.data))[last + 1]
    byte_ranges = np.stack(
        [words.starts[first], np.minimum(next_word, words.text_offsets[rows + 1])]
    )
    lengths = np.diff(byte_ranges.T.ravel(), prepend=0, append=len(words.data))
    kept_bytes = words.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    n_removed_bytes = words.sum_by_text(byte_ranges[1] - byte_ranges[0], first).astype(
        np.int64
    )

    spans = [
        (bound - words.first[rows]).astype(np.int32) for bound in (first, last + 1)
    ]
    return {
        "kept_text": to_binary_array(
            kept_bytes, words.text_offsets - lengths_to_offsets(n_removed_bytes)
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(words.row[removed], minlength=len(texts)),
        "removed": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))).astype(
                np.int32
            ),
            pa.StructArray.from_arrays(spans, ["start", "end"]),
        ),
    }


def remove_repeats(
    docs: DataFrame, window: int = 20, config: ShuffleConfig | None = None
) -> DataFrame:
    """Add `kept_text`, the text with all spans from `find_repeated_spans` removed.

    Also adds `n_words`, `n_removed` and the `removed` word spans. Words are split on ASCII
    whitespace. Duplicate windows are detected in the original text, not in the text after removal.

    Preserves all rows and other columns, and overwrites existing output columns. Null texts are
    treated as empty, and long texts are not truncated. Rows with the same id and text count as one
    document and get the same result. Rows whose id is null or shared with a different text cannot
    be ordered, so they are left unchanged and cause no removals from other documents.
    """
    spans = find_repeated_spans(docs, window, config).groupBy(ID)
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    deduplicated = annotate(
        left_join_columns(docs, F.col(ID), settle(spans, "cuts")),
        _remove_spans,
        "kept_text binary, n_words long, n_removed long,"
        "removed array<struct<start: int, end: int>>",
        F.col("removed.start"),
        F.col("removed.end"),
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))
