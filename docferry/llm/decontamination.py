"""Detect benchmark contamination in documents using only built-in Spark functions.

A document contains an item if it has a given fraction of the item's distinct word shingles. The
Jaccard similarity of a short item and a long document is tiny, so their signatures cannot be
compared. Instead, each item gets a bottom-k MinHash sketch, and containment is estimated from the
fraction of the sketch that a document matches (Koslicki and Zabeti, 2019).

Items are bucketed by size in powers of two. Each bucket's k is slightly larger than the number of
missing shingles allowed for its largest item. A document that contains an item must therefore match
its sketch, so there are no false negatives. Candidates are verified against the shingle text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.llm.frames import (
    ID,
    TEXT,
    left_join_columns,
    broadcast_if_small,
    document_join_key,
    settle,
    text_or_empty,
)
from docferry.workspace import scratch_path, scratch_scope, write_and_reload

WORD = r"[\p{L}\p{M}\p{N}]+"

# Minimum number of sketch hashes a candidate must match, unless the item has fewer shingles.
_MIN_HITS = 3
_BROADCAST_HASHES = 10_000_000


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD), 0)


def _shingles(rows: DataFrame, key: Column, shingle_words: int) -> DataFrame:
    """Return `key`, `n_windows`, `shingle` and `hash` for each sliding window of each text."""
    last_start = F.greatest(F.size("words") - shingle_words, F.lit(0))
    windows = rows.select(key.alias("key"), _words().alias("words"))
    windows = windows.select(
        "*", F.explode(F.sequence(F.lit(0), last_start)).alias("at")
    )
    word_columns = [
        F.get("words", F.col("at") + offset) for offset in range(shingle_words)
    ]
    return windows.select(
        "key",
        (last_start + 1).alias("n_windows"),
        F.concat_ws(" ", *word_columns).alias("shingle"),
        F.xxhash64(*word_columns).alias("hash"),
    )


def _doc_shingles(docs: DataFrame, targets: DataFrame, shingle_words: int) -> DataFrame:
    """Return the document shingles whose hash appears in `targets`.

    Non-matching shingles are shuffled only if the target hashes are too many to broadcast.
    """
    hashes = settle(targets.select("hash").distinct(), "hashes")
    windows = _shingles(docs, document_join_key(), shingle_words).withColumnRenamed(
        "key", "document"
    )
    return windows.join(broadcast_if_small(hashes, _BROADCAST_HASHES), "hash")


def _min_required_overlap(size: Column, threshold: float) -> Column:
    return F.ceil(size * threshold - 1e-9)


def _item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items by normalized text (lowest id kept) and return their distinct shingles."""
    deduped = items.groupBy(F.array_join(_words(), " ").alias(TEXT))
    deduped = deduped.agg(F.min("item_id").alias("item_id")).filter(F.col(TEXT) != "")
    shingles = _shingles(deduped, document_join_key("item_id"), shingle_words)
    distinct = shingles.select(F.col("key").alias("item"), "shingle", "hash").distinct()
    return distinct.withColumn("size", F.count("*").over(Window.partitionBy("item")))


def _build_bottom_k_sketches(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return each item's bottom-k hashes and how many of them a containing document must match.

    Shingles shared by multiple items rank last, so question templates do not generate candidates.
    """
    size = F.col("size")
    bucket_max_size = F.pow(2, F.ceil(F.log2(size)))
    k = bucket_max_size - _min_required_overlap(bucket_max_size, threshold) + _MIN_HITS
    hash_counts = settle(
        shingles.groupBy("hash").agg(F.count("*").alias("n_items")), "sharing"
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("n_items", "hash"))
    ranked = shingles.drop("shingle").join(hash_counts, "hash").withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "item",
        "hash",
        _min_required_overlap(size, threshold).alias("required"),
        (F.least(k, size) - size + _min_required_overlap(size, threshold))
        .cast("int")
        .alias("min_hits"),
    )


def find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each matching `document` (its `document_join_key`), `item_id` and `containment`.

    `items` has `item_id` and `text` columns. Words are lowercased runs of letters and digits, so
    matching ignores case, punctuation and whitespace. A text with fewer than `shingle_words` words
    forms a single shingle that only matches a text with the same words. A text with no words
    matches nothing.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    docs, result_path = docs.select(ID, TEXT), scratch_path(docs.sparkSession, "leaks")
    with scratch_scope(docs.sparkSession):
        shingles = settle(_item_shingles(items, shingle_words), "shingles")
        sketches = settle(_build_bottom_k_sketches(shingles, threshold), "sketches")

        hits = _doc_shingles(docs, sketches, shingle_words).drop("shingle").distinct()
        hits = hits.join(sketches, "hash").filter(
            F.col("n_windows") >= F.col("required")
        )
        hit_counts = hits.groupBy("document", "item", "min_hits").count()
        candidates = settle(
            hit_counts.filter("count >= min_hits").select("document", "item"), "pairs"
        )

        candidate_docs = broadcast_if_small(candidates.select("document"))
        candidate_docs = docs.join(
            candidate_docs, document_join_key() == F.col("document"), "left_semi"
        )
        doc_shingles = _doc_shingles(candidate_docs, shingles, shingle_words).select(
            "document", "shingle"
        )
        expected_shingles = candidates.join(shingles.drop("hash"), "item")
        overlap = expected_shingles.join(
            doc_shingles.distinct(), ["document", "shingle"]
        )
        overlap = overlap.groupBy("document", "item", "size").count()
        matches = overlap.filter(
            F.col("count") >= _min_required_overlap(F.col("size"), threshold)
        ).select(
            "document",
            "item.item_id",
            (F.col("count") / F.col("size")).alias("containment"),
        )
        return write_and_reload(matches, result_path)


def flag_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `contaminated`, the match count `n_items`, and the best `item_id` and `containment`.

    Ties in containment go to the lowest item id. Clean documents get a null item and containment 0.
    All rows and other columns are preserved, and each row is checked on its own text even if its id
    is null or duplicated. Null and empty texts are clean, long texts are not truncated, and items
    with the same words count once. Existing columns with these names are replaced.
    """
    matches = find_contaminated_pairs(docs, items, shingle_words, threshold)
    best_match = F.min(F.struct(-F.col("containment"), F.isnull("item_id"), "item_id"))
    by_document = matches.groupBy("document").agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("containment").alias("containment"),
    )
    defaults = {"contaminated": False, "n_items": 0, "containment": 0.0}
    flagged = left_join_columns(
        docs, document_join_key(), broadcast_if_small(by_document)
    )
    return flagged.withColumns(
        {name: F.coalesce(name, F.lit(v)) for name, v in defaults.items()}
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the columns unchanged."""
    matches = find_contaminated_pairs(docs, items, shingle_words, threshold).select(
        "document"
    )
    return docs.join(
        broadcast_if_small(matches),
        document_join_key() == matches["document"],
        "left_anti",
    )
