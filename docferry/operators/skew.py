"""Skew-resistant per-key operations that stay balanced when the data has hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.workspace import materialize

_NUM_SALTS = 4096
_BITMAP_WORDS = 1 << 20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return each key's first row by `order_by`, plus any additional per-key aggregates.

    Partial aggregation means that each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    return (
        df.groupBy(*keys).agg(first_row, *aggs).select("*", "_chosen.*").drop("_chosen")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but return each key's last row."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen")
    return (
        df.groupBy(*keys).agg(last_row, *aggs).select("*", "_chosen.*").drop("_chosen")
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join `df` to a lookup table that has one row per join key.

    Rows are salted with the hash of `salt_by`. A lookup row is replicated only for the salts that
    its key actually uses, so the overhead for non-skewed keys is negligible.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    salted_lookup = (
        salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_salt"], "left").drop("_salt")


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that match `keys_df` on its columns, plus some false positives.

    The keys are hashed into a fixed-size bitmap that is broadcast, so `df` is not shuffled. The
    false positive rate is 1.5% with a million keys; with 100 million, most rows pass.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, "semi")


def with_preceding_max(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the maximum `value` over the preceding rows of the same key.

    `order_by` must be unique within a key. If `value` is a struct that starts with the ordering
    columns, this acts as a lag. Null values are skipped, and a key's first row gets null.

    A plain window would sort all rows of a key in one task. Instead, the rows are range-partitioned
    into segments of about equal size, so a hot key spans many segments. Each segment is scanned
    independently and combined with the prefix maximum of the preceding segments. Range bounds come
    from sampling, so the segments are materialized to keep them consistent across two reads: pass
    only the columns you need.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_segment", F.spark_partition_id()
    )
    segmented = materialize(partitioned, "segments").withColumn("_key", F.struct(*keys))
    preceding_rows = (
        Window.partitionBy("_segment", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: there is one row per shuffle partition, regardless of data size.
    prefix_max = F.broadcast(_compute_segment_prefix_max(segmented, value))
    preceding_max = F.greatest("_carried", F.max(value).over(preceding_rows)).alias(
        name
    )
    return segmented.join(prefix_max, ["_segment", "_key"], "left").select(
        *df.columns, preceding_max
    )


def _compute_segment_prefix_max(segmented: DataFrame, value: Column) -> DataFrame:
    """Compute the maximum `value` of each segment's first key over all preceding segments.

    Only a segment's last key can continue into the next, so two boundary rows summarize a segment.
    """
    boundaries = segmented.groupBy("_segment").agg(
        F.min("_key").alias("head"),
        F.max(F.struct("_key", value.alias("value"))).alias("tail"),
    )
    boundary_rows = boundaries.selectExpr(
        "_segment",
        "stack(2, true, head, null, false, tail._key, tail.value) AS (is_head, _key, value)",
    )
    preceding_segments = (
        Window.partitionBy("_key")
        .orderBy("_segment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        boundary_rows.withColumn("_carried", F.max("value").over(preceding_segments))
        .filter("is_head")
        .select("_segment", "_key", "_carried")
    )
