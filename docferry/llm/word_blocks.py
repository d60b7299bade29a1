"""Tokenize texts once, then run bulk word counts and lookups on the stored tokens.

Words are hash-partitioned into groups. Each block of texts has one row per group, containing the
block's distinct words in that group. This avoids shuffling one row per word and prevents frequent
words from becoming hot keys.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from docferry.llm.frames import (
    ID,
    TEXT,
    blocks,
    frugally,
    prepare_workers,
    text_or_empty,
)
from docferry.llm.parcels import group_by_destination, pack, unpack
from docferry.llm.tokens import (
    Tokens,
    flatten_binary_array,
    lengths_to_offsets,
    to_binary_array,
)
from docferry.workspace import scratch_path

# Bytes of input text per word group, which keeps group size bounded as the corpus grows.
_GROUP_BYTES = 16 << 20
# Estimated size of a lookup table row, in equivalent bytes of text.
_TABLE_ROW_BYTES = 32
# With large rows, Spark reads an entire Parquet row group at once, so keep row groups small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_WORD_ROW_SCHEMA = "block long, destination int, words binary, counts binary, codes binary, starts binary"
_LOOKUP_RESULT_SCHEMA = "block long, destination int, numbers binary"


def store_large_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write multi-megabyte rows to a new Parquet directory and read them back."""
    with frugally(rows.sparkSession):
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _tokenize_block(block: pa.RecordBatch, n_groups: int) -> tuple[dict, dict]:
    """Tokenize a block and return the columns for its word rows and its single token row.

    A token's code is the index of its word across the concatenated word rows. The end-of-text
    marker uses the code after the last word.
    """
    tokens = Tokens(pc.ascii_lower(block[TEXT].cast(pa.binary()).view(pa.string())))
    vocabulary = tokens.vocabulary.to_numpy(zero_copy_only=False)
    group_ids = (
        np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary)) % n_groups
    )
    order = np.argsort(group_ids.astype(np.min_scalar_type(n_groups)), kind="stable")
    nonempty_groups, group_sizes = np.unique(group_ids, return_counts=True)
    group_offsets = lengths_to_offsets(group_sizes)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    codes = inverse_order[tokens.codes]
    delimited_words = pc.binary_join_element_wise(
        tokens.vocabulary.take(order), b"", b" "
    )
    data, offsets = flatten_binary_array(delimited_words)
    word_columns = {
        "destination": nonempty_groups.astype(np.int32),
        "words": to_binary_array(data, offsets[group_offsets]),
        "counts": to_binary_array(
            np.bincount(codes).astype(np.int32).view(np.uint8), 4 * group_offsets
        ),
    }
    return word_columns, {
        "destination": [None],
        "codes": [pack(np.insert(codes, tokens.first[1:], len(order))[None])],
        "starts": [pack((tokens.first[:-1] + np.arange(len(block)))[None])],
        "ids": pa.ListArray.from_arrays([0, len(block)], block[ID]),
    }


def _numbers(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass(frozen=True)
class WordBlocks:
    """A tokenized corpus, storing each text as ASCII-lowercased words and an end-of-text marker."""

    rows: DataFrame
    n_groups: int

    @classmethod
    def of(cls, docs: DataFrame, n_lookup_rows: int = 0) -> WordBlocks:
        """Tokenize `docs` to scratch storage, sizing groups to also fit `n_lookup_rows` rows."""
        spark = docs.sparkSession
        prepare_workers(spark)
        texts = docs.select(ID, text_or_empty().cast("binary").alias(TEXT))
        n_bytes = texts.agg(F.sum(F.length(TEXT))).first()[0] or 1
        n_bytes += _TABLE_ROW_BYTES * n_lookup_rows
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_groups = n_partitions * math.ceil(n_bytes / (n_partitions * _GROUP_BYTES))
        spark_schema = StructType.fromDDL(_WORD_ROW_SCHEMA).add(
            "ids", ArrayType(texts.schema[0].dataType)
        )
        arrow_schema = to_arrow_schema(spark_schema)

        def tokenize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[rows] for batch in batches for rows in blocks(batch[TEXT])
            ):
                for columns in _tokenize_block(block, n_groups):
                    block_ids = np.full(
                        len(columns["destination"]), block["row"][0].as_py()
                    )
                    null_columns = {
                        field.name: pa.nulls(len(block_ids), field.type)
                        for field in arrow_schema
                    }
                    yield pa.record_batch(
                        null_columns | columns | {"block": block_ids},
                        schema=arrow_schema,
                    )

        rows = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            tokenize_batches, spark_schema
        )
        return cls(store_large_rows(rows, scratch_path(spark, "blocks")), n_groups)

    def _words(self, *columns: str) -> DataFrame:
        return self.rows.filter(F.isnotnull("destination")).select(
            "destination", "words", *columns
        )

    def counts(self) -> DataFrame:
        """Return each distinct `word` with its `count`."""

        def sum_counts(group: pa.Table) -> pa.Table:
            words = Tokens(group["words"].combine_chunks())
            totals = np.bincount(words.codes, _numbers(group["counts"], np.int32))
            return pa.table(
                {"word": words.vocabulary, "count": totals.astype(np.int64)}
            )

        return group_by_destination(self._words("counts")).applyInArrow(
            sum_counts, "word binary, count long"
        )

    def map(
        self,
        table: DataFrame,
        number: Callable[[pa.Array, pa.Table], np.ndarray],
        transform: Callable[[np.ndarray, np.ndarray, pa.Array], dict],
        schema: StructType | str,
    ) -> DataFrame:
        """Join each block's words to `table` and return the columns produced by `transform`.

        `number` receives an array of words and their rows in `table` (joined on `word`, null if
        unmatched) and returns an integer per word. `transform` receives that integer for every
        token (0 for end-of-text markers), then each text's start offset and each text's id.
        """
        result_schema = to_arrow_schema(StructType.fromDDL(_LOOKUP_RESULT_SCHEMA))

        def look_up_words(word_rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            if not len(word_rows):
                return result_schema.empty_table()
            words = Tokens(word_rows["words"].combine_chunks())
            indices = pc.index_in(
                words.vocabulary, lookup_rows["word"].combine_chunks().cast(pa.binary())
            )
            values = number(words.vocabulary, lookup_rows.take(indices)).astype(
                np.int64
            )[words.codes]
            packed = to_binary_array(
                values.view(np.uint8), values.itemsize * words.first
            )
            return word_rows.select(["block", "destination"]).append_column(
                "numbers", packed
            )

        def transform_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            values = np.append(
                _numbers(lookup_results.sort_by("destination")["numbers"], np.int64), 0
            )
            codes, starts = (
                unpack(block[name][0].as_py(), 1)[0] for name in ("codes", "starts")
            )
            return pa.table(transform(values[codes], starts, block["ids"][0].values))

        lookup_table = table.withColumn(
            "destination", (F.crc32("word") % self.n_groups).cast("int")
        )
        cogrouped = group_by_destination(self._words("block")).cogroup(
            group_by_destination(lookup_table)
        )
        lookup_results = cogrouped.applyInArrow(look_up_words, _LOOKUP_RESULT_SCHEMA)
        tokens = self.rows.filter(F.isnull("destination"))
        tokens = tokens.select(F.col("block").alias("own"), "codes", "starts", "ids")
        return (
            tokens.groupBy("own")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(transform_block, schema)
        )
