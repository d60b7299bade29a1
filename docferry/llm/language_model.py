"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

A text is tokenized into words, with A-Z lowercased, plus one end token. `word_classes` assigns the
classes. Every word with at least `min_count` occurrences is its own clustering unit, regardless of
corpus size. Rarer words have too little context to be clustered individually, so they share a unit
by suffix, which also gives out-of-vocabulary words a class.

Both factors use add-one smoothing, with one extra outcome per class for out-of-vocabulary words.
All counts are exact and cover every word of the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.llm.frames import ID, TEXT, frugally, sum_arrays
from docferry.llm.parcels import PACKED_BLOCK_SCHEMA, pack, unpack
from docferry.llm.tokens import flatten_binary_array
from docferry.llm.word_blocks import WordBlocks, store_large_rows
from docferry.llm.word_classes import BOUNDARY, Exchange
from docferry.workspace import scratch_path, scratch_scope, write_and_reload

_ENDING_BYTES, _N_ENDINGS = 3, 4093
# Words with at least this relative frequency (so at most a million) are broadcast with their
# counts. The rest are looked up with a join. Either kind can have its own unit.
_BROADCAST_SHARE = 1e-6
_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class FrequentWords:
    """Broadcast words sorted by descending count. The first `n_own` each have their own unit."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. Infrequent words get their suffix unit and count 0."""
        data, offsets = flatten_binary_array(words)
        suffix = np.zeros(len(words), np.int64)
        for i in range(1, _ENDING_BYTES + 1):
            positions = offsets[1:] - i
            suffix = suffix * 256 + np.where(
                positions >= offsets[:-1], data[positions.clip(0)], 0
            )
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        units = 1 + np.where(rank < self.n_own, rank, self.n_own + suffix % _N_ENDINGS)
        return units.astype(np.int32), np.append(self.counts, 0)[rank]


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `vocabulary` is a materialized table of each training `word`, its `count` and its `class`. The
    class is null for broadcast words and words grouped by suffix, which use `classes` instead.
    """

    vocabulary: DataFrame
    frequent: Broadcast[FrequentWords]
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_words: np.ndarray

    def log_steps(self) -> np.ndarray:
        """Return log10(token probability / (token count + 1)) by previous and current class."""
        totals = self.class_bigrams.sum(axis=1)
        transitions = (self.class_bigrams + 1) / (totals[:, None] + len(totals))
        return np.log10(transitions / (totals + self.class_words + 1))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its `doc_id` and the following columns:

        - `n_tokens`, `n_known`: the number of tokens, and how many of them were seen in training
        - `score`, `perplexity`: the log10 probability of the text, and its per-token perplexity
        - `base_score`, `train_tokens`: the add-one unigram score, and the training token count

        Null or empty text is scored as a single end token, and long text is not truncated. Rows
        with null or duplicate ids are each scored on their own text. Other columns are ignored.
        """
        classes = self.classes
        log_steps = self.log_steps()
        n_eos = int(self.class_bigrams[BOUNDARY].sum())
        n_train = int(self.class_bigrams.sum())
        vocab_size = self.class_words.sum() + (n_eos > 0)
        frequent = self.frequent
        n_classes = len(log_steps)

        def encode_count_and_class(words: pa.Array, matches: pa.Table) -> np.ndarray:
            fallback = classes[frequent.value.look_up(words)[0]].astype(np.int32)
            class_ids = pc.coalesce(matches["class"], fallback).to_numpy()
            return matches["count"].fill_null(0).to_numpy() * n_classes + class_ids

        def score_block(tokens: np.ndarray, starts: np.ndarray, ids: pa.Array) -> dict:
            counts, class_ids = np.divmod(tokens, n_classes)
            counts[class_ids == BOUNDARY] = n_eos
            steps = log_steps[np.roll(class_ids, 1), class_ids]
            return {
                "n_tokens": np.diff(starts, append=len(class_ids)),
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "log_counts": np.add.reduceat(np.log10(counts + 1), starts),
                "log_steps": np.add.reduceat(steps, starts),
                ID: ids,
            }

        stats_ddl = "n_tokens long, n_known long, log_counts double, log_steps double"
        schema = StructType.fromDDL(stats_ddl).add(
            ID, docs.select(ID).schema[0].dataType
        )
        tokenized = WordBlocks.of(docs, int(vocab_size))
        doc_stats = tokenized.map(
            self.vocabulary, encode_count_and_class, score_block, schema
        )

        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_counts")
        score = log_counts + F.col("log_steps")
        base_score = log_counts - n_tokens * float(np.log10(n_train + vocab_size + 1))
        return doc_stats.select(
            ID,
            "n_tokens",
            "n_known",
            F.lit(n_train).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )


def _collect_frequent_words(words: DataFrame, min_count: int) -> FrequentWords:
    table = words.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    counts = table["count"].to_numpy()
    n_word_units = np.count_nonzero(counts >= min_count)
    return FrequentWords(table["word"].combine_chunks(), counts, int(n_word_units))


def _build_unit_sequences(
    tokenized: WordBlocks, frequent: Broadcast[FrequentWords], word_units: DataFrame
) -> DataFrame:
    """Pack each block's unit ids into `parcel`. `word_units` maps non-broadcast words to `unit`."""

    def look_up_units(words: pa.Array, matches: pa.Table) -> np.ndarray:
        fallback = frequent.value.look_up(words)[0].astype(np.int64)
        return pc.coalesce(matches["unit"], fallback).to_numpy()

    def pack_units(units: np.ndarray, starts: np.ndarray, ids: pa.Array) -> dict:
        return {"parcel": [pack(units[None])]}

    return tokenized.map(word_units, look_up_units, pack_units, "parcel binary")


def _count_bigrams(sequences: DataFrame, exchange: Exchange) -> DataFrame:
    """Count the bigrams of units."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (value.as_py() for batch in batches for value in batch["parcel"]):
            (units,) = unpack(block, 1)
            yield exchange.count(np.roll(units, 1), units)

    return exchange.merge(sequences.mapInArrow(count_partition, PACKED_BLOCK_SCHEMA))


def fit_class_model(
    docs: DataFrame, n_classes: int = 64, passes: int = 4, min_count: int = 10
) -> ClassModel:
    """Fit the model on all texts, scanning the input twice. Rows are not deduplicated.

    Every word with at least `min_count` occurrences is clustered individually, regardless of its
    relative frequency or length. Empty input yields a uniform model with an empty vocabulary.
    """
    if n_classes < 2:
        raise ValueError("at least 2 classes are needed")
    spark = docs.sparkSession
    vocab_path = scratch_path(spark, "vocabulary")
    with scratch_scope(spark):
        paths = {
            name: scratch_path(spark, name) for name in ("words", "units", "sequences")
        }
        # Free the tokenized texts before counting bigrams, which need the most space.
        with scratch_scope(spark), frugally(spark):
            tokenized = WordBlocks.of(docs.select(TEXT, F.lit(0).alias(ID)))
            words = write_and_reload(tokenized.counts(), paths["words"])
            n_words = words.agg(F.sum("count")).first()[0] or 0
            is_short = F.length("word") <= _BROADCAST_WORD_BYTES
            is_broadcast = is_short & (F.col("count") >= _BROADCAST_SHARE * n_words)
            frequent_words = _collect_frequent_words(
                words.filter(is_broadcast), min_count
            )
            frequent = spark.sparkContext.broadcast(frequent_words)
            exchange = Exchange.sized_for(
                n_words, 1 + frequent_words.n_own + _N_ENDINGS, n_classes
            )

            unit = exchange.number("word", F.desc("count")).alias("unit")
            word_units = words.filter(
                ~is_broadcast & (F.col("count") >= min_count)
            ).select("word", unit)
            word_units = write_and_reload(word_units, paths["units"])
            sequences = store_large_rows(
                _build_unit_sequences(tokenized, frequent, word_units),
                paths["sequences"],
            )
        shards = _count_bigrams(sequences, exchange)
        shards = store_large_rows(shards, scratch_path(spark, "bigrams"))
        classes, unit_classes, class_bigrams = exchange.cluster(shards, passes)
        assignments = word_units.join(unit_classes, "unit").drop("unit")
        with frugally(spark):
            vocabulary = write_and_reload(
                words.join(assignments, "word", "left"), vocab_path
            )

    def count_class_words(batch: pa.RecordBatch) -> np.ndarray:
        fallback = classes[frequent.value.look_up(batch["word"])[0]].astype(np.int32)
        return np.bincount(
            pc.coalesce(batch["class"], fallback).to_numpy(), minlength=n_classes
        )

    class_words = sum_arrays(vocabulary.drop("count"), count_class_words, (n_classes,))
    return ClassModel(vocabulary, frequent, classes, class_bigrams, class_words)
