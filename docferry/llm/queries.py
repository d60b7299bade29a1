"""Queries that run each corpus operator on a directory of Parquet tables, given `(spark, data_dir)`.

The input tables are `documents`, `labels`, `benchmark` and `pages`. Results have one compact row
per input row, with long texts replaced by digests so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.bpe import Tokenizer
from docferry.llm.decontamination import flag_contamination
from docferry.llm.frames import ID, LABEL, TEXT, broadcast_if_small
from docferry.llm.language_model import fit_class_model
from docferry.llm.quality_classifier import fit_quality_model
from docferry.llm.quality_rules import apply_quality_rules
from docferry.llm.secret_scan import PATTERNS, scan_secrets
from docferry.llm.simhash import group_near_duplicates
from docferry.llm.substring_dedup import remove_repeats
from docferry.llm.tokens import WORD
from docferry.llm.toxicity import fit_lexicon
from docferry.llm.warc import archive_pages, list_pages, read_archive
from docferry.queries.common import table
from docferry.workspace import scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"

# (number of folds, held-out fold) for each model.
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (7, 2)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select(ID, TEXT)


def held_out(n_folds: int, fold: int) -> Column:
    """Return a boolean column that is true if the id hashes to `fold`, and false for null ids."""
    return (
        (F.crc32(F.col(ID).cast("string")) % n_folds).eqNullSafe(fold).alias("held_out")
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, column: str, fold: tuple[int, int]
) -> DataFrame:
    labels = table(spark, data_dir, "labels").filter(~held_out(*fold))
    return labels.select(ID, F.col(column).alias(LABEL))


def load_default_tokenizer(spark: SparkSession, folder: str | None = None) -> Tokenizer:
    """Load the tokenizer from `RANKS_FILE` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer(
        spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the full pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return scan_secrets(documents(spark, data_dir), whole_matches=True).select(
        ID,
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a digest of each remaining text."""
    kept_words = F.regexp_extract_all("kept_text", F.lit(WORD), 0)
    digest = F.sha2(F.array_join(kept_words, " "), 256).alias("kept_sha256")
    return remove_repeats(documents(spark, data_dir)).select(
        ID, "n_words", "n_removed", digest
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer(spark)
    token_ids = F.col("token_ids")
    return tokenizer.round_trip(documents(spark, data_dir)).select(
        ID,
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, then read it back and list its records."""
    archive_path = scratch_path(spark, "archive")
    archive_pages(table(spark, data_dir, "pages"), archive_path)
    return list_pages(read_archive(spark, archive_path))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, using documents labelled high quality as the trusted corpus."""
    docs = documents(spark, data_dir)
    trusted_ids = (
        table(spark, data_dir, "labels").filter(F.col("quality") == 1).select(ID)
    )
    scored = apply_quality_rules(
        docs, docs.join(broadcast_if_small(trusted_ids), ID, "left_semi")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(ID, *count_columns, "base_failed", "kept", "log_ratio")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled high quality."""
    docs = documents(spark, data_dir)
    model = fit_quality_model(
        docs, load_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return model.score(docs).select(ID, held_out(*QUALITY_FOLD), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the best coverage."""
    items = table(spark, data_dir, "benchmark")
    return flag_contamination(documents(spark, data_dir), items).drop(TEXT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with class-based and unigram language models trained on the corpus."""
    docs = documents(spark, data_dir)
    is_held_out = held_out(*LANGUAGE_FOLD)
    scored = fit_class_model(docs.filter(~is_held_out)).score(docs)
    return scored.select(ID, is_held_out, *scored.drop(ID).columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled toxic."""
    docs = documents(spark, data_dir)
    lexicon = fit_lexicon(
        docs, load_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return lexicon.score(docs).select(
        ID, held_out(*TOXICITY_FOLD), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return group_near_duplicates(documents(spark, data_dir)).select(
        ID, hex_fingerprint, "component_id"
    )
