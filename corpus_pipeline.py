"""Preprocess raw documents into token ids for training. Part of the `docferry.llm` package.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is a directory with the Parquet tables
`documents`, `labels` and `benchmark`. All stages except the last preserve their input columns,
regardless of column names. Every stage processes the full text, evaluates rows with null or
duplicate ids by their own text, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.decontamination import decontaminate
from docferry.llm.frames import ID, TEXT, settle, text_or_empty
from docferry.llm.queries import (
    TOXICITY_FOLD,
    load_default_tokenizer,
    load_training_labels,
)
from docferry.llm.secret_scan import MASK, redact_secrets
from docferry.llm.simhash import drop_near_duplicates
from docferry.llm.toxicity import fit_lexicon
from docferry.queries.common import table
from docferry.workspace import scratch_path, scratch_scope, write_and_reload


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the labelled data in `sf_dir` and drop the documents it flags."""
    labels = load_training_labels(spark, sf_dir, "toxic", TOXICITY_FOLD)
    return fit_lexicon(table(spark, sf_dir, "documents"), labels).drop_toxic(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar, identical and empty texts, keeping one lowest-id row per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate(
        docs, table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and update `n_chars`, if present. No documents are dropped."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    new_length = F.when(F.col(TEXT).contains(MASK), F.length(TEXT))
    return masked.withColumn("n_chars", F.coalesce(new_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and whether decoding restores its text."""
    tokenizer = load_default_tokenizer(spark)
    token_ids = F.col("token_ids")
    return tokenizer.round_trip(docs.select(ID, TEXT)).select(
        ID,
        token_ids,
        F.size(token_ids).cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    result_path = scratch_path(spark, "tokens")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark):
        for name, stage in cleaning_stages:
            docs = settle(stage(spark, docs, sf_dir), name)
        return write_and_reload(final_stage(spark, docs, sf_dir), result_path)
