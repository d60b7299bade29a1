"""Queries that analyze the `model_calls` log and recover vectors from it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.audits import model_log
from docferry.operators import model_io
from docferry.plans.vector_upkeep import restore_logged_vectors
from docferry.queries.common import table, versioned_overview
from docferry.workspace import materialize, scratch_path, write_and_reload

log = logging.getLogger(__name__)


def decode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match vectors from successful calls to their accounts and write a report of failed calls."""
    calls = table(spark, data_dir, "model_calls").dropDuplicates(["call_id"])
    decoded = materialize(model_io.decode_responses(calls), "decoded-calls")
    report_path = scratch_path(spark, "failed-calls")
    write_and_reload(model_io.failed_calls(decoded), report_path)
    log.info("the calls that gave no vectors are listed in %s", report_path)
    vectors = model_io.explode_account_vectors(decoded)
    return vectors.select("call_id", "position", "account_id", "vector")


def attach_logged_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new index with each account's latest logged vector, without calling the model."""
    restored = restore_logged_vectors(
        table(spark, data_dir, "resume_index"),
        table(spark, data_dir, "model_calls"),
        scratch_path(spark, "index"),
    )
    return versioned_overview(restored, F.col("call_id"), "vector")


def failed_model_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose latest model call failed, so they can be retried."""
    return model_log.find_accounts_with_failed_embedding(
        table(spark, data_dir, "model_calls")
    )


def fit_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit model call latency against document count and byte size to help tune batch sizes."""
    return model_log.fit_latency_model(table(spark, data_dir, "model_calls"))
