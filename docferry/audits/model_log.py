"""Reports on the model call log. Rows with the same `call_id` are duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.operators.model_io import decode_responses
from docferry.operators.skew import last_per_key, salted_left_join
from docferry.workspace import materialize

# The two latency predictors are treated as collinear when 1 - r^2 is at or below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def find_accounts_with_failed_embedding(calls: DataFrame) -> DataFrame:
    """Find accounts whose latest call failed, and count their failures since the last success."""
    call_results = decode_responses(calls).select(
        "call_id",
        "called_at",
        "run_id",
        "status",
        F.col("problem").isNull().alias("is_good"),
        F.array_distinct(F.array_compact("account_ids")).alias("account_ids"),
    )
    # Materialize so that responses are parsed only once for the success and failure branches.
    account_calls = materialize(call_results.distinct(), "call-verdicts").select(
        "*", F.explode("account_ids").alias("account_id")
    )
    order_cols = ["called_at", "call_id"]
    last_success = (
        account_calls.filter("is_good")
        .groupBy("account_id")
        .agg(F.max(F.struct(*order_cols)).alias("last_good"))
    )
    failures = account_calls.filter(~F.col("is_good")).select(
        "account_id", *order_cols, "run_id", "status"
    )
    unresolved = salted_left_join(
        failures, last_success, "account_id", "call_id"
    ).filter(F.col("last_good").isNull() | (F.struct(*order_cols) > F.col("last_good")))
    return last_per_key(
        unresolved, ["account_id"], order_cols, F.count("*").alias("n_failed")
    ).select(
        "account_id",
        "n_failed",
        *[
            F.col(name).alias(f"last_{name}")
            for name in ("call_id", "run_id", "status")
        ],
    )


def fit_latency_model(calls: DataFrame) -> DataFrame:
    """Fit latency = base_ms + ms_per_doc * documents + ms_per_kb * kilobytes to successful calls.

    Uses ordinary least squares: one aggregation computes the coefficients from central moments,
    and a second computes the RMSE. If the solution is not unique, only `n_calls` is non-null.
    """
    observations = (
        calls.filter(F.col("status") == 200)
        .select(
            "call_id",
            F.array_size("account_ids").alias("docs"),
            (F.col("request_bytes") / 1024).alias("kb"),
            F.col("latency_ms").alias("ms"),
        )
        .dropna()
        .distinct()
    )
    var_docs = F.var_pop("docs")
    var_kb = F.var_pop("kb")
    cov_docs_kb = F.covar_pop("docs", "kb")
    cov_docs_ms = F.covar_pop("docs", "ms")
    cov_kb_ms = F.covar_pop("kb", "ms")
    determinant = var_docs * var_kb - cov_docs_kb * cov_docs_kb
    divisor = F.when(
        determinant > _COLLINEARITY_TOLERANCE * var_docs * var_kb, determinant
    )
    ms_per_doc = (cov_docs_ms * var_kb - cov_kb_ms * cov_docs_kb) / divisor
    ms_per_kb = (cov_kb_ms * var_docs - cov_docs_ms * cov_docs_kb) / divisor
    intercept = F.avg("ms") - ms_per_doc * F.avg("docs") - ms_per_kb * F.avg("kb")
    coefficients = observations.agg(intercept, ms_per_doc, ms_per_kb).first()

    intercept, ms_per_doc, ms_per_kb = (
        F.lit(value).cast("double") for value in coefficients
    )
    residual = (
        F.col("ms") - intercept - ms_per_doc * F.col("docs") - ms_per_kb * F.col("kb")
    )
    return observations.agg(
        F.count("*").alias("n_calls"),
        intercept.alias("base_ms"),
        ms_per_doc.alias("ms_per_doc"),
        ms_per_kb.alias("ms_per_kb"),
        F.sqrt(F.avg(residual * residual)).alias("rmse_ms"),
    )
