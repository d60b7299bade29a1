"""Model requests and responses as DataFrames, for offline inference and call log parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from docferry.clients.protocols import REQUEST_END, REQUEST_START
from docferry.functions.nested import Field
from docferry.functions.payload import (
    PayloadLayout,
    to_json_with_nulls,
    build_model_payload,
)
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.operators.batching import BatchLimits, pack_batches
from docferry.operators.documents import filter_has_document
from docferry.operators.json_values import with_json_value


def encode_payloads(
    records: DataFrame, sequence_col: str, layout: PayloadLayout
) -> DataFrame:
    """Return `sequence_col`, the nested `account_id` and `resume_json` for each document."""
    document = Field.of(records, DOCUMENT)
    return filter_has_document(records).select(
        sequence_col,
        document[ACCOUNT].column.alias("account_id"),
        to_json_with_nulls(build_model_payload(document, layout)).alias("resume_json"),
    )


def encode_requests(
    records: DataFrame,
    sequence_col: str,
    limits: BatchLimits,
    layout: PayloadLayout = "parallel",
) -> DataFrame:
    """Build requests with a `request_id`, JSON `body`, and ordered `record_ids` and `account_ids`."""
    payloads = encode_payloads(records, sequence_col, layout)
    resumes = F.array_join("rows.resume_json", ",")
    return pack_batches(payloads, limits, F.octet_length("resume_json")).select(
        F.col("batch_id").alias("request_id"),
        F.col("rows")[sequence_col].alias("record_ids"),
        F.col("rows.account_id").alias("account_ids"),
        F.concat(F.lit(REQUEST_START), resumes, F.lit(REQUEST_END)).alias("body"),
    )


def decode_responses(calls: DataFrame) -> DataFrame:
    """Replace each logged call's `response` with `vectors` and `problem` (null on success).

    A call is successful if its status is 200 and the response is a JSON array with one entry per
    account, where each entry is null or a list of numbers.
    """
    decoded = with_json_value(
        calls, "vectors", F.col("response"), ArrayType(ArrayType(FloatType()))
    )
    status = F.col("status")
    vectors = F.col("vectors")
    has_null_element = F.exists(vectors, lambda vector: F.exists(vector, F.isnull))
    failure_reason = (
        F.when(status.isNull(), "timeout")
        .when(status != 200, "error_status")
        .when(vectors.isNull() | has_null_element, "malformed_response")
        .when(
            F.array_size(vectors) != F.array_size("account_ids"), "wrong_vector_count"
        )
    )
    return decoded.withColumn("problem", failure_reason).drop("response")


def explode_account_vectors(decoded: DataFrame) -> DataFrame:
    """Explode successful calls to one row per entry, with `position`, `account_id` and `vector`."""
    return (
        decoded.filter(F.col("problem").isNull())
        .select("*", F.posexplode("vectors").alias("position", "vector"))
        .withColumn("account_id", F.get("account_ids", "position"))
        .drop("account_ids", "vectors", "problem")
    )


def failed_calls(decoded: DataFrame) -> DataFrame:
    """Return the distinct failed calls with their accounts and failure reason."""
    failed = decoded.filter(F.col("problem").isNotNull())
    return failed.select("call_id", "account_ids", "status", "problem").distinct()
