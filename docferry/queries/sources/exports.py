"""Queries over the raw JSON Lines export in `account_dump`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.audits.exports import profile_json_fields
from docferry.functions.nested import Field
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.queries.common import (
    PREVIOUS_SCHEMA,
    body_detail,
    restore_export,
    load_stored_schema,
    table,
)
from docferry.sources.json_lines import parse_lines, read_inferred, read_lines


def scan_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export with the previous stored schema, keeping malformed lines in `bad_line`."""
    schema = load_stored_schema(spark, data_dir, PREVIOUS_SCHEMA)
    record = F.col("record")
    document_path = f"record.{DOCUMENT}"
    return parse_lines(
        read_lines(spark, restore_export(spark, data_dir)), schema
    ).select(
        record["record_id"].alias("record_id"),
        record[ACCOUNT].alias("account_id"),
        record["version"].alias("version"),
        record["lastModifiedDate"].alias("last_modified_date"),
        *[
            body_detail(document_path, name)
            for name in ("state", "country", "summary", "n_skills")
        ],
        "bad_line",
    )


def scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with schema inference, preserving undeclared fields and mixed-type values."""
    records = read_inferred(spark, restore_export(spark, data_dir))
    record_structs = records.select(F.struct("*").alias("record"))
    record = Field.of(record_structs, "record")
    document = record[DOCUMENT]
    return record_structs.select(
        record["record_id"].typed("bigint").alias("record_id"),
        record["migrated"].typed("boolean").alias("migrated"),
        record[ACCOUNT].typed("string").alias("account_id"),
        record["version"].typed("string").alias("version"),
        document["state"].typed("string").alias("state"),
        document["headline"].typed("string").alias("headline"),
        document["desiredPay"]["amount"].typed("double").alias("pay_amount"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export's fields and JSON types, showing whether the current schema declares them."""
    schema = load_stored_schema(spark, data_dir)
    return profile_json_fields(table(spark, data_dir, "account_dump"), schema)
