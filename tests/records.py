"""Builders for small test record and index DataFrames."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = """struct<
    accountId: bigint, state: string, country: string, lastModified: bigint,
    jsLastAppliedDate: bigint, summary: string, additionalInfo: string, allJobDescs: array<string>,
    allNormalizedJobTitles: array<string>, anycompany: array<string>,
    allAttrs: struct<
        skills: array<struct<label: string, monthsOfExperience: int>>,
        occupations: array<struct<label: string>>
    >
>"""
RECORD_SCHEMA = f"""record_id bigint, accountId bigint, version bigint, state string, country string,
    lastModifiedDate timestamp_ntz, esDocument {DOCUMENT_SCHEMA}"""


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a single-partition DataFrame from `rows`. Missing fields are null."""
    parsed = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def record(
    record_id: int, account_id: int | None, version: int | None = 1, **fields
) -> dict:
    """Build a public US record, with `fields` merged into its `esDocument`."""
    common_fields = {"accountId": account_id, "state": "PUBLIC", "country": "US"}
    return {
        "record_id": record_id,
        "version": version,
        **common_fields,
        "esDocument": common_fields | fields,
    }


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, RECORD_SCHEMA, list(rows))


def make_numbered_records(spark: SparkSession, count: int) -> DataFrame:
    return records(spark, *[record(n, n, summary=f"text {n}") for n in range(count)])


def make_index_df(spark: SparkSession, versions: dict[int, int]) -> DataFrame:
    body = {"summary": "stored", "resumeVector": [1.0]}
    return make_df(
        spark,
        "_id bigint, version bigint, _source struct<summary: string, resumeVector: array<float>>",
        [
            {"_id": key, "version": version, "_source": body}
            for key, version in versions.items()
        ],
    )
