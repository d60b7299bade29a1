"""Queries that build model inputs from resumes: payload fields, full payloads and requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions import payload
from docferry.functions.nested import Field, record
from docferry.layout import DOCUMENT
from docferry.operators import model_io
from docferry.operators.batching import BatchLimits
from docferry.operators.documents import filter_has_document
from docferry.operators.embedding import MODEL_BATCH_SIZE
from docferry.queries.common import table
from docferry.workspace import materialize


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's two free-text payload fields, defaulting missing values to ''."""
    records = table(spark, data_dir, "accounts")
    document = Field.of(records, DOCUMENT)
    return records.select(
        "record_id",
        document["summary"].text().alias("summary"),
        document["additionalInfo"].text().alias("additional_info"),
    )


def normalize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resume skill, with defaults for missing values."""
    return _explode_entries(
        spark, data_dir, payload.skills, label="label", months="monthsOfExperience"
    )


def extract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occupation name or certification title in each resume."""
    records = table(spark, data_dir, "accounts")
    document = Field.of(records, DOCUMENT)
    label_arrays = records.select(
        "record_id",
        payload.labels(document, "occupations").alias("occupationNames"),
        payload.labels(document, "certifications").alias("certificationsTitles"),
    )
    return label_arrays.unpivot("record_id", None, "list_name", "labels").select(
        "record_id", "list_name", F.posexplode("labels").alias("position", "label")
    )


def normalize_educations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per education entry, with the fields of both payload layouts."""

    def build_both_layouts(education: Field) -> Column:
        return record(
            parallel=payload.parallel_education(education),
            structured=payload.structured_education(education),
        )

    return _explode_entries(
        spark,
        data_dir,
        lambda document: payload.educations(document, build_both_layouts),
        degree_name="parallel.degreeName",
        school_name="parallel.schoolName",
        field_of_study="parallel.fieldOfStudy",
        degree="structured.degree",
        field="structured.field",
        school="structured.school",
    )


def normalize_educations_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's education array in the structured payload layout."""
    records = table(spark, data_dir, "accounts")
    educations = payload.educations(
        Field.of(records, DOCUMENT), payload.structured_education
    )
    return records.select("record_id", educations.alias("educations"))


def align_experiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each resume's three parallel job arrays and return one row per experience."""
    return _explode_entries(
        spark,
        data_dir,
        payload.parallel_experiences,
        job_description="jobDescription",
        job_title="jobTitle",
        company="company",
    )


def normalize_experiences_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per structured work history entry, with defaults for missing values."""
    return _explode_entries(
        spark,
        data_dir,
        payload.structured_experiences,
        title="title",
        company="company",
        description="description",
        start_date="startDate",
        end_date="endDate",
        is_current="isCurrent",
    )


def model_payload_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's payload, with experiences from the parallel job arrays."""
    return _build_payloads(table(spark, data_dir, "accounts"), "parallel")


def model_payload_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's payload, with experiences from the structured work history."""
    return _build_payloads(table(spark, data_dir, "accounts"), "structured")


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each document's structured payload to JSON, including null fields."""
    return model_io.encode_payloads(
        table(spark, data_dir, "accounts"), "record_id", "structured"
    )


def encode_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write model requests of up to 100 documents and return each document's request and position."""
    records = table(spark, data_dir, "accounts")
    requests = model_io.encode_requests(
        records, "record_id", BatchLimits(MODEL_BATCH_SIZE)
    )
    resumes = F.from_json("body", "resumes array<string>")["resumes"]
    return (
        materialize(requests, "model-requests")
        .select("*", F.posexplode(resumes).alias("position", "resume_json"))
        .select(
            F.get("record_ids", "position").alias("record_id"),
            F.get("account_ids", "position").alias("account_id"),
            "request_id",
            "position",
            "resume_json",
        )
    )


def _explode_entries(
    spark: SparkSession,
    data_dir: str,
    build_array: Callable[[Field], Column],
    **fields: str,
) -> DataFrame:
    """Explode an array built from each document and select the given fields as columns."""
    records = table(spark, data_dir, "accounts")
    entries = F.posexplode(build_array(Field.of(records, DOCUMENT))).alias(
        "position", "entry"
    )
    columns = [F.col(f"entry.{field}").alias(name) for name, field in fields.items()]
    return records.select("record_id", entries).select(
        "record_id", "position", *columns
    )


def _build_payloads(records: DataFrame, layout: payload.PayloadLayout) -> DataFrame:
    payload_col = payload.build_model_payload(Field.of(records, DOCUMENT), layout)
    return (
        filter_has_document(records)
        .withColumn("payload", payload_col)
        .select("record_id", "payload.*")
    )
