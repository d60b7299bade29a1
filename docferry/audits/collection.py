"""Data quality checks on the source collection, for review before a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions import payload
from docferry.functions.nested import Field
from docferry.functions.outcomes import is_bad_version
from docferry.functions.predicates import matching_predicate_names
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.operators.documents import filter_has_document

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_record_problems(records: DataFrame) -> DataFrame:
    """Return one row per record and data quality `problem`.

    These problems cause write failures, key collisions or results that differ between jobs.
    Duplicate keys are detected by left-joining the keys that occur once on the unique record id
    and flagging unmatched rows, which avoids join skew from hot keys.
    """
    account = F.col(ACCOUNT)
    document = F.col(DOCUMENT)
    unique_key_records = (
        records.filter(account.isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            F.min("record_id").alias("record_id"), (F.count("*") == 1).alias("is_alone")
        )
        .filter("is_alone")
        .drop(ACCOUNT)
    )

    def differs_from_document(name: str) -> Column:
        return document.isNotNull() & ~F.col(name).eqNullSafe(document[name])

    row_checks = {
        "no_key": account.isNull(),
        "bad_version": is_bad_version(F.col("version")),
        "no_document": document.isNull(),
        "key_differs": differs_from_document(ACCOUNT),
        "state_differs": differs_from_document("state"),
        "country_differs": differs_from_document("country"),
    }
    checked = records.withColumns(row_checks).select("record_id", ACCOUNT, *row_checks)
    problems = {name: F.col(name) for name in row_checks}
    problems["repeated_key"] = account.isNotNull() & F.col("is_alone").isNull()
    return checked.join(unique_key_records, "record_id", "left").select(
        "record_id",
        F.explode(matching_predicate_names(problems)).alias("problem"),
        account.alias("account_id"),
    )


def find_mismatched_job_lists(
    records: DataFrame, sequence_col: str = "record_id"
) -> DataFrame:
    """Find records with unequal description and title counts. The model payload omits both lists."""
    document = Field.of(records, DOCUMENT)
    n_descs, n_titles, n_companies = (
        items.length() for items in payload.get_job_lists(document)
    )
    return records.filter(n_descs != n_titles).select(
        sequence_col,
        document[ACCOUNT].column.alias("account_id"),
        n_descs.alias("n_descs"),
        n_titles.alias("n_titles"),
        n_companies.alias("n_companies"),
    )


def count_empty_payload_fields(records: DataFrame) -> DataFrame:
    """Count empty values per country for each field of the parallel payload layout."""
    document = Field.of(records, DOCUMENT)
    *_, companies = payload.get_job_lists(document)
    empty_checks = {
        "no_summary": document["summary"].text() == "",
        "no_additional_info": document["additionalInfo"].text() == "",
        **{
            f"no_{name}": document["allAttrs"][name].pluck("label").length() == 0
            for name in ("skills", "educations", "occupations", "certifications")
        },
        "no_experiences": ~payload.has_matching_job_lists(document)
        & (companies.length() == 0),
    }
    return _aggregate_by_country(
        records, {name: F.count_if(check) for name, check in empty_checks.items()}
    )


def summarize_free_text_sizes(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the total, maximum and quantiles of free-text size in UTF-8 bytes, per country.

    The quantile rank error is at most the number of documents divided by `accuracy`.
    """
    document = Field.of(records, DOCUMENT)
    descriptions, *_ = payload.get_job_lists(document)
    texts = document["summary"].text(), document["additionalInfo"].text()
    free_text = F.concat_ws("", *texts, descriptions.as_list().column)
    with_sizes = records.withColumn("n_bytes", F.octet_length(free_text).cast("bigint"))
    quantiles = F.percentile_approx("n_bytes", list(_QUANTILES.values()), accuracy)
    aggs = {"total_bytes": F.sum("n_bytes"), "max_bytes": F.max("n_bytes")}
    return _aggregate_by_country(
        with_sizes, aggs | {name: quantiles[i] for i, name in enumerate(_QUANTILES)}
    )


def _aggregate_by_country(records: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    return (
        filter_has_document(records)
        .groupBy(F.col(DOCUMENT)["country"].alias("country"))
        .agg(
            F.count("*").alias("n_docs"),
            *[expr.alias(name) for name, expr in aggs.items()],
        )
    )
