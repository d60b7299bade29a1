"""Transform source records into documents and write actions for a search index.

A record has `accountId`, `version` and the document. Document fields that are not referenced
here pass through unchanged, regardless of type.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docferry.functions.nested import Field
from docferry.functions.outcomes import NO_KEY, failure_reason
from docferry.layout import ACCOUNT, DOCUMENT, HELPER_LISTS, TYPE_MISMATCH, VECTOR


def filter_has_document(records_df: DataFrame) -> DataFrame:
    """Return the records that have a document."""
    return records_df.filter(Field.required(records_df, DOCUMENT).is_present())


def align_to_schema(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Reorder fields to match `reference_df` and fill missing ones with nulls, at any depth."""
    return reference_df.limit(0).unionByName(df, allowMissingColumns=True)


def drop_document_fields(
    df: DataFrame, document: str = DOCUMENT, field_names: Collection[str] = HELPER_LISTS
) -> DataFrame:
    """Drop fields from a struct column, ignoring any that do not exist."""
    return df.withColumn(document, Field.required(df, document).without(field_names))


def attach_vector(df: DataFrame, vector: Column, document: str = DOCUMENT) -> DataFrame:
    """Add or overwrite the vector field of each document. Null documents stay null."""
    return df.withColumn(document, F.col(document).withField(VECTOR, vector))


def flatten_documents(df: DataFrame, document: str = DOCUMENT) -> DataFrame:
    """Select `version`, followed by each document field as a top-level column."""
    if "version" in (name.lower() for name in Field.of(df, document).names):
        raise ValueError(
            f"{document} has a field named version, which would hide the record's"
        )
    return df.select("version", f"{document}.*")


def build_versioned_actions(
    records_df: DataFrame,
    sequence_col: str,
    *,
    key: str = ACCOUNT,
    document: str = DOCUMENT,
    drop: Collection[str] = HELPER_LISTS,
    keep: Collection[str] = (),
) -> DataFrame:
    """Build one write action per record.

    The result has `_id`, `version`, the body `_source`, `sequence`, `error` and the `keep` columns.
    `sequence_col` identifies the record in reports and breaks ties between records with the same
    key and version (lowest wins). `error` gives the reason an action cannot be written, and is null
    for valid actions. Versions are cast to integers regardless of their source type.
    """
    body = Field.required(records_df, document)
    version = Field.required(records_df, "version").whole_number()
    reason = failure_reason(F.col(key), version, body.is_present())
    return records_df.select(
        F.col(key).alias("_id"),
        version.alias("version"),
        body.without(drop).alias("_source"),
        F.col(sequence_col).alias("sequence"),
        F.coalesce(reason, Field.of(records_df, TYPE_MISMATCH).column).alias("error"),
        *keep,
    )


def build_strict_actions(records_df: DataFrame, sequence_col: str) -> DataFrame:
    """Build actions for a strict write: the full document, keyed by its nested account id."""
    return build_versioned_actions(
        records_df, sequence_col, key=f"{DOCUMENT}.{ACCOUNT}", drop=()
    )


def with_index_metadata(actions_df: DataFrame, index_name: str) -> DataFrame:
    """Set the target index and enable external versioning on each action."""
    return actions_df.withColumns(
        {"_index": F.lit(index_name), "version_type": F.lit("external")}
    )


def build_upsert_envelopes(records_df: DataFrame, sequence_col: str) -> DataFrame:
    """Build one upsert per record: `accountId`, `version`, the body `doc`, `sequence` and `error`.

    Upserts for an account are applied in `sequence_col` order. If that column is a bigint, nulls
    sort first; with any other type it must not contain nulls. `error` is set only for a missing
    key or a type mismatch detected by the reader.
    """
    sort_key = F.col(sequence_col)
    if isinstance(Field.of(records_df, sequence_col).dtype, LongType):
        sort_key = F.coalesce(sort_key, F.lit(-(2**63)))
    missing_key_error = F.when(F.col(ACCOUNT).isNull(), NO_KEY)
    return records_df.select(
        ACCOUNT,
        "version",
        Field.required(records_df, DOCUMENT).without(HELPER_LISTS).alias("doc"),
        sort_key.alias("sequence"),
        F.coalesce(Field.of(records_df, TYPE_MISMATCH).column, missing_key_error).alias(
            "error"
        ),
    )
