"""Table readers, default filters and output columns shared by the built-in queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.functions.times import epoch_millis
from docferry.layout import ACCOUNT, VECTOR
from docferry.sinks.table_indexes import UpsertIndex, VersionedIndex
from docferry.sources.collection import read_collection, schema_from_table
from docferry.sources.json_lines import write_text_lines
from docferry.workspace import scratch_path

CURRENT_SCHEMA = "accounts_v2"
PREVIOUS_SCHEMA = "accounts_v1"

# Default filters: three markets and the first three quarters of 2024.
CORE_MARKETS = ("US", "CA", "GB")
FIRST_DAY, END_DAY = "2024-01-01", "2024-10-01"
START_MILLIS = epoch_millis(2024, 1)
END_MILLIS = epoch_millis(2024, 10)


def table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    return read_collection(spark, f"{data_dir}/{name}.parquet", schema=schema)


def load_stored_schema(
    spark: SparkSession, data_dir: str, key: str = CURRENT_SCHEMA
) -> StructType:
    return schema_from_table(spark, f"{data_dir}/source_schemas.parquet", key)


def read_accounts_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts collection using its current stored schema."""
    return table(spark, data_dir, "accounts", load_stored_schema(spark, data_dir))


def restore_export(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived export to a directory of JSON Lines files and return its path."""
    export_dir = scratch_path(spark, "export")
    write_text_lines(
        table(spark, data_dir, "account_dump").select("raw_line"), export_dir
    )
    return export_dir


def create_empty_index(spark: SparkSession, bucketed: bool = False) -> VersionedIndex:
    return VersionedIndex(spark, scratch_path(spark, "index"), bucketed=bucketed)


def copy_resume_index(
    spark: SparkSession, data_dir: str, bucketed: bool = False
) -> VersionedIndex:
    documents = table(spark, data_dir, "resume_index")
    return VersionedIndex(
        spark, scratch_path(spark, "index"), documents, bucketed=bucketed
    )


def copy_upsert_index(
    spark: SparkSession, data_dir: str, bucketed: bool = False
) -> UpsertIndex:
    documents = table(spark, data_dir, "upsert_index")
    return UpsertIndex(
        spark, scratch_path(spark, "index"), documents, bucketed=bucketed
    )


def versioned_overview(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `account_id`, `version` and the requested body fields from a versioned index."""
    return _overview(documents, "_id", "_source", columns)


def upsert_overview(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `account_id`, `version` and the requested body fields from an upsert index."""
    return _overview(documents, ACCOUNT, "doc", columns)


def written_by(index: VersionedIndex) -> Column:
    return F.col("written_by").eqNullSafe(index.run).alias("written")


# Aliased and derived output columns: column name -> (body field, transform).
_BODY_DETAIL_FIELDS = {
    "additional_info": ("additionalInfo", F.col),
    "last_modified": ("lastModified", F.col),
    "last_applied": ("jsLastAppliedDate", F.col),
    "companies": ("anycompany", F.col),
    "n_descs": ("allJobDescs", F.array_size),
    "n_titles": ("allNormalizedJobTitles", F.array_size),
    "n_companies": ("anycompany", F.array_size),
    "n_skills": ("allAttrs.skills", F.array_size),
    "n_certifications": ("allAttrs.certifications", F.array_size),
    "vector": (VECTOR, F.col),
    "has_vector": (VECTOR, F.isnotnull),
}


def body_detail(body_col: str, name: str) -> Column:
    field, transform = _BODY_DETAIL_FIELDS.get(name, (name, F.col))
    return transform(f"{body_col}.{field}").alias(name)


def _overview(
    documents: DataFrame, key_col: str, body_col: str, columns: tuple
) -> DataFrame:
    output_cols = [
        body_detail(body_col, column) if isinstance(column, str) else column
        for column in columns
    ]
    return documents.select(F.col(key_col).alias("account_id"), "version", *output_cols)
