"""Read a collection of documents, with or without a stored schema."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from docferry import files

_BATCH_BYTES_PER_CORE = 32 << 20


class SchemaError(ValueError):
    """A stored schema is missing or unreadable."""


def parse_schema(schema_json: str | None, name: str) -> StructType:
    """Parse a schema from Spark's JSON representation."""
    if schema_json is None:
        raise SchemaError(f"there is no stored schema {name!r}")
    try:
        return StructType.fromJson(json.loads(schema_json))
    except (ValueError, KeyError, TypeError, AttributeError) as error:
        raise SchemaError(
            f"the stored schema {name!r} is unreadable: {error!r}"
        ) from error


def schema_from_file(spark: SparkSession, path: str) -> StructType:
    return parse_schema(files.read_text(spark, path), path)


def schema_from_table(spark: SparkSession, path: str, key: str) -> StructType:
    """Look up a schema in a Parquet table with columns `schema_key` and `schema_json`."""
    schemas = spark.read.schema("schema_key string, schema_json string").parquet(path)
    row = schemas.filter(F.col("schema_key") == key).first()
    return parse_schema(row.schema_json if row else None, key)


def read_collection(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read records from any Spark data source.

    With a schema, undeclared fields are dropped and missing fields are null. Otherwise, the source
    provides the schema. Document store connectors take an address in `options` instead of a path.
    """
    return spark.read.options(**(options or {})).load(
        path, format=source_format, schema=schema
    )


def stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch to `batch_bytes` or a single file.

    Files are read oldest first, and a backlog is split across as many micro-batches as needed. The
    default limit scales with the cluster's core count so that each batch is small enough to cache.
    """
    max_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)
