"""Profile the fields of a raw export and compare them with the read schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from docferry.functions.nested import record
from docferry.layout import DOCUMENT
from docferry.operators.json_values import with_json_value

_JSON_OBJECT = MapType(StringType(), VariantType())

# Maps variant SQL types to JSON types. Any other SQL type is a JSON number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def profile_json_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count lines by `path` and `json_type` for top-level and document fields.

    `lines` must have `line_id` and `raw_line`. Lines that are not a single JSON object are ignored.
    Paths where `declared` is false are silently dropped when the export is read with `schema`.
    """
    fields = F.col("fields")
    paths = F.concat(
        _typed_paths(fields, ""), _typed_paths(F.col("nested"), f"{DOCUMENT}.")
    )
    return (
        with_json_value(lines, "fields", F.col("raw_line"), _JSON_OBJECT)
        .withColumn(
            "nested", F.try_element_at(fields, F.lit(DOCUMENT)).try_cast(_JSON_OBJECT)
        )
        .select("line_id", F.inline(F.array_distinct(paths)))
        .groupBy("path", "json_type")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .withColumn("declared", F.col("path").isin(_declared_paths(schema)))
    )


def _typed_paths(json_object: Column, prefix: str) -> Column:
    """Return the `path` and `json_type` of each entry, or an empty array for null input."""
    sql_types = F.transform(
        F.map_values(json_object),
        lambda value: F.substring_index(F.schema_of_variant(value), "<", 1),
    )
    entries = F.zip_with(
        F.map_keys(json_object),
        sql_types,
        lambda key, dtype: record(
            path=F.concat(F.lit(prefix), key), json_type=_json_type(dtype)
        ),
    )
    return F.coalesce(entries, F.array())


def _json_type(sql_type: Column) -> Column:
    json_type = F.lit("number")
    for sql_name, json_name in _JSON_TYPES.items():
        json_type = F.when(sql_type == sql_name, json_name).otherwise(json_type)
    return json_type


def _declared_paths(schema: StructType) -> list[str]:
    document_type = schema[DOCUMENT].dataType if DOCUMENT in schema.names else None
    nested_names = document_type.names if isinstance(document_type, StructType) else []
    return schema.names + [f"{DOCUMENT}.{name}" for name in nested_names]
