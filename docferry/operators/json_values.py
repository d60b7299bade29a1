"""Strict JSON parsing inside the JVM.

Spark's parser is lenient in two ways that would let malformed input through: it ignores trailing
content after the first value, and it accepts any value for a string field. This module guards
against both.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from docferry.functions.nested import prevent_inlining
from docferry.functions.predicates import all_of

_CORRUPT_RECORD_COLUMN = "_unparsed_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# SQL replacements for the type names in a variant schema, and a pattern that captures those
# names while skipping field names and zero-scale decimals.
_VARIANT_TO_SQL_TYPES = {
    "OBJECT": "STRUCT",
    "VARIANT": "STRING",
    "VOID": "STRING",
    "DECIMAL": "DOUBLE",
}
_VARIANT_TYPE_PATTERN = re.compile(
    r"`[^`]*`|\w+:|DECIMAL\(\d+,0\)|(\w+)(?:\(\d+,\d+\))?"
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in variants, as JSON does. The last value is kept.

    Spark reads this setting at query execution time, so it stays enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_json_value(
    df: DataFrame, name: str, text: Column, dtype: DataType
) -> DataFrame:
    """Parse `text` into column `name`; null unless it is exactly one JSON value of type `dtype`.

    The text is wrapped as the first entry of a two-entry map, with a random sentinel naming both
    the map and its second entry. Any extra content in the text breaks the syntax, adds an entry or
    cuts off the sentinel entry.
    """
    allow_duplicate_keys(df.sparkSession)
    sentinel = uuid4().hex
    schema = (
        StructType()
        .add(sentinel, MapType(StringType(), dtype))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":{{"value":'), text, F.lit(f',"{sentinel}":null}}}}')
    )
    entries = F.col(name)[sentinel]
    expected_keys = F.array(F.lit("value"), F.lit(sentinel))
    is_valid = F.col(name)[_CORRUPT_RECORD_COLUMN].isNull() & (
        F.map_keys(entries) == expected_keys
    )
    return df.withColumn(
        name, prevent_inlining(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    ).withColumn(name, F.when(is_valid, entries["value"]))


def with_typed_json_value(
    df: DataFrame, name: str, text: Column, dtype: DataType
) -> DataFrame:
    """Like `with_json_value`, but also null if a string field holds a non-string value."""
    parsed = with_json_value(df, name, text, _replace_string_type(dtype, VariantType()))
    value = F.col(name)
    typed = F.when(
        _string_fields_are_valid(value, dtype),
        value.cast(_replace_string_type(dtype, StringType())),
    )
    return parsed.withColumn(name, prevent_inlining(typed))


def infer_object_type(df: DataFrame, objects: Column) -> StructType:
    """Infer the narrowest struct that fits all variants in `objects`. Mixed types become strings.

    Spark's JSON reader treats '' as null during schema inference, then fails to parse that same
    line if the field is otherwise numeric. Variant schema inference does not have this problem.
    """
    variant_ddl = df.agg(F.schema_of_variant_agg(objects)).first()[0]
    if variant_ddl == "VOID":
        return StructType()
    return StructType.fromDDL(
        _VARIANT_TYPE_PATTERN.sub(
            lambda m: _VARIANT_TO_SQL_TYPES.get(m[1], m[0]), variant_ddl
        )
    )


def _replace_string_type(dtype: DataType, replacement: DataType) -> DataType:
    """Return a nullable `dtype` with `replacement` for every string type except map keys."""
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(
                    field.name, _replace_string_type(field.dataType, replacement)
                )
                for field in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_replace_string_type(dtype.elementType, replacement))
    if isinstance(dtype, MapType):
        return MapType(
            dtype.keyType, _replace_string_type(dtype.valueType, replacement)
        )
    return replacement if isinstance(dtype, StringType) else dtype


def _string_fields_are_valid(value: Column, dtype: DataType) -> Column:
    """Check that every variant declared as a string in `dtype` holds a string or null."""
    if isinstance(dtype, StructType):
        return all_of(
            _string_fields_are_valid(value[field.name], field.dataType)
            for field in dtype
        )
    if isinstance(dtype, MapType):
        return _string_fields_are_valid(F.map_values(value), ArrayType(dtype.valueType))
    if isinstance(dtype, ArrayType):
        all_valid = F.forall(
            value, lambda item: _string_fields_are_valid(item, dtype.elementType)
        )
        return value.isNull() | all_valid
    if isinstance(dtype, StringType):
        return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
    return F.lit(True)
