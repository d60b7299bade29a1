"""Conform mixed-type JSON to the existing schema of an index.

Quoted integers are cast to integers, a single string is wrapped when an array of strings is
expected, and any value can be cast to string. Otherwise types must match. Keys are case-sensitive.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def with_unknown_fields(
    value: Column,
    known_schema: StructType,
    infer_schema: Callable[[Column], StructType],
) -> StructType:
    """Extend `known_schema` with the additional fields of a variant column, at every depth.

    `infer_schema` returns the schema of all objects in an array column. It is called again for each
    known struct that has a non-object value in some row, since mixed types hide the object fields.
    An object that is always empty becomes a string, as Parquet cannot store empty structs.
    """

    def merge_types(
        values: Column, known: DataType | None, inferred: DataType | None
    ) -> DataType:
        if isinstance(known, StructType) and not isinstance(
            inferred, StructType | None
        ):
            inferred = infer_schema(F.filter(values, _is_object))
        dtype = inferred if known is None else known
        if isinstance(dtype, ArrayType):
            items = F.flatten(F.array_compact(F.transform(values, _cast_to_array)))
            element_types = (getattr(t, "elementType", t) for t in (known, inferred))
            return ArrayType(merge_types(items, *element_types))
        if not isinstance(dtype, StructType):
            return dtype
        known_fields = _field_types(known)
        inferred_fields = _field_types(inferred)
        merged = StructType()
        for name in known_fields | inferred_fields:
            field_values = F.transform(
                values, lambda item: _get_variant_field(item, name)
            )
            merged.add(
                name,
                merge_types(
                    field_values, known_fields.get(name), inferred_fields.get(name)
                ),
            )
        return merged if merged.names else StringType()

    return merge_types(F.array(value), known_schema, VariantType())


def conform_to_type(value: Column, dtype: DataType) -> Column:
    """Cast a variant to `dtype`, replacing incompatible values with null at any depth.

    Spark cannot store field names that differ only by case, so later ones get a numeric suffix.
    """
    variant_type = _variant_type(value)
    if isinstance(dtype, StructType):
        fields = [
            conform_to_type(
                _get_variant_field(value, field.name), field.dataType
            ).alias(name)
            for field, name in zip(dtype, _disambiguate_field_names(dtype.names))
        ]
        return F.when(_is_object(value), F.struct(*fields))
    if dtype == ArrayType(StringType()):
        singleton_array = F.when(
            variant_type == "STRING", F.array(value.cast("string"))
        )
        return F.coalesce(value.try_cast(dtype), singleton_array)
    if isinstance(dtype, ArrayType):
        return F.transform(
            _cast_to_array(value), lambda item: conform_to_type(item, dtype.elementType)
        )
    if isinstance(dtype, IntegralType):
        return value.cast("string").try_cast(dtype)
    if isinstance(dtype, NumericType):
        return F.when(~variant_type.isin("STRING", "BOOLEAN"), value.try_cast(dtype))
    if isinstance(dtype, BooleanType):
        return F.when(variant_type == "BOOLEAN", value.cast(dtype))
    return value.try_cast(dtype)


def find_first_type_mismatch(value: Column, dtype: DataType, path: str = "$") -> Column:
    """Return the path of a variant's first non-null value incompatible with `dtype`, or null."""
    if isinstance(dtype, StructType):
        is_compatible = _is_object(value)
        nested_mismatches = [
            find_first_type_mismatch(
                _get_variant_field(value, field.name),
                field.dataType,
                f"{path}.{field.name}",
            )
            for field in dtype
            if not isinstance(field.dataType, StringType)
        ]
    elif isinstance(dtype, ArrayType) and not isinstance(dtype.elementType, StringType):
        items = _cast_to_array(value)
        mismatches = F.transform(
            items,
            lambda item: find_first_type_mismatch(item, dtype.elementType, f"{path}[]"),
        )
        is_compatible = items.isNotNull()
        nested_mismatches = [F.get(F.array_compact(mismatches), 0)]
    else:
        is_compatible = conform_to_type(value, dtype).isNotNull()
        nested_mismatches = []
    is_present = value.isNotNull() & ~F.is_variant_null(value)
    return F.coalesce(F.when(~is_compatible & is_present, path), *nested_mismatches)


def _field_types(dtype: DataType | None) -> dict[str, DataType]:
    return (
        {field.name: field.dataType for field in dtype}
        if isinstance(dtype, StructType)
        else {}
    )


def _disambiguate_field_names(names: list[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}_{suffix}" for suffix in count(1)
        )
        unique_name = next(c for c in candidates if c.lower() not in used_names)
        used_names[unique_name.lower()] = unique_name
    return list(used_names.values())


def _variant_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _cast_to_single_field_struct(value: Column, name: str) -> Column:
    return value.try_cast(StructType([StructField(name, VariantType())]))


def _get_variant_field(value: Column, name: str) -> Column:
    return _cast_to_single_field_struct(value, name)[name]


def _is_object(value: Column) -> Column:
    return _cast_to_single_field_struct(value, "any").isNotNull()


def _cast_to_array(value: Column) -> Column:
    return value.try_cast(ArrayType(VariantType()))
