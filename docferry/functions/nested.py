"""Access to nested values whose schema is only known at run time."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    FractionalType,
    NullType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True, eq=False)
class Field:
    """A column paired with its data type.

    Spark rejects a plan that references a field missing from the schema. Documents have optional
    fields, so this class reads missing fields as null. Schema inference falls back to JSON strings
    for mixed-type values; objects and arrays inside those strings remain accessible.
    """

    column: Column
    dtype: DataType

    @classmethod
    def absent(cls) -> Field:
        return cls(F.lit(None), NullType())

    @classmethod
    def required(cls, df: DataFrame, name: str) -> Field:
        """Return the top-level column with exactly this name, raising if it is missing."""
        return cls(F.col(f"`{name}`"), df.schema[name].dataType)

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Field:
        """Return the top-level column with exactly this name, or a null field if it is missing."""
        return cls.required(df, name) if name in df.columns else cls.absent()

    @property
    def is_absent(self) -> bool:
        return isinstance(self.dtype, NullType)

    @property
    def names(self) -> list[str]:
        """The field names of a struct, or an empty list for any other type."""
        return self.dtype.names if isinstance(self.dtype, StructType) else []

    def __getitem__(self, name: str) -> Field:
        if name in self.names:
            return Field(self._extract(name), self.dtype[name].dataType)
        if isinstance(self.dtype, StringType):
            return Field(F.get_json_object(self.column, f"$['{name}']"), self.dtype)
        return self if self.is_absent else Field.absent()

    def _extract(self, name: str) -> Column:
        """Extract a field, by position if names differ only by case and are ambiguous to Spark."""
        if sum(other.lower() == name.lower() for other in self.names) == 1:
            return self.column[name]
        indexed_fields = [
            StructField(str(i), field.dataType) for i, field in enumerate(self.dtype)
        ]
        return self.column.cast(StructType(indexed_fields))[str(self.names.index(name))]

    def is_present(self) -> Column:
        """Check that the value is not null.

        Spark scans the whole struct if the plan uses none of its fields. To enable nested schema
        pruning, also reference an atomic field in a comparison that is false for a null struct.
        """
        atomic_names = [
            name
            for name in self.names
            if isinstance(self.dtype[name].dataType, AtomicType)
        ]
        if not atomic_names:
            return self.column.isNotNull()
        atomic_col = self._extract(atomic_names[0])
        return self.column.isNotNull() | (atomic_col <= atomic_col).eqNullSafe(True)

    def typed(self, type_name: str) -> Column:
        """Cast the value to `type_name`, returning null if the cast fails."""
        if self.dtype.simpleString() == type_name:
            return self.column
        return self.column.try_cast(type_name)

    def whole_number(self) -> Column:
        """Cast to bigint, accepting quoted integers. Fractions and non-numbers become null."""
        number = self.typed("bigint")
        if isinstance(self.dtype, FractionalType):
            return F.when(self.column == number, number)
        return number

    def text(self) -> Column:
        """Cast the value to string, replacing null with ''."""
        return F.coalesce(self.typed("string"), F.lit(""))

    def as_list(self) -> Field:
        """Convert the value to an array, replacing null with an empty array."""
        if isinstance(self.dtype, ArrayType):
            return Field(F.coalesce(self.column, F.array()), self.dtype)
        array_type = ArrayType(StringType())
        return Field(
            F.from_json(self.typed("string"), array_type), array_type
        ).as_list()

    def pluck(self, name: str) -> Field:
        """Extract one field from each struct in an array, so the scan can prune the others."""
        element_type = getattr(self.dtype, "elementType", None)
        if isinstance(element_type, StructType) and name in element_type.names:
            return Field(self.column[name], ArrayType(element_type[name].dataType))
        return Field(
            self.each(lambda item: item[name].typed("string")), ArrayType(StringType())
        )

    def length(self) -> Column:
        """Return the array length, or 0 for null."""
        return F.size(self.as_list().column)

    def each(self, func: Callable[[Field], Column]) -> Column:
        """Apply `func` to each array element, preserving order. The result is never null."""
        items = self.as_list()
        return F.transform(
            items.column, lambda item: func(Field(item, items.dtype.elementType))
        )

    def without(self, names: Collection[str]) -> Column:
        """Drop the named struct fields, matching case-sensitively. A null struct stays null.

        The struct is rebuilt from the remaining fields because `Column.dropFields` ignores case
        and does not prune the dropped fields from the scan.
        """
        remaining_names = [name for name in self.names if name not in names]
        if remaining_names == self.names:
            return self.column
        fields = [self._extract(name).alias(name) for name in remaining_names]
        return F.when(self.column.isNotNull(), F.struct(*fields))


def record(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return F.explode(F.array(value))
