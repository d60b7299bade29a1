"""Read and parse raw JSON Lines exports, which may contain malformed lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.functions.conform import (
    conform_to_type,
    find_first_type_mismatch,
    with_unknown_fields,
)
from docferry.functions.nested import prevent_inlining
from docferry.layout import TYPE_MISMATCH
from docferry.operators.json_values import (
    infer_object_type,
    with_json_value,
    with_typed_json_value,
)
from docferry.sources.collection import stream_reader
from docferry.workspace import write_and_reload

LINE_END = "\n"


def write_text_lines(lines: DataFrame, folder: str) -> None:
    """Append the single column of `lines` to a folder of text files."""
    lines.write.mode("append").text(folder, lineSep=LINE_END)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, lineSep=LINE_END)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_reader(spark).text(folder, lineSep=LINE_END)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank line in the `value` column. Supports batch and streaming DataFrames.

    A line containing one JSON object that matches `schema` produces a `record` with the `verdict`
    'loaded'. Any other line is kept verbatim in `bad_line` and marked 'quarantined'.
    """
    return _with_parse_status(
        with_typed_json_value(
            _drop_blank_lines(lines), "record", F.col("value"), schema
        )
    )


def conform_lines(lines: DataFrame, known_schema: StructType) -> DataFrame:
    """Parse like `parse_lines`, using the types in `known_schema` and inferring all other fields.

    Only lines that are not a single JSON object are quarantined. A record with a type mismatch in
    a known field is loaded with the reason in `TYPE_MISMATCH`, so that jobs count it as failed.
    """
    variants = _with_variants(_drop_blank_lines(lines))
    variant_col = F.col("variant")

    def infer_schema(objects: Column) -> StructType:
        return infer_object_type(
            variants.select(F.explode(objects).alias("variant")), variant_col
        )

    schema = with_unknown_fields(variant_col, known_schema, infer_schema)
    reason = F.concat(
        F.lit("wrong_type: "), find_first_type_mismatch(variant_col, schema)
    )
    typed = variants.withColumn(
        "record", prevent_inlining(conform_to_type(variant_col, schema))
    )
    return _with_parse_status(
        typed.withColumn("record", F.col("record").withField(TYPE_MISMATCH, reason))
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("value").rlike(r"\S"))


def _with_parse_status(parsed: DataFrame) -> DataFrame:
    is_malformed = F.col("record").isNull()
    return parsed.select(
        "record",
        F.when(is_malformed, F.col("value")).alias("bad_line"),
        F.when(is_malformed, "quarantined").otherwise("loaded").alias("verdict"),
    )


@dataclass(frozen=True)
class ParsedExport:
    """The output of `parse_lines`, partitioned by `verdict` when stored."""

    lines: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: StructType) -> ParsedExport:
        data_schema = StructType().add("record", schema).add("bad_line", "string")
        return cls(
            spark.read.schema(data_schema.add("verdict", "string")).parquet(path)
        )

    def stored_at(self, path: str) -> ParsedExport:
        """Materialize the records and quarantined lines at `path`, so that parsing runs once."""
        return ParsedExport(
            write_and_reload(self.lines, path, partition_by=["verdict"])
        )

    @property
    def records(self) -> DataFrame:
        """The successfully parsed records, with exactly the declared fields and types."""
        return self.lines.filter(F.col("verdict") == "loaded").select("record.*")

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.filter(F.col("verdict") == "quarantined").select("bad_line")


def parse_export(spark: SparkSession, folder: str, schema: StructType) -> ParsedExport:
    """Parse an export lazily. It is parsed again on every read."""
    return ParsedExport(parse_lines(read_lines(spark, folder), schema))


def ingest_export(
    spark: SparkSession, folder: str, schema: StructType, path: str
) -> ParsedExport:
    """Parse an export once and write its records and quarantined lines to `path`."""
    return parse_export(spark, folder, schema).stored_at(path)


def _with_objects(lines: DataFrame, text: Column) -> DataFrame:
    """Add `object`, which is null unless the text is exactly one JSON object."""
    return with_json_value(lines, "object", text, StructType())


def _with_variants(lines: DataFrame) -> DataFrame:
    """Add `variant`, the parsed line if it is exactly one JSON object."""
    variant = F.when(F.isnotnull("object"), F.try_parse_json("value"))
    return _with_objects(lines, F.col("value")).withColumn(
        "variant", prevent_inlining(variant)
    )


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines that are a single JSON object, using a schema inferred from all lines.

    Every field is kept, however rare. Integers mixed with fractional numbers widen to a fractional
    type, and any other mix of types falls back to string. The job fails if an object still does
    not match the schema.
    """
    lines = read_lines(spark, folder)
    line = F.col("value")
    record = F.col("record")
    schema = infer_object_type(_with_variants(lines), F.col("variant"))
    parsed = with_json_value(lines, "record", line, schema)
    objects = _with_objects(parsed, F.when(record.isNull(), line))
    schema_error = F.raise_error(
        F.concat(F.lit("a line does not fit the inferred schema: "), line)
    )
    is_record = F.when(F.isnotnull("object"), schema_error).otherwise(
        record.isNotNull()
    )
    return objects.filter(is_record).select("record.*")
