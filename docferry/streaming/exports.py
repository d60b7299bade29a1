"""Ingest export files as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docferry.sources.json_lines import parse_lines, stream_lines
from docferry.streaming.checkpoints import Checkpoint


def start_export_ingest(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    path: str,
    checkpoint: Checkpoint,
) -> StreamingQuery:
    """Append typed records and quarantined lines to `path`, to be read by `ParsedExport.open`.

    The two tables are partitions of one file sink, so each line is parsed once and each micro-batch
    is committed to both atomically and exactly once.
    """
    parsed_df = parse_lines(stream_lines(spark, input_dir), schema)
    return (
        checkpoint.writer(parsed_df)
        .partitionBy("verdict")
        .format("parquet")
        .start(path)
    )
