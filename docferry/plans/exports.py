"""Parse a raw export into source records for a run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from docferry import files
from docferry.functions.nested import Field
from docferry.sinks.target import IndexTarget
from docferry.sources.json_lines import ParsedExport, conform_lines, parse_lines

log = logging.getLogger(__name__)

# Top-level fields that a run can filter on. They are null if absent from the export.
_SELECTION_SCHEMA = "state string, country string, lastModifiedDate string"


def parse_export_records(
    lines: DataFrame,
    target: IndexTarget,
    schema: StructType | None = None,
    dry: bool = False,
) -> DataFrame:
    """Parse JSON lines into records.

    Without a `schema`, fields present in the target use its types, and `record_id` is an integer.
    Unless `dry` is set, the parsed lines are materialized to avoid reparsing, and the quarantined
    lines and their count are saved with the target's reports.
    """
    if schema is None:
        known_schema = StructType(
            [*target.record_type(), *StructType.fromDDL(_SELECTION_SCHEMA)]
        )
        export = ParsedExport(conform_lines(lines, known_schema))
    else:
        export = ParsedExport(parse_lines(lines, schema))
    if not dry:
        path = target.report_path("export")
        export = export.stored_at(path)
        n_quarantined = export.quarantine.count()
        files.write_json_atomic(
            lines.sparkSession, f"{path}.json", {"lines_quarantined": n_quarantined}
        )
        log.info("%d lines were quarantined", n_quarantined)
    records = export.records
    if schema is None and "record_id" in records.columns:
        return records.withColumn(
            "record_id", Field.of(records, "record_id").whole_number()
        )
    return records
