"""Batch reindex jobs using external versioning or upserts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from docferry.audits.collection import find_mismatched_job_lists
from docferry.clients.protocols import ModelFactory, RetryPolicy
from docferry.functions.payload import PayloadLayout
from docferry.operators.batching import BatchLimits
from docferry.operators.documents import (
    build_strict_actions,
    build_upsert_envelopes,
    build_versioned_actions,
)
from docferry.operators.embedding import Embedder, OnError
from docferry.plans.arguments import InvalidArguments, JobArguments
from docferry.sinks.target import IndexTarget, RunReport, StrictWriteAborted

log = logging.getLogger(__name__)


def reindex(
    records: DataFrame,
    arguments: JobArguments,
    target: IndexTarget,
    model: ModelFactory | None = None,
    sequence: str = "record_id",
) -> RunReport:
    """Write each selected record to the target if it is newer than the stored version.

    Mode 'default' drops helper lists from bodies and optionally adds an embedding; a model
    error fails the job. Mode 'fragile' writes full documents keyed by their nested account
    ID, and any conflict or failure fails the job.
    """

    def write(selected: DataFrame, target: IndexTarget) -> RunReport:
        if arguments.mode == "fragile":
            return target.write_strict(build_strict_actions(selected, sequence))
        embedder = _embedder(arguments, model, "parallel", "raise")
        if embedder is None:
            return target.write(build_versioned_actions(selected, sequence))
        mismatched = target.save_report(
            "unpaired", find_mismatched_job_lists(selected, sequence)
        )
        report = target.write(
            build_versioned_actions(selected, sequence, drop=()), embedder
        )
        return replace(report, unpaired=mismatched)

    return _run_reindex(records, arguments, target, write)


def reindex_by_upsert(
    records: DataFrame,
    arguments: JobArguments,
    target: IndexTarget,
    model: ModelFactory | None = None,
    sequence: str = "record_id",
) -> RunReport:
    """Upsert the selected records into the target, merging fields in `sequence` order.

    If a model call fails, its documents get no new vector and the job continues. Upserts cannot
    conflict, so mode 'fragile' differs from 'default' only in that it skips embedding.
    """

    def write(selected: DataFrame, target: IndexTarget) -> RunReport:
        embedder = _embedder(arguments, model, "structured", "null")
        return target.upsert(build_upsert_envelopes(selected, sequence), embedder)

    return _run_reindex(records, arguments, target, write)


def _run_reindex(
    records: DataFrame,
    arguments: JobArguments,
    target: IndexTarget,
    write: Callable[[DataFrame, IndexTarget], RunReport],
) -> RunReport:
    """Write the selected records and save the counters. A dry run only scans the selection."""
    log.info("starting with %s", arguments)
    try:
        if arguments.batch_size is not None:
            target = target.with_batch_size(arguments.batch_size)
        selected = arguments.selection.apply(records)
        if arguments.mode == "dry":
            report = RunReport("dry", _scan_and_count(selected))
        else:
            report = write(selected, target)
            target.save_counters(records.sparkSession, report.summary())
    except Exception as error:
        log.error("the run failed: %s", error)
        if isinstance(error, StrictWriteAborted):
            target.save_counters(records.sparkSession, error.report.summary())
        raise
    log.info("finished with %s", report)
    return report


def _scan_and_count(df: DataFrame) -> int:
    """Force a full scan of all columns and count the rows in the same pass."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["rows"]


def _embedder(
    arguments: JobArguments,
    model: ModelFactory | None,
    layout: PayloadLayout,
    on_error: OnError,
) -> Embedder | None:
    if not arguments.embeds:
        return None
    if model is None:
        raise InvalidArguments("embedding was asked for, but no model was given")
    limits = BatchLimits(arguments.model_batch_size)
    return Embedder(model, layout, limits, on_error=on_error, retry=RetryPolicy())
