"""The common index interface: tolerant, strict and upsert write modes, and their run reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry import files
from docferry.functions.outcomes import counters
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.operators import versioning
from docferry.operators.embedding import Embedder, embed_bodies
from docferry.operators.skew import salted_left_join
from docferry.workspace import materialize, write_and_reload

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Write outcomes for the selected records.

    `rejected` lists each conflict and failure. `unpaired` lists the records whose job texts could
    not be sent to the model. `unembedded` lists the records written without a new vector, which
    are counted in `model_failures`. All three read stored tables, so they cause no recomputation.
    """

    result: Literal["dry", "done", "aborted"]
    selected: int
    docs_indexed: int = 0
    version_conflicts: int = 0
    docs_failed: int = 0
    model_failures: int = 0
    rejected: DataFrame | None = field(default=None, repr=False, compare=False)
    unpaired: DataFrame | None = field(default=None, repr=False, compare=False)
    unembedded: DataFrame | None = field(default=None, repr=False, compare=False)

    def summary(self) -> dict[str, str | int]:
        """Return the result and the counts as a dict."""
        return {
            entry.name: getattr(self, entry.name)
            for entry in fields(self)
            if entry.repr
        }

    @classmethod
    def done(cls, outcomes: DataFrame, rejected: DataFrame) -> RunReport:
        """Build a report by counting records per `outcome`, weighted by `copies` if present.

        Unlike accumulators, this does not double-count when tasks are retried.
        """
        copies = F.col("copies") if "copies" in outcomes.columns else 1
        totals = outcomes.agg(*counters(F.col("outcome"), copies)).first().asDict()
        return cls("done", sum(totals.values()), **totals, rejected=rejected)


class StrictWriteAborted(RuntimeError):
    """A strict write encountered a conflict or a failure. `report.rejected` lists the records."""

    def __init__(self, report: RunReport):
        super().__init__(f"nothing was written: {report}")
        self.report = report


class UnsupportedWrite(ValueError):
    """The target does not support the requested write. Nothing has been written."""


def with_vectors(df: DataFrame, embedder: Embedder | None, body_col: str) -> DataFrame:
    """If an embedder is given, embed valid bodies and null out those of rows with an `error`."""
    if embedder is None:
        return df
    valid_body = F.when(F.col("error").isNull(), F.col(body_col))
    return embed_bodies(df.withColumn(body_col, valid_body), embedder, body_col)


class IndexTarget:
    """Base class for index sinks. Each subclass supports a subset of the three write modes."""

    def __init__(self, reports_path: str):
        self.reports_path = reports_path

    def record_type(self) -> StructType:
        """Return the expected source schema for the fields that this index constrains."""
        document_ddl = f"struct<{ACCOUNT}: bigint, state: string, country: string>"
        return StructType.fromDDL(
            f"{ACCOUNT} bigint, version bigint, {DOCUMENT} {document_ddl}"
        )

    def write(self, actions: DataFrame, embedder: Embedder | None = None) -> RunReport:
        """Write with external versioning, continuing after conflicts and failures.

        If an embedder is given, the bodies must still contain their helper lists.
        """
        raise UnsupportedWrite(
            f"{type(self).__name__} takes no tolerant versioned writes"
        )

    def write_strict(self, actions: DataFrame) -> RunReport:
        """Write with external versioning, raising on any conflict or failure."""
        raise UnsupportedWrite(f"{type(self).__name__} takes no strict writes")

    def check_strict(
        self, actions: DataFrame, stored: DataFrame | None = None
    ) -> RunReport:
        """Validate a strict write and return its report, or raise `StrictWriteAborted`.

        Document bodies are not read. Without the `stored` versions, only invalid records and
        duplicate keys can be detected.
        """
        headers = versioning.headers(actions)
        stored = headers.limit(0) if stored is None else stored
        report = RunReport(
            "done",
            **versioning.compute_expected_counters(headers, stored).first().asDict(),
        )
        rejected = versioning.rejected(
            headers, versioning.get_accepted_actions(headers, stored)
        )
        violations = salted_left_join(
            rejected, versioning.get_stored_versions(stored), "_id", "sequence"
        )
        if report.docs_indexed < report.selected:
            saved = self.save_report("offenders", violations)
            aborted_report = replace(
                report, result="aborted", docs_indexed=0, rejected=saved
            )
            raise StrictWriteAborted(aborted_report)
        return replace(report, rejected=violations.limit(0))

    def upsert(
        self, envelopes: DataFrame, embedder: Embedder | None = None
    ) -> RunReport:
        """Merge envelopes into the stored documents field by field.

        Embedded envelopes are materialized first, so that reporting does not call the model again.
        """
        if embedder is None:
            return self.write_upserts(envelopes)
        embedded = materialize(with_vectors(envelopes, embedder, "doc"), "embedded")
        failed = embedded.select("sequence", ACCOUNT, "model_error").dropna(
            subset="model_error"
        )
        failed = self.save_report("unembedded", failed)
        report = self.write_upserts(embedded.drop("model_error"))
        return replace(report, model_failures=failed.count(), unembedded=failed)

    def write_upserts(self, envelopes: DataFrame) -> RunReport:
        raise UnsupportedWrite(f"{type(self).__name__} takes no upserts")

    def report_upserts(self, envelopes: DataFrame) -> RunReport:
        """Build an upsert report in one scan, counting each error-free envelope as indexed."""
        outcome = (
            F.when(F.col("error").isNull(), "indexed")
            .otherwise("failed")
            .alias("outcome")
        )
        outcomes = envelopes.select("sequence", ACCOUNT, "version", "error", outcome)
        observation = Observation()
        observed = outcomes.observe(observation, *counters(F.col("outcome")))
        rejected = self.save_report(
            "rejected", observed.filter(F.col("outcome") == "failed")
        )
        return RunReport(
            "done", sum(observation.get.values()), **observation.get, rejected=rejected
        )

    def with_batch_size(self, batch_size: int) -> IndexTarget:
        """Return this index with `batch_size` documents per request, if it batches its writes."""
        return self

    def report_path(self, name: str) -> str:
        path = files.generate_unique_name(f"{self.reports_path}/{name}")
        log.info("the report '%s' goes to %s", name, path)
        return path

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        return write_and_reload(df, self.report_path(name))

    def save_counters(self, spark: SparkSession, counts: Mapping[str, object]) -> None:
        files.write_json_atomic(spark, f"{self.report_path('counters')}.json", counts)
