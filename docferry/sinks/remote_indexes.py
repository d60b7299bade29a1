"""Indexes hosted by a search service, which enforces the write semantics itself."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.clients.connectors import Connector, WriteSettings
from docferry.layout import ACCOUNT
from docferry.operators.bulk import (
    BulkWriter,
    bulk_write,
    build_index_requests,
    build_upsert_requests,
)
from docferry.operators.documents import flatten_documents
from docferry.operators.embedding import Embedder
from docferry.operators.upsert import combine_upserts
from docferry.operators.versioning import filter_writable
from docferry.sinks.target import IndexTarget, RunReport, UnsupportedWrite, with_vectors


class ServiceIndex(IndexTarget):
    """The index `name`, accessed through a bulk client.

    Documents that the service would be unable to parse, such as those without a key, are marked as
    failed without being embedded or sent.
    """

    def __init__(self, name: str, writer: BulkWriter, reports_path: str):
        super().__init__(reports_path)
        self.name = name
        self.writer = writer

    def with_batch_size(self, batch_size: int) -> ServiceIndex:
        limits = replace(self.writer.limits, max_items=batch_size)
        return ServiceIndex(
            self.name, replace(self.writer, limits=limits), self.reports_path
        )

    def send(
        self, actions: DataFrame, embedder: Embedder | None = None, strict: bool = False
    ) -> DataFrame:
        """Embed and send versioned actions in one stage, and return the stored outcome of each."""
        prepared = with_vectors(actions, embedder, "_source")
        return self._deliver(build_index_requests(prepared, self.name), strict)

    def send_upserts(self, envelopes: DataFrame) -> DataFrame:
        """Send one upsert per key, and return the stored outcome of each.

        Tasks call the service in nondeterministic order, so envelopes are first combined by key.
        """
        invalid = envelopes.filter(F.col("error").isNotNull()).drop("doc")
        prepared = combine_upserts(envelopes).unionByName(
            invalid.withColumn("copies", F.lit(1)), allowMissingColumns=True
        )
        return self._deliver(build_upsert_requests(prepared, self.name), strict=False)

    def write(self, actions: DataFrame, embedder: Embedder | None = None) -> RunReport:
        return _build_report(self.send(actions, embedder))

    def write_strict(self, actions: DataFrame) -> RunReport:
        """Send the actions, or abort before sending if there are invalid records or duplicate keys.

        Only the service knows the stored versions, so the job can still fail on the first
        rejection. Documents accepted before that point are not rolled back.
        """
        self.check_strict(actions)
        return _build_report(self.send(actions, strict=True))

    def write_upserts(self, envelopes: DataFrame) -> RunReport:
        return _build_report(self.send_upserts(envelopes))

    def _deliver(self, requests: DataFrame, strict: bool) -> DataFrame:
        writer = replace(self.writer, stop_on_rejection=strict)
        return bulk_write(
            requests, writer, self.report_path("outcomes"), F.col("error")
        )


class ConnectorIndex(IndexTarget):
    """An index written through a connector, using its own `options` and the write `settings`.

    A connector reports no per-record outcomes, so tolerant writes are not supported. Its tasks
    write in nondeterministic order, so upserts are combined by key unless `combine_keys` is False.
    """

    def __init__(
        self,
        connector: Connector,
        options: Mapping[str, str],
        reports_path: str,
        settings: WriteSettings = WriteSettings(),
        combine_keys: bool = True,
    ):
        super().__init__(reports_path)
        self.connector = connector
        self.options = dict(options)
        self.settings = settings
        self.combine_keys = combine_keys

    def with_batch_size(self, batch_size: int) -> ConnectorIndex:
        option = self.connector.option_names.get("max_entries")
        if option is None or option in self.options:
            raise UnsupportedWrite(
                "the connector has no free option that takes a batch size"
            )
        index_copy = copy(self)
        index_copy.settings = replace(self.settings, max_entries=batch_size)
        return index_copy

    def write_strict(self, actions: DataFrame) -> RunReport:
        """Write the actions, or abort before writing on any invalid record or duplicate key."""
        report = self.check_strict(actions)
        settings = replace(self.settings, operation="index", version_field="version")
        self.connector.write(
            flatten_documents(actions, "_source"), settings, self.options
        )
        return report

    def write_upserts(self, envelopes: DataFrame) -> RunReport:
        upserts = (
            combine_upserts(envelopes)
            if self.combine_keys
            else filter_writable(envelopes)
        )
        settings = replace(self.settings, operation="upsert", version_field=None)
        self.connector.write(
            upserts.select(ACCOUNT, "version", "doc"), settings, self.options
        )
        return self.report_upserts(envelopes)


def _build_report(outcomes: DataFrame) -> RunReport:
    return RunReport.done(outcomes, outcomes.filter(F.col("outcome") != "indexed"))
