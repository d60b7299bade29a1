"""Indexes stored as Parquet tables, with the write semantics implemented in Spark.

Indexes are `bucketed` by key by default. This shuffles the seed once and avoids shuffling the
index on later loads. It is not worth the cost for a copy that receives only one load.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.functions.nested import Field
from docferry.functions.outcomes import counters
from docferry.layout import ACCOUNT, DOCUMENT, PURGED
from docferry.operators import versioning
from docferry.operators.embedding import Embedder, embed_bodies
from docferry.operators.upsert import upsert_merge
from docferry.sinks.buckets import default_bucket_count
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.target import IndexTarget, RunReport, UnsupportedWrite
from docferry.workspace import materialize


def _default_reports_path(path: str) -> str:
    return f"{path.rstrip('/')}-reports"


def _validate_key_type(incoming: DataFrame, stored: DataFrame, key: str) -> None:
    """Reject mismatched join key types, since an implicit cast could make '7' and '07' equal."""
    actual, expected = (
        df.schema[key].dataType.simpleString() for df in (incoming, stored)
    )
    if actual != expected:
        raise UnsupportedWrite(
            f"the index has {expected} keys, but the load has {actual} keys"
        )


def _get_record_schema(table: KeyedTable, body_col: str) -> StructType:
    key = F.col(*table.keys).alias(ACCOUNT)
    document = F.col(body_col).alias(DOCUMENT)
    return table.read().select(key, "version", document).schema


class VersionedIndex(IndexTarget):
    """An externally versioned index with columns `_id`, `version` and `_source` (the body).

    Written documents also get `written_by`, set to the `run` name, and the `sequence` of their
    source record. `seed` is an existing index to start from. Reports are written to a sibling
    folder of `path` by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: DataFrame | None = None,
        run: str | None = None,
        reports_path: str | None = None,
        bucketed: bool = True,
    ):
        self.run = run or f"run-{uuid4().hex[:12]}"
        buckets = default_bucket_count(spark) if bucketed else None
        self.table = KeyedTable(spark, path, ["_id"], seed, buckets=buckets)
        super().__init__(f"{reports_path or _default_reports_path(path)}/{self.run}")

    def read(self) -> DataFrame:
        """Return the documents, excluding the tombstones that keep purged versions in `table`."""
        entries = self.table.read()
        return entries.filter(Field.of(entries, PURGED).column.isNull()).drop(PURGED)

    def record_type(self) -> StructType:
        return (
            _get_record_schema(self.table, "_source")
            if self.table.exists()
            else super().record_type()
        )

    def would_take(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates newer than the stored version. Expects one candidate per key."""
        if not self.table.exists():
            return candidates
        stored = (
            self.table.lookup(candidates)
            if self.table.has_commits()
            else self.table.read()
        )
        _validate_key_type(candidates, stored, "_id")
        return versioning.filter_newer_than_stored(candidates, stored)

    def winners(
        self, actions: DataFrame, ties: Sequence[str] = ("sequence",)
    ) -> DataFrame:
        """Materialize the headers of the actions the index would accept, without reading bodies."""
        latest = versioning.get_latest_actions(
            actions.select("_id", "version", "error", *ties), ties
        )
        return materialize(self.would_take(latest), "winners")

    def put(self, documents: DataFrame, embedder: Embedder | None = None) -> DataFrame:
        """Write one document per key without checking versions, and return the stored rows."""
        if embedder is not None:
            documents = embed_bodies(documents, embedder, "_source")
        with_lineage = documents.select(
            "_id", "version", "_source", "sequence", F.lit(self.run).alias("written_by")
        )
        return self.table.merge(with_lineage)

    def merge(
        self,
        actions: DataFrame,
        embedder: Embedder | None = None,
        ties: Sequence[str] = ("sequence",),
    ) -> DataFrame:
        """Write and return the accepted actions. Rejected actions are not sent to the model."""
        if not self.table.exists():
            return self.put(versioning.get_latest_actions(actions, ties), embedder)
        documents = versioning.join_action_bodies(
            self.winners(actions, ties), actions, ties
        )
        return self.put(documents, embedder)

    def write(self, actions: DataFrame, embedder: Embedder | None = None) -> RunReport:
        """Write the accepted actions and report the outcomes.

        The `decisions` report is saved first, since it also determines which bodies to fetch.
        """
        accepted = self.would_take(
            versioning.get_latest_actions(versioning.headers(actions))
        )
        outcome_counts = versioning.count_action_outcomes(actions, accepted)
        observation = Observation()
        _, *rejection_counters = counters(F.col("outcome"), F.col("copies"))
        observed = outcome_counts.observe(
            observation, F.count_if("wins").alias("docs_indexed"), *rejection_counters
        )
        decisions = self.save_report("decisions", observed)
        if self.table.exists():
            self.put(
                versioning.join_action_bodies(decisions.filter("wins"), actions),
                embedder,
            )
        else:
            self.merge(actions, embedder)
        rejected = versioning.filter_unwritten(decisions)
        return RunReport(
            "done", sum(observation.get.values()), **observation.get, rejected=rejected
        )

    def write_strict(self, actions: DataFrame) -> RunReport:
        """Validate all actions before writing, so that an abort leaves the index unchanged.

        The index must exist. Validation does not read document bodies.
        """
        stored = self.table.read()
        _validate_key_type(actions, stored, "_id")
        report = self.check_strict(actions, stored)
        self.put(actions)
        return report


class UpsertIndex(IndexTarget):
    """An index with columns `accountId`, `version` and `doc` (the body), updated field by field.

    `seed` is an existing index to start from. Reports are written to a sibling folder of `path` by
    default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: DataFrame | None = None,
        reports_path: str | None = None,
        bucketed: bool = True,
    ):
        buckets = default_bucket_count(spark) if bucketed else None
        self.table = KeyedTable(spark, path, [ACCOUNT], seed, buckets=buckets)
        super().__init__(reports_path or _default_reports_path(path))

    def read(self) -> DataFrame:
        return self.table.read()

    def record_type(self) -> StructType:
        return (
            _get_record_schema(self.table, "doc")
            if self.table.exists()
            else super().record_type()
        )

    def merge(self, envelopes: DataFrame, track_order: bool = False) -> None:
        """Upsert the envelopes that have no error. See `upsert_merge` for `track_order`."""
        if self.table.has_commits():
            stored = self.table.lookup(envelopes)
            write = self.table.merge
        else:
            # The first commit copies the whole seed anyway, so copy and upsert in a single join.
            empty_df = envelopes.select(ACCOUNT, "version", "doc").limit(0)
            stored = self.read() if self.table.exists() else empty_df
            write = self.table.replace
        _validate_key_type(envelopes, stored, ACCOUNT)
        write(upsert_merge(stored, envelopes, track_order))

    def write_upserts(self, envelopes: DataFrame) -> RunReport:
        self.merge(envelopes)
        return self.report_upserts(envelopes)
