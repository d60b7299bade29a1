"""Rebuild indexes from scratch or migrate between index formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.functions.nested import Field
from docferry.functions.predicates import is_visible
from docferry.layout import ACCOUNT, HELPER_LISTS, HOME_COUNTRY
from docferry.operators.documents import build_versioned_actions
from docferry.operators.history import get_current_documents, build_history
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.target import IndexTarget, RunReport


def rebuild_by_region(
    records: DataFrame, updates: DataFrame, path: str, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Write and return all currently visible accounts, partitioned by `target`.

    The targets are 'home', 'rest_of_world' and 'unrouted' (accounts with no country, which belong
    to neither index). Accounts are deduplicated to their latest version before filtering on state,
    so an older visible version never replaces a hidden one. All three partitions are written in
    one commit, and a later rebuild replaces them atomically.
    """
    history = build_history(records, updates)
    # Keep hidden versions for deduplication, but null out their bodies to reduce shuffle size.
    body = Field.of(history, "_source").without(HELPER_LISTS)
    history = history.withColumn(
        "_source", F.when(is_visible(F.col("_source.state")), body)
    )
    country = F.col("_source.country")
    target = (
        F.when(country.isNull(), "unrouted")
        .when(country == home_country, "home")
        .otherwise("rest_of_world")
    )
    routed = (
        get_current_documents(history)
        .filter(F.col("_source").isNotNull())
        .select("_id", "version", "_source", target.alias("target"))
    )
    return KeyedTable(records.sparkSession, path, ["_id"]).replace(
        routed, partition_by=["target"]
    )


def migrate_upserts(upsert_index: DataFrame, target: IndexTarget) -> RunReport:
    """Unwrap upsert envelopes and write the bodies to the target, keeping vectors and versions."""
    report = target.write(
        build_versioned_actions(upsert_index, ACCOUNT, document="doc")
    )
    target.save_counters(upsert_index.sparkSession, report.summary())
    return report
