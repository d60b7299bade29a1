"""Queries that apply each filter of the versioned and upsert jobs in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.functions import predicates
from docferry.layout import ACCOUNT, DOCUMENT, REST_OF_WORLD, VISIBLE_STATES
from docferry.operators.selection import TopLevelSelection, activity_dates
from docferry.queries.common import (
    CORE_MARKETS,
    END_DAY,
    END_MILLIS,
    FIRST_DAY,
    START_MILLIS,
    body_detail,
    table,
)


def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose document has a visible state."""
    condition = predicates.is_allowed(F.col(DOCUMENT)["state"], VISIBLE_STATES)
    return _select_details(
        table(spark, data_dir, "accounts").filter(condition), "state"
    )


def filter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose document country is one of the core markets."""
    condition = predicates.in_countries(F.col(DOCUMENT)["country"], CORE_MARKETS)
    return _select_details(
        table(spark, data_dir, "accounts").filter(condition), "country"
    )


def filter_rest_of_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose document country is set and is not the home country."""
    condition = predicates.in_countries(F.col(DOCUMENT)["country"], [REST_OF_WORLD])
    return _select_details(
        table(spark, data_dir, "accounts").filter(condition), "country"
    )


def filter_active_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose last modified or last applied date is in 2024 or later."""
    condition = predicates.active_since(activity_dates(), START_MILLIS)
    active_records = table(spark, data_dir, "accounts").filter(condition)
    return _select_details(active_records, "last_modified", "last_applied")


def filter_active_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose last modified or last applied date is before October 2024."""
    condition = predicates.active_before(activity_dates(), END_MILLIS)
    active_records = table(spark, data_dir, "accounts").filter(condition)
    return _select_details(active_records, "last_modified", "last_applied")


def filter_state_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visible core-market records, filtering on the top-level state and country columns."""
    selection = TopLevelSelection(VISIBLE_STATES, CORE_MARKETS)
    selected = selection.apply(table(spark, data_dir, "accounts"))
    return selected.select(
        "record_id", F.col(ACCOUNT).alias("account_id"), "state", "country"
    )


def filter_modified_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records modified between 2024-01-01 00:00 and 2024-10-01 00:00, inclusive."""
    modified = F.col("lastModifiedDate")
    condition = predicates.modified_between(modified, FIRST_DAY, END_DAY)
    selected = table(spark, data_dir, "accounts").filter(condition)
    return selected.select(
        "record_id",
        F.col(ACCOUNT).alias("account_id"),
        modified.alias("last_modified_date"),
    )


def _select_details(records: DataFrame, *names: str) -> DataFrame:
    detail_columns = [body_detail(DOCUMENT, name) for name in names]
    return records.select(
        "record_id", F.col(ACCOUNT).alias("account_id"), *detail_columns
    )
