"""Reports that explain why a run includes or excludes records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.audits import selections
from docferry.layout import ACCOUNT, DOCUMENT, REST_OF_WORLD, VISIBLE_STATES
from docferry.operators.selection import NestedSelection, TopLevelSelection
from docferry.queries.common import (
    CORE_MARKETS,
    END_DAY,
    END_MILLIS,
    FIRST_DAY,
    START_MILLIS,
    body_detail,
    table,
)


def select_activity_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter by activity window, flagging records with dates before and after it but none inside."""
    records = table(spark, data_dir, "accounts")
    return selections.filter_active_in_window(records, START_MILLIS, END_MILLIS).select(
        "record_id",
        F.col(ACCOUNT).alias("account_id"),
        body_detail(DOCUMENT, "last_modified"),
        body_detail(DOCUMENT, "last_applied"),
        "straddles",
    )


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records removed by each filter of a rest-of-world run, grouped by country."""
    selection = NestedSelection(
        VISIBLE_STATES, (REST_OF_WORLD,), START_MILLIS, END_MILLIS
    )
    return selections.compute_selection_funnel(
        table(spark, data_dir, "accounts"), selection
    )


def selection_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that only one of the two jobs selects for the same arguments, with the reason."""
    mismatches = selections.diff_selections(
        table(spark, data_dir, "accounts"),
        NestedSelection(VISIBLE_STATES, CORE_MARKETS, START_MILLIS, END_MILLIS),
        TopLevelSelection(VISIBLE_STATES, CORE_MARKETS, FIRST_DAY, END_DAY),
    )
    account_id = F.col(ACCOUNT).alias("account_id")
    return mismatches.select("record_id", account_id, "selected_by", "reason")
