"""Reports on which records a selection includes or excludes, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions import predicates
from docferry.layout import ACCOUNT, DOCUMENT
from docferry.operators.selection import (
    NestedSelection,
    Selection,
    TopLevelSelection,
    activity_dates,
)


def count_selected_records(records: DataFrame, selection: Selection) -> DataFrame:
    """Return one row counting records read, records selected and distinct accounts selected."""
    is_selected = selection.predicate(records)
    return records.agg(
        F.count("*").alias("records_read"),
        F.count_if(is_selected).alias("records_selected"),
        F.count_distinct(F.when(is_selected, F.col(ACCOUNT))).alias(
            "accounts_selected"
        ),
    )


def filter_active_in_window(records: DataFrame, start: int, end: int) -> DataFrame:
    """Keep records whose activity overlaps the window. `straddles` means no date falls inside it."""
    dates = activity_dates()
    has_date_in_window = predicates.any_of(
        (date >= start) & (date < end) for date in dates
    )
    return records.filter(
        predicates.active_since(dates, start) & predicates.active_before(dates, end)
    ).withColumn("straddles", predicates.is_false_or_null(has_date_in_window))


def compute_selection_funnel(records: DataFrame, selection: Selection) -> DataFrame:
    """Count records per country by the first filter they fail, plus those that pass all filters."""
    failed_filter = F.col("failed_test")
    return (
        records.withColumn("failed_test", selection.first_failed_test(records))
        .groupBy(F.col(DOCUMENT)["country"].alias("country"))
        .agg(
            F.count("*").alias("n_records"),
            *[
                F.count_if(failed_filter == name).alias(f"dropped_{name}")
                for name in selection.tests(records)
            ],
            F.count_if(failed_filter.isNull()).alias("selected"),
        )
    )


def diff_selections(
    records: DataFrame, nested: NestedSelection, top_level: TopLevelSelection
) -> DataFrame:
    """Return the records matched by exactly one of the two selections.

    `selected_by` names the matching selection and `reason` says why the other excluded the record.
    """

    def get_exclusion_reason(selection: Selection) -> Column:
        failed_filter = selection.first_failed_test(records)
        return F.when(failed_filter.isin("from", "to"), "date").otherwise(failed_filter)

    nested_reason = F.col("nested_objection")
    top_level_reason = F.col("top_level_objection")
    return (
        records.withColumns(
            {
                "nested_objection": get_exclusion_reason(nested),
                "top_level_objection": get_exclusion_reason(top_level),
            }
        )
        .filter(nested_reason.isNull() != top_level_reason.isNull())
        .select(
            *records.columns,
            F.when(nested_reason.isNull(), "nested")
            .otherwise("top_level")
            .alias("selected_by"),
            F.coalesce(nested_reason, top_level_reason).alias("reason"),
        )
    )
