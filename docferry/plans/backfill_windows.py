"""Compute date ranges that split a full reindex into evenly sized runs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.nested import record
from docferry.functions.predicates import active_before, active_since
from docferry.layout import ALL_COUNTRIES
from docferry.operators.selection import NestedSelection, activity_dates
from docferry.workspace import write_and_reload


def plan_windows(
    records: DataFrame,
    selection: NestedSelection,
    n_windows: int,
    path: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Write and return one row per backfill window, with its job `arguments` and record counts.

    A record's activity date is the later of its two dates. Bounds are approximate quantiles of the
    observed activity dates, with relative error 1 / `accuracy`. `n_due` counts records whose
    activity date is in the window. `n_selected` counts records the run would send, which can be
    higher because either date may satisfy either bound. The `n_undated` records belong to no
    window, and the result is empty if no record has a date.
    """
    if n_windows < 2 or (selection.active_from, selection.active_before) != (
        None,
        None,
    ):
        raise ValueError("it takes two windows or more, and a selection without dates")
    selected = selection.apply(records)
    dates = activity_dates()
    activity = F.greatest(*dates)
    bounds = [
        None,
        *_compute_quantile_bounds(selected, activity, n_windows, accuracy),
        None,
    ]

    def build_window(window_no: int, start: int | None, end: int | None) -> Column:
        return record(
            window_no=F.lit(window_no),
            from_date=F.lit(start).cast("bigint"),
            to_date=F.lit(end).cast("bigint"),
            n_due=F.count_if(
                active_since([activity], start) & active_before([activity], end)
            ),
            n_selected=F.count_if(
                active_since(dates, start) & active_before(dates, end)
            ),
            n_undated=F.count_if(activity.isNull()),
        )

    windows = F.array(
        *[build_window(i, *pair) for i, pair in enumerate(pairwise(bounds), 1)]
    )
    window_counts = selected.agg(
        F.when(F.count(activity) > 0, windows).alias("windows")
    )
    arguments = record(
        states=F.lit(",".join(selection.states)),
        countries=F.lit(",".join(selection.countries or [ALL_COUNTRIES])),
        from_date=F.col("from_date").cast("string"),
        to_date=F.col("to_date").cast("string"),
    )
    return write_and_reload(
        window_counts.select(F.inline("windows")).withColumn("arguments", arguments),
        path,
    )


def _compute_quantile_bounds(
    df: DataFrame, value: Column, n_buckets: int, accuracy: int
) -> list[int]:
    """Map approximate quantiles back to source values, as the sketch's doubles lose precision."""
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    as_double = value.cast("double")
    quantiles = df.agg(F.percentile_approx(as_double, probabilities, accuracy)).first()[
        0
    ]
    if quantiles is None:
        return []
    return list(
        df.agg(*[F.min(F.when(as_double == q, value)) for q in quantiles]).first()
    )
