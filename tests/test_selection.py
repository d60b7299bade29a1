import logging

import pytest

from docferry.operators.selection import NestedSelection
from docferry.plans.arguments import (
    InvalidArguments,
    upsert_arguments,
    versioned_arguments,
)
from tests.records import make_df, record, records

BASE_ARGS = {"states": "PUBLIC", "countries": "all"}


def selected(selection, df):
    return sorted(row.record_id for row in selection.apply(df).collect())


def test_date_bounds_can_be_satisfied_by_different_columns(spark):
    dates = [
        (100, None),
        (200, None),
        (None, 150),
        (50, 250),
        (50, 99),
        (200, 250),
        (None, None),
    ]
    rows = [
        record(n, n, lastModified=a, jsLastAppliedDate=b)
        for n, (a, b) in enumerate(dates)
    ]
    selection = NestedSelection(("PUBLIC",), None, 100, 200)
    assert selected(selection, records(spark, *rows)) == [0, 2, 3]


@pytest.mark.parametrize(
    ("countries", "kept"),
    [
        ("all", ["US", "CA", "us", "", None]),
        ("US,CA", ["US", "CA"]),
        ("US, CA", ["US"]),
        ("ROW", ["CA", "us", ""]),
        ("US,ROW", ["CA", "us", ""]),
        ("all,CA", ["CA"]),
        ("", [""]),
    ],
)
def test_country_filter_uses_values_without_normalization(spark, countries, kept):
    values = ["US", "CA", "us", "", None]
    df = records(
        spark, *[record(n, n, country=value) for n, value in enumerate(values)]
    )
    selection = versioned_arguments(BASE_ARGS | {"countries": countries}).selection
    assert [values[n] for n in selected(selection, df)] == kept


def test_home_country_is_configurable(spark):
    df = records(spark, record(1, 1), record(2, 2, country="DE"))
    assert selected(NestedSelection(("PUBLIC",), ("ROW",), home="DE"), df) == [1]


@pytest.mark.parametrize("date_type", ["timestamp_ntz", "string"])
def test_upsert_job_date_bounds_are_inclusive(spark, date_type):
    timestamps = [
        "2023-12-31T23:59:59.999",
        "2024-01-01T00:00:00",
        "2024-02-01T00:00:00.000",
    ]
    timestamps += ["2024-02-01T00:00:00.001", None]
    df = make_df(
        spark,
        f"record_id bigint, state string, country string, lastModifiedDate {date_type}",
        [
            {"record_id": n, "state": "A", "lastModifiedDate": ts}
            for n, ts in enumerate(timestamps)
        ],
    )
    bounded = {
        "states": "A",
        "from_date": "2024-01-01",
        "to_date": "2024-02-01T01:00+01:00",
    }
    assert selected(upsert_arguments(bounded).selection, df) == [1, 2]
    unbounded = {"states": "A", "countries": "", "from_date": "", "to_date": None}
    assert selected(upsert_arguments(unbounded).selection, df) == [0, 1, 2, 3, 4]


def test_upsert_job_treats_country_values_as_literals(spark):
    selection = upsert_arguments({"states": "PUBLIC", "countries": "all"}).selection
    assert selected(selection, records(spark, record(1, 1))) == []


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("mode", "DRY"),
        ("states", None),
        ("countries", None),
        ("from_date", "2024-06-01"),
        ("to_date", ""),
        ("to_date", "1" * 19),
        ("batch_size", "0"),
        ("model_batch_size", "-1"),
    ],
)
def test_invalid_argument_error_includes_argument_name(name, value):
    with pytest.raises(InvalidArguments, match=name):
        versioned_arguments(BASE_ARGS | {name: value})


def test_upsert_job_rejects_unparseable_date():
    with pytest.raises(InvalidArguments, match="from_date"):
        upsert_arguments(BASE_ARGS | {"from_date": "yesterday"})


def test_defaults():
    arguments = versioned_arguments(BASE_ARGS)
    assert (arguments.mode, arguments.embeds, arguments.model_batch_size) == (
        "default",
        False,
        100,
    )


@pytest.mark.parametrize("mode", ["dry", "fragile"])
def test_modes_that_ignore_embedding_log_warning(mode, caplog):
    with caplog.at_level(logging.WARNING):
        arguments = versioned_arguments(
            BASE_ARGS | {"mode": mode, "index_mode": "WITH_EMBEDDING"}
        )
    assert not arguments.embeds
    assert "ignores the request for embedding" in caplog.text
