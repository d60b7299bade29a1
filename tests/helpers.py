"""Test helpers for comparing results and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.awkward_tables import TABLES

# Make small inputs behave like large ones: many partitions, many Arrow batches and shuffle joins.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Only top-level doubles get a tolerance."""
    assert df.columns == expected.column_names
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]

    def split_row(row: dict) -> tuple[str, list]:
        doubles = [row.pop(name) for name in double_columns if row[name] is not None]
        return repr(row), doubles

    actual_rows = sorted(map(split_row, collect_rows(df)), key=repr)
    expected_rows = sorted(map(split_row, expected.to_pylist()), key=repr)
    for (actual_repr, actual_doubles), (expected_repr, expected_doubles) in zip(
        actual_rows, expected_rows
    ):
        assert actual_repr == expected_repr
        assert actual_doubles == pytest.approx(expected_doubles, rel=1e-9)
    assert len(actual_rows) == len(expected_rows)


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
