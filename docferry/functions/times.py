"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def epoch_millis(year: int, month: int, day: int = 1) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return int(datetime(year, month, day, tzinfo=UTC).timestamp()) * 1000


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return F.call_function(
        "div", timestamp - _epoch(), F.lit(timedelta(microseconds=1))
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return _epoch() + F.lit(timedelta(microseconds=1)) * micros


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every BIGINT."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("int")
