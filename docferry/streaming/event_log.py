"""Persistent event log for streaming jobs that must handle arbitrarily late data.

A state store without a watermark would keep every row on the executors indefinitely. Instead, rows
are appended to Parquet, partitioned by time period, and each micro-batch reads back only the
periods and keys it affects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class LoggedBatch:
    """A micro-batch of events with an integer `period` column, appended to the log at `path`.

    Events are deduplicated on read, so appending the same batch twice is safe.
    """

    def __init__(
        self, spark: SparkSession, events_df: DataFrame, path: str, keys: Sequence[str]
    ):
        """Log the batch. `spark` is the job's own session, as the batch's may have AQE disabled."""
        events_df.distinct().write.mode("append").partitionBy("period").parquet(path)
        self._log = spark.read.schema(events_df.schema).parquet(path)
        self._touched = events_df.select(*keys, "period").distinct()
        period = F.col("period")
        bounds_df = events_df.agg(
            F.zeroifnull(F.min(period)), F.zeroifnull(F.max(period))
        )
        self._first, self._last = bounds_df.first()

    def near(self, df: DataFrame, *offsets: int) -> DataFrame:
        """Return the rows at any of the given period offsets from a batch event with equal keys."""
        period = F.col("period")
        shifted_period = F.explode(F.array(*[period + offset for offset in offsets]))
        keys_df = self._touched.withColumn("period", shifted_period)
        in_range = period.between(self._first + min(offsets), self._last + max(offsets))
        return (
            df.filter(in_range)
            .join(keys_df, keys_df.columns, "semi")
            .select(*df.columns)
        )

    def related(self, *offsets: int) -> DataFrame:
        """Return the distinct logged events selected by `near`. Spark splits skewed join keys."""
        return self.near(self._log, *offsets).distinct()
