"""Read and write bucketed Parquet folders, which can be joined on their keys without a shuffle.

Spark reads bucketing metadata only from its catalog, so each folder is temporarily registered as
an external table to plan a read or a write. Dropping that table leaves the data files intact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def default_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, so that one shuffle aggregates and buckets a load."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int,
) -> Iterator[str]:
    table_name = f"docferry_{uuid4().hex}"
    bucket_cols = ", ".join(f"`{key}`" for key in keys)
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
        f" CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets} BUCKETS"
        f" LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def append_rows(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    buckets: int | None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows as one key-sorted file per bucket, or partition by `partition_by` if unbucketed.

    Returns a snapshot of the folder's current files, which later appends do not affect.
    """
    if buckets is None:
        df.write.mode("append").partitionBy(*partition_by).parquet(folder)
    elif partition_by:
        raise ValueError("a bucketed folder cannot be partitioned as well")
    else:
        with _temporary_bucketed_table(
            df.sparkSession, folder, df.schema, keys, buckets
        ) as table_name:
            df.repartition(buckets, *keys).write.insertInto(table_name)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_rows(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    buckets: int | None,
) -> DataFrame:
    """Read a folder written by `append_rows` with the same keys and bucket count."""
    if buckets is None:
        return spark.read.schema(schema).parquet(folder)
    with _temporary_bucketed_table(spark, folder, schema, keys, buckets) as table_name:
        return spark.table(table_name)


def semi_join_keys(df: DataFrame, keys: DataFrame, buckets: int | None) -> DataFrame:
    """Semi-join `df` with `keys`, avoiding a shuffle or sort of `df` when it is bucketed."""
    if buckets is not None:
        keys = keys.repartition(buckets, *keys.columns).hint("shuffle_hash")
    return df.join(keys, keys.columns, "semi")
