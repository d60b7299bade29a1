"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from docferry.workspace import materialize, ship_package

ID, TEXT, LABEL = "doc_id", "text", "label"

# Soft limit on the text a Python worker processes at once. Longer documents are never split.
BLOCK_BYTES = 4 << 20
# Maximum row count for broadcasting a table of short keys.
MAX_BROADCAST_ROWS = 1_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and limit Arrow batches to `BLOCK_BYTES`.

    Spark reads the limit at execution time, so it is left set. A user-set value is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BLOCK_BYTES)


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(TEXT).cast("string"), F.lit(""))


def document_join_key(id_column: str = ID) -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return F.struct(F.col(id_column).cast("long").alias(id_column), text_hash)


def left_join_columns(docs: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left-join `lookup` on its first column and add the rest, replacing same-named columns."""
    key_name, *value_names = lookup.columns
    joined = docs.select(key.alias(key_name), F.struct("*").alias("row")).join(
        lookup, key_name, "left"
    )
    row = reduce(
        lambda acc, name: acc.withField(name, F.col(name)), value_names, F.col("row")
    )
    return joined.select(row.alias("row")).select("row.*")


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices with about `block_bytes` bytes of text each."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    block_ids = (np.cumsum(lengths) - lengths) // block_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def annotate(
    docs: DataFrame, block_fn: Callable[..., dict], schema: str, *extra_columns: Column
) -> DataFrame:
    """Add or replace the columns in `schema` without a shuffle.

    `block_fn` receives a block of texts as UTF-8 bytes and the matching rows of each extra column.
    It returns one sequence of values per output column. Only these inputs are serialized to Python.
    """
    prepare_workers(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def annotate_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in (batch.flatten() for batch in batches):
            for rows in blocks(columns[0], BLOCK_BYTES // 4):
                values = block_fn(*(column[rows] for column in columns))
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result = annotate_blocks(F.struct(text_or_empty().cast("binary"), *extra_columns))
    return docs.withColumns({name: result[name] for name in result_type.names})


def sum_arrays(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays returned by `batch_fn`, first per partition and then globally."""
    prepare_workers(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files as soon as each query finishes."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` in shared scratch space so it survives executor loss and has a known size."""
    with frugally(df.sparkSession):
        return materialize(df, name)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Larger DataFrames fall back to a shuffle join, which gives the same result.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_examples` labelled ids, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored. An id with both labels is labelled 1.
    """
    valid_labels = labels.filter(F.col(ID).isNotNull() & F.col(LABEL).isin(0, 1))
    by_id = valid_labels.groupBy(ID).agg(F.max(LABEL).cast("int").alias(LABEL))
    # Prefilter so that the task applying the limit receives only about twice the sample size.
    sample_key = F.xxhash64(ID) / 2.0**64 + 0.5
    candidates = by_id.filter(sample_key * by_id.count() < 2 * max_examples + 100)
    sample = settle(candidates.orderBy(sample_key, ID).limit(max_examples), "labels")
    return docs.select(ID, TEXT).join(F.broadcast(sample), ID)
