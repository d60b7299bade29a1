"""Helpers for small files, such as markers and schemas, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    """Return a unique name or path by appending a random suffix to `prefix`."""
    return f"{prefix}-{uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory, recursively."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """List the names that match a glob pattern, in descending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small file as UTF-8 text, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers cannot see partial content. Never overwrites."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_json_atomic(spark: SparkSession, path: str, value: object) -> None:
    write_atomic(spark, path, json.dumps(value).encode())


def move_in_order(spark: SparkSession, paths: Iterable[str], target_dir: str) -> None:
    """Move files to a directory with increasing modification times, which set the stream order."""
    fs, target_path = resolve_hadoop_path(spark, target_dir)
    fs.mkdirs(target_path)
    for mtime_ms, path in enumerate(paths, start=time.time_ns() // 1_000_000):
        _, source_path = resolve_hadoop_path(spark, path)
        fs.setTimes(source_path, mtime_ms, -1)
        if not fs.rename(source_path, target_path.suffix(f"/{source_path.getName()}")):
            raise OSError(f"cannot move {path} to {target_dir}")
