"""Shared scratch storage that is accessible to all executors and survives executor loss.

Each application gets its own subdirectory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

import io
import tempfile
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docferry import files

_own_folders: dict[str, str] = {}
_shipped_app_ids: set[str] = set()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _own_folders:
        _own_folders.setdefault(
            app_id, f"{_get_scratch_root(spark)}/docferry-{uuid4().hex}"
        )
    return _own_folders[app_id]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path in scratch storage."""
    return files.generate_unique_name(
        f"{_scratch_scope.get() or _get_app_scratch_dir(spark)}/{name}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a new directory, and delete it on exit.

    Tables created outside a scope are retained, since a DataFrame may still be reading them.
    """
    scope_dir = scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new Parquet directory and return a DataFrame that reads them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` to scratch storage so that all downstream readers see the same data."""
    return write_and_reload(rows, scratch_path(rows.sparkSession, name))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{_get_app_scratch_dir(spark)}/docferry-{uuid4().hex[:12]}.zip"
        files.write_atomic(spark, zip_path, buffer.getvalue())
        fs, hadoop_path = files.resolve_hadoop_path(spark, zip_path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
    _shipped_app_ids.add(sc.applicationId)
