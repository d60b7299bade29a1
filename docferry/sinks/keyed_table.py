"""A merge-on-read Parquet table with one row per key, which supports incremental updates.

An update writes only the changed rows to a new numbered folder, followed by a commit marker that
lists the table's active folders, or layers. Readers use the latest marker, so a job that fails
mid-write leaves the table unchanged. Files are never deleted, and concurrent writers are not
supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry import files
from docferry.operators.documents import align_to_schema
from docferry.sinks.buckets import append_rows, read_rows, semi_join_keys

_COMMIT_PREFIX = "commit-"
_COMMIT_MARKER = "_COMMITTED"


class TableNotFoundError(FileNotFoundError):
    """The table has neither a commit nor a seed."""


class _Layer(NamedTuple):
    folder: str
    n_bytes: int
    schema: dict
    buckets: int | None = None


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table stored at `path`, with `keys` as its primary key. Key values must not be null.

    `seed` provides the initial rows. It is read-only and is copied by the first commit.
    If `buckets` is set, layers are bucketed by key so that lookups do not shuffle them.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    seed: DataFrame | None = None
    max_layers: int = 16
    buckets: int | None = None

    def has_commits(self) -> bool:
        return bool(self._layers())

    def exists(self) -> bool:
        return self.seed is not None or self.has_commits()

    def last_label(self) -> str | None:
        """Return the label of the latest commit, which lets a writer detect a replayed batch."""
        return self._marker().get("label")

    def folders_in_use(self) -> list[str]:
        """Return the folders in the current snapshot. Older folders only back earlier snapshots."""
        return [f"{self.path}/{layer.folder}" for layer in self._layers()]

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not change the returned DataFrame."""
        return self._flatten(self._contents())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key occurs in `keys_df`."""
        keys = keys_df.select(*self.keys).distinct()
        layer_dfs = self._contents()
        bucket_counts = [layer.buckets for layer in self._layers()] or [None]
        matches = [
            semi_join_keys(df, keys, count)
            for df, count in zip(layer_dfs, bucket_counts)
        ]
        return self._topmost(_union_layers(matches)) if len(matches) > 1 else matches[0]

    def merge(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert one row per key and return those rows, read back from storage."""
        if not self.exists():
            return self.replace(rows, label)
        layers = self._layers()
        layer_dfs = self._contents()
        folder = self._next_folder()
        changed = append_rows(
            align_to_schema(rows, layer_dfs[-1]), folder, self.keys, self.buckets
        )
        retained_layers = self._layers_to_keep(layers, files.size(self.spark, folder))
        if dfs_to_compact := layer_dfs[len(retained_layers) :]:
            unchanged = self._flatten(dfs_to_compact).join(
                changed, list(self.keys), "anti"
            )
            append_rows(
                align_to_schema(unchanged, changed), folder, self.keys, self.buckets
            )
        self._commit(retained_layers, folder, changed.schema, label)
        return changed

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them, read back from storage."""
        folder = self._next_folder()
        stored = append_rows(rows, folder, self.keys, self.buckets, partition_by)
        self._commit([], folder, stored.schema, label)
        return stored

    def _layers_to_keep(self, layers: list[_Layer], n_bytes: int) -> list[_Layer]:
        """Return the layers that are excluded from compaction.

        At `max_layers`, the latest layer is compacted into the new one, followed by older layers
        until one exceeds twice the accumulated size. A large layer is therefore only rewritten
        once the newer changes reach a comparable size.
        """
        retained_layers = list(layers)
        if len(retained_layers) >= self.max_layers:
            n_bytes += retained_layers.pop().n_bytes
            while retained_layers and retained_layers[-1].n_bytes <= 2 * n_bytes:
                n_bytes += retained_layers.pop().n_bytes
        return retained_layers

    def _newest_folders(self) -> Iterator[str]:
        return files.list_names_descending(self.spark, f"{self.path}/{_COMMIT_PREFIX}*")

    def _next_folder(self) -> str:
        """Return the next commit folder, numbered after all others, including uncommitted ones."""
        latest = next(self._newest_folders(), "0")
        return f"{self.path}/{_COMMIT_PREFIX}{int(latest.removeprefix(_COMMIT_PREFIX)) + 1:010d}"

    def _commit(
        self,
        retained_layers: list[_Layer],
        folder: str,
        schema: StructType,
        label: str | None,
    ) -> None:
        n_bytes = files.size(self.spark, folder)
        new_layer = _Layer(
            folder.rpartition("/")[2], n_bytes, schema.jsonValue(), self.buckets
        )
        marker = {
            "label": label,
            "layers": [layer._asdict() for layer in (*retained_layers, new_layer)],
        }
        files.write_json_atomic(self.spark, f"{folder}/{_COMMIT_MARKER}", marker)

    def _marker(self) -> dict:
        for name in self._newest_folders():
            if text := files.read_text(
                self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                return json.loads(text)
        return {}

    def _layers(self) -> list[_Layer]:
        return [_Layer(**layer) for layer in self._marker().get("layers", [])]

    def _contents(self) -> list[DataFrame]:
        """Return one DataFrame per layer, oldest first, or the seed if there are no commits."""
        layer_dfs = []
        for layer in self._layers():
            folder = f"{self.path}/{layer.folder}"
            schema = StructType.fromJson(layer.schema)
            df = read_rows(self.spark, folder, schema, self.keys, layer.buckets)
            layer_dfs.append(df.select(*schema.names))
        if not layer_dfs and self.seed is None:
            raise TableNotFoundError(f"there is no table at {self.path}")
        return layer_dfs or [self.seed]

    def _flatten(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key. The base layer is the largest, so only anti-join it."""
        base_df, *delta_dfs = layer_dfs
        if not delta_dfs:
            return base_df
        changed = _union_layers(delta_dfs)
        unchanged = base_df.join(changed, list(self.keys), "anti")
        return unchanged.unionByName(self._topmost(changed), allowMissingColumns=True)

    def _topmost(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest layer's row. Keys are unique within a layer."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_layer"))
        )
        return (
            df.withColumn("_layer", row_number)
            .filter(F.col("_layer") == 1)
            .drop("_layer")
        )


def _union_layers(layer_dfs: Sequence[DataFrame]) -> DataFrame:
    numbered_dfs = [df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layer_dfs)]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_dfs
    )
