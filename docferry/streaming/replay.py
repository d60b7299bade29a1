"""Replay a stored log through a streaming job, for backfills or to test the job."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docferry import files
from docferry.sources.collection import stream_reader
from docferry.sources.json_lines import write_text_lines


@dataclass(frozen=True, eq=False)
class ReplayFeed:
    """Stored rows to deliver to the `inbox` directory, ordered by the `order` column.

    Rows are written as Parquet, or as text if `line` names the column that holds the lines.
    Files are range-partitioned by `order`, so a micro-batch boundary can fall between any two.
    """

    rows: DataFrame
    order: str
    inbox: str
    line: str | None = None
    rows_per_file: int = 50_000
    batch_bytes: int | None = None

    def stream(self) -> DataFrame:
        """Read the Parquet files in `inbox` as a stream, using the schema of `rows`."""
        reader = stream_reader(self.rows.sparkSession, self.batch_bytes)
        return reader.schema(self.rows.schema).parquet(self.inbox)

    def waves(self, n_waves: int) -> list[list[str]]:
        """Stage the files next to `inbox` and split their paths into up to `n_waves` ordered lists."""
        spark = self.rows.sparkSession
        staging_dir = files.generate_unique_name(f"{self.inbox}-pending")
        n_files = max(n_waves, math.ceil(self.rows.count() / self.rows_per_file))
        partitioned_df = self.rows.repartitionByRange(n_files, self.order)
        if self.line is None:
            partitioned_df.write.parquet(staging_dir)
        else:
            write_text_lines(partitioned_df.select(self.line), staging_dir)
        names = sorted(
            files.list_names_descending(spark, f"{staging_dir}/part-*"),
            key=_partition_number,
        )
        bounds = sorted({len(names) * wave // n_waves for wave in range(n_waves + 1)})
        return [
            [f"{staging_dir}/{name}" for name in names[start:end]]
            for start, end in pairwise(bounds)
        ]

    def deliver(self, paths: Sequence[str]) -> None:
        files.move_in_order(self.rows.sparkSession, paths, self.inbox)


def _partition_number(file_name: str) -> int:
    return int(file_name.split("-")[1])


def replay(
    feeds: Sequence[ReplayFeed], start_job: Callable[[], StreamingQuery], waves: int = 3
) -> None:
    """Deliver the feeds unchanged in `waves` increments, running the job to completion after each.

    The job must terminate once it has processed all available data. It is restarted for each
    increment and recovers its state only from its checkpoint and tables.
    """
    for paths_per_feed in zip_longest(
        *[feed.waves(waves) for feed in feeds], fillvalue=[]
    ):
        for feed, paths in zip(feeds, paths_per_feed):
            feed.deliver(paths)
        start_job().awaitTermination()
