"""A versioned reindex that writes in checkpointed batches and can be stopped and resumed."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry import files
from docferry.operators import versioning
from docferry.operators.embedding import Embedder
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.table_indexes import VersionedIndex

log = logging.getLogger(__name__)


class ResumableRun:
    """A checkpointed reindex run. An instance with the same index path and run name resumes it.

    The first attempt stages the pending documents and splits them into `installments` batches, so
    later attempts do not reread the collection. Each batch is one commit to the index. Versions
    are rechecked per batch, so replays are idempotent, make no model calls, and never revert
    writes made by another run in the meantime.
    """

    def __init__(
        self,
        index: VersionedIndex,
        installments: int = 3,
        embedder: Embedder | None = None,
    ):
        if installments < 1:
            raise ValueError(f"installments must be at least 1, not {installments}")
        self._index = index
        self._installments = installments
        self._embedder = embedder
        self._spark = index.table.spark
        self._progress = f"{index.reports_path}/progress"

    def is_complete(self) -> bool:
        return self._has("complete")

    def attempt(
        self, actions: DataFrame, should_stop: Callable[[], bool] = lambda: False
    ) -> bool:
        """Write the remaining batches and return whether the run is complete.

        `should_stop` is called between batches, for example to enforce a deadline.
        """
        if self.is_complete():
            return True
        staged, installments = self._plan(actions)
        pending = [
            batch_id
            for batch_id in range(installments)
            if not self._has(f"part-{batch_id}")
        ]
        for batch_id in pending:
            if batch_id != pending[0] and should_stop():
                log.info("stopping after %d of %d installments", batch_id, installments)
                return False
            documents = staged.filter(F.col("installment") == batch_id)
            self._index.put(self._index.would_take(documents), self._embedder)
            self._note(f"part-{batch_id}")
        self._note("complete")
        return True

    def _plan(self, actions: DataFrame) -> tuple[DataFrame, int]:
        """Stage documents by `installment` once; return them with the original batch count."""
        staging_table = KeyedTable(self._spark, f"{self._progress}/due", ["_id"])
        if not staging_table.exists():
            accepted_actions = versioning.join_action_bodies(
                self._index.winners(actions), actions
            )
            batch_id = F.monotonically_increasing_id() % self._installments
            batched = accepted_actions.withColumn("installment", batch_id)
            staging_table.replace(
                batched, label=str(self._installments), partition_by=["installment"]
            )
        return staging_table.read(), int(staging_table.last_label())

    def _has(self, marker: str) -> bool:
        return files.exists(self._spark, f"{self._progress}/{marker}")

    def _note(self, marker: str) -> None:
        files.write_atomic(self._spark, f"{self._progress}/{marker}", b"")
