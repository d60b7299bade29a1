"""Keep an index in sync with a stream of updates.

The index is the only state, so updates can arrive arbitrarily late. Both write modes are
idempotent, which makes it safe to replay a batch after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docferry.layout import HELPER_LISTS
from docferry.operators.documents import build_upsert_envelopes, build_versioned_actions
from docferry.operators.embedding import Embedder
from docferry.operators.selection import Selection
from docferry.operators.versioning import headers
from docferry.sinks.keyed_table import KeyedTable
from docferry.sinks.table_indexes import UpsertIndex, VersionedIndex
from docferry.streaming.checkpoints import Checkpoint


def start_versioned_indexing(
    updates: DataFrame,
    selection: Selection,
    index: VersionedIndex,
    checkpoint: Checkpoint,
    embedder: Embedder | None = None,
    failures: KeyedTable | None = None,
) -> StreamingQuery:
    """Index each micro-batch's updates that pass the version check, optionally embedding first.

    A model error fails the batch before anything is committed. Updates that cannot be written go
    to `failures`, a dead-letter table keyed by `sequence`, along with the error.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        index.merge(batch_df, embedder)
        if failures is not None:
            failures.merge(
                headers(batch_df).filter(F.col("error").isNotNull()).distinct(),
                batch_label,
            )

    fields_to_drop = () if embedder else HELPER_LISTS
    actions_df = build_versioned_actions(
        selection.apply(updates), "update_id", drop=fields_to_drop
    )
    return checkpoint.for_each_batch(actions_df, process_batch)


def start_upserting(
    updates: DataFrame, selection: Selection, index: UpsertIndex, checkpoint: Checkpoint
) -> StreamingQuery:
    """Upsert each micro-batch into the index with a field-level merge.

    The index tracks which update set each field, so a late or duplicate update still applies its
    fields but never overwrites a value set by a newer update.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        index.merge(batch_df, track_order=True)

    return checkpoint.for_each_batch(
        build_upsert_envelopes(selection.apply(updates), "update_id"), process_batch
    )
