"""Field-level upserts: each document field takes the last non-null value sent for it.

Structs are merged recursively. Arrays and maps are replaced entirely, and '' and empty arrays count
as values. `version` is treated as an ordinary field, so a lower version can overwrite a higher one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.nested import Field, record
from docferry.functions.predicates import is_false_or_null
from docferry.layout import ACCOUNT
from docferry.operators.documents import align_to_schema

SET_BY = "set_by"
_MERGE_COLUMNS = ("version", "doc")


def combine_upserts(envelopes: DataFrame, track_order: bool = False) -> DataFrame:
    """Combine each key's envelopes into one, equivalent to applying them in `sequence` order.

    The result has the last `sequence` and the envelope count as `copies`. With `track_order`,
    `set_by` records the sequence that each value came from. Envelopes with an `error` are skipped.
    Partial aggregation means that each task shuffles only one row for a hot key.
    """
    fields = {name: Field.of(envelopes, name) for name in _MERGE_COLUMNS}
    aggs = [_last_non_null_value(field).alias(name) for name, field in fields.items()]
    if track_order:
        sequences = record(
            **{name: _last_non_null_sequence(field) for name, field in fields.items()}
        )
        aggs.append(sequences.alias(SET_BY))
    per_key = envelopes.filter(F.col("error").isNull()).groupBy(ACCOUNT)
    return per_key.agg(
        *aggs, F.max("sequence").alias("sequence"), F.count("*").alias("copies")
    )


def upsert_merge(
    stored: DataFrame, envelopes: DataFrame, track_order: bool = False
) -> DataFrame:
    """Return the stored documents with the envelopes upserted in `sequence` order.

    With `track_order`, the documents keep `set_by`, and a value never overwrites one with a higher
    sequence. The merge is then idempotent and independent of how the feed is batched and of the
    order in which batches are applied.
    """
    changes = align_to_schema(
        combine_upserts(envelopes, track_order), stored.select(*_MERGE_COLUMNS)
    )
    stored = align_to_schema(stored, changes.select(ACCOUNT, *_MERGE_COLUMNS))
    change = (
        F.struct(*_MERGE_COLUMNS, SET_BY) if track_order else F.struct(*_MERGE_COLUMNS)
    )
    joined = stored.join(
        changes.select(ACCOUNT, change.alias("_change")), ACCOUNT, "full"
    )
    new = Field.of(joined, "_change")
    old_sequences = Field.of(joined, SET_BY)
    merged = {
        name: _merge_fields(
            Field.of(joined, name), new[name], old_sequences[name], new[SET_BY][name]
        )
        for name in _MERGE_COLUMNS
    }
    if track_order:
        merged[SET_BY] = _merge_fields(
            old_sequences, new[SET_BY], old_sequences, new[SET_BY]
        )
    return joined.withColumns(merged).drop("_change")


def _sequence_if_not_null(field: Field) -> Column:
    return F.when(field.column.isNotNull(), F.col("sequence"))


def _last_non_null_value(field: Field) -> Column:
    """Aggregate each leaf to its last non-null value. A struct that is always null stays null."""
    if not field.names:
        return F.max_by(field.column, _sequence_if_not_null(field))
    leaves = record(**{name: _last_non_null_value(field[name]) for name in field.names})
    return F.when(F.bool_or(field.column.isNotNull()), leaves)


def _last_non_null_sequence(field: Field) -> Column:
    """Aggregate the sequences of the values `_last_non_null_value` selects, in the same shape."""
    if not field.names:
        return F.max(_sequence_if_not_null(field))
    return record(
        **{name: _last_non_null_sequence(field[name]) for name in field.names}
    )


def _merge_fields(
    old: Field, new: Field, old_sequence: Field, new_sequence: Field
) -> Column:
    """Recursively merge `new` into `old`, keeping the union of their fields."""
    if old.is_absent or new.is_absent:
        return new.column if old.is_absent else old.column
    if old.names and new.names:
        merged = {
            name: _merge_fields(
                old[name], new[name], old_sequence[name], new_sequence[name]
            )
            for name in dict.fromkeys(old.names + new.names)
        }
        return F.when(old.column.isNotNull() | new.column.isNotNull(), record(**merged))
    if old_sequence.is_absent or new_sequence.is_absent:
        return F.coalesce(new.column, old.column)
    is_current = is_false_or_null(new_sequence.column < old_sequence.column)
    return F.coalesce(F.when(is_current, new.column), old.column)
