"""Exchange clustering: assign tokens to the classes that maximize the class bigram likelihood.

Bigram counts are sharded by unit (token id). In every round, tasks run the exchange algorithm on a
third of the shards, each treating the other shards as fixed (Uszkoreit and Brants, 2008). The class
bigrams are then recounted, and the reassignments are accepted if the likelihood has improved.

Only the classes of the shared units, which most shards need, are broadcast to every task. The rest
are stored in a message table, through which each shard receives the classes of its neighbor units.
That table is joined to the shards in every round, so no process has to hold all class assignments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.llm.frames import frugally, settle, sum_arrays
from docferry.llm.parcels import (
    to_record_batch,
    group_by_destination,
    pack,
    partition_by_destination,
    unpack,
)
from docferry.llm.tokens import to_binary_array
from docferry.sinks.buckets import append_rows, read_rows
from docferry.workspace import scratch_path

# The unit that marks the start and end of every text. It is the only member of class 0.
BOUNDARY = 0

# Target words per shard. Shards grow once their count hits the `partition_by_destination` limit.
_SHARD_WORDS, _MAX_SHARDS = 1_000_000, 65_535
_BUCKET_SHARDS = 6
_ROUNDS_PER_PASS = 3
# Units are scored in runs up to the longest length. Below the shortest, pruning is not worthwhile.
_SHORTEST_RUN, _LONGEST_RUN = 12, 128

_SHARD_SCHEMA = (
    "destination int, own binary, readers binary, after binary, before binary"
)
_MESSAGE_SCHEMA = "sender int, destination int, classes binary"
# Sentinel destination for messages that carry the classes of shared units.
_BROADCAST_DESTINATION = -1


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def gains(
    bigrams: np.ndarray, after: np.ndarray, before: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the `log_likelihood` gain from adding a unit to each class.

    `bigrams` must exclude the unit. `after` and `before` count its other neighbors by class, and
    `self_loops` counts how often it follows itself.
    """
    added = np.concatenate([after, before])
    (nonzero,) = added.nonzero()
    cells = np.concatenate([bigrams.T, bigrams])[nonzero]
    base_gains = (_x_log_x(cells + added[nonzero, None]) - _x_log_x(cells)).sum(axis=0)
    # Both directions and self-loops share the diagonal cell, but `base_gains` scores them separately.
    diagonal = bigrams.diagonal()
    sizes = bigrams.sum(axis=1) + before
    terms = [
        diagonal + after + before + self_loops,
        diagonal + after,
        diagonal + before,
        diagonal,
    ]
    terms += [sizes + (after.sum() + self_loops), sizes]
    return base_gains + np.dot(
        [1.0, -1.0, -1.0, 1.0, -2.0, 2.0], _x_log_x(np.array(terms))
    )


def _compute_class_bigrams(
    membership: np.ndarray, contexts: np.ndarray, self_loops: np.ndarray
) -> np.ndarray:
    """Return the class bigram counts for units whose per-class weights are in `membership`."""
    sums = membership.T @ contexts
    n_classes = membership.shape[1]
    return (
        sums[:, :n_classes] + sums[:, n_classes:].T + np.diag(self_loops @ membership)
    )


def _find_candidate_classes(
    bigrams: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
    membership: np.ndarray,
    slack: float,
) -> np.ndarray:
    """Return a mask of the classes that could maximize each unit's `gains` as a run is reassigned.

    If a count m grows by a, then m log m grows by at least a times its forward difference, and by
    at most a (a - 1) / (2 m + 1) more. Each count is bounded below by its value without the run,
    and above by its value with every unit in all of its candidate classes. The candidate sets are
    expanded until the bounds rule out every other class.
    """

    def slope(counts: np.ndarray) -> np.ndarray:
        return np.log(counts + 1) + counts * np.log1p(1 / np.maximum(counts, 1))

    def linear_gains(slopes: np.ndarray) -> np.ndarray:
        return (
            contexts @ np.concatenate([slopes.T, slopes])
            + self_loops[:, None] * slopes.diagonal()
        )

    after = contexts[:, : len(bigrams)]
    before = contexts[:, len(bigrams) :]
    totals = (after.sum(axis=1) + self_loops)[:, None]
    sizes = bigrams.sum(axis=1)
    diagonal_delta = after + before + self_loops[:, None]
    curvature = 1 / (2 * bigrams + 1)
    lower_base = linear_gains(
        slope(bigrams - _compute_class_bigrams(membership, contexts, self_loops))
    ) - totals**2 / (sizes + 0.5)
    upper_base = (contexts * (contexts - 1)) @ np.concatenate([curvature.T, curvature])
    upper_base += diagonal_delta * (diagonal_delta - 1) * curvature.diagonal()
    upper_base += slack - 2 * totals * slope(sizes - totals.T @ membership)
    lower_base[:, BOUNDARY] = upper_base[:, BOUNDARY] = -np.inf

    lower_bound = lower_base - 2 * totals * slope(sizes)
    candidates = lower_bound == lower_bound.max(axis=1, keepdims=True)
    while True:
        additions = candidates * (1 - membership)
        lower_bound = lower_base - 2 * totals * slope(sizes + totals.T @ additions)
        upper_bound = upper_base + linear_gains(
            slope(bigrams + _compute_class_bigrams(additions, contexts, self_loops))
        )
        expanded = candidates | (upper_bound >= lower_bound.max(axis=1, keepdims=True))
        if np.array_equal(expanded, candidates):
            return candidates
        candidates = expanded


def _reassign_unit(
    bigrams: np.ndarray,
    context: np.ndarray,
    self_loops: float,
    old_class: int,
    tolerance: float,
) -> int:
    """Move a unit to its best class, updating `bigrams` in place, and return that class."""
    after, before = context.reshape(2, -1)
    bigrams[old_class] -= after
    bigrams[:, old_class] -= before
    bigrams[old_class, old_class] -= self_loops
    class_gains = gains(bigrams, after, before, self_loops)
    class_gains[old_class] += tolerance
    new_class = 1 + class_gains[1:].argmax()
    bigrams[new_class] += after
    bigrams[:, new_class] += before
    bigrams[new_class, new_class] += self_loops
    return new_class


def _reassign_run(
    bigrams: np.ndarray,
    contexts: np.ndarray,
    self_loops: np.ndarray,
    old_classes: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Reassign a run of units, with the same result as calling `_reassign_unit` on each in order.

    No two of the units may be neighbors. A row of `contexts` counts the classes after a unit and
    then those before it. Units with a single candidate class skip the exact gain computation and
    are reassigned in bulk.
    """
    if len(old_classes) < _SHORTEST_RUN:
        return np.array(
            [
                _reassign_unit(bigrams, *unit, tolerance)
                for unit in zip(contexts, self_loops, old_classes)
            ]
        )
    one_hot = np.eye(len(bigrams))
    candidates = _find_candidate_classes(
        bigrams, contexts, self_loops, one_hot[old_classes], 1000 * tolerance
    )
    new_classes, start = candidates.argmax(axis=1), 0
    for end in [*np.flatnonzero(candidates.sum(axis=1) > 1), len(old_classes)]:
        if len(
            changed := start
            + np.flatnonzero(new_classes[start:end] != old_classes[start:end])
        ):
            membership_delta = (
                one_hot[new_classes[changed]] - one_hot[old_classes[changed]]
            )
            bigrams += _compute_class_bigrams(
                membership_delta, contexts[changed], self_loops[changed]
            )
        if end < len(old_classes):
            new_classes[end] = _reassign_unit(
                bigrams, contexts[end], self_loops[end], old_classes[end], tolerance
            )
        start = end + 1
    return new_classes


def _split_independent_runs(prev_neighbors: np.ndarray) -> Iterator[slice]:
    """Split units into runs in which no two are neighbors, given each one's last earlier neighbor."""
    start = 0
    for unit, neighbor in enumerate(prev_neighbors.tolist()):
        if neighbor >= start or unit - start == _LONGEST_RUN:
            yield slice(start, unit)
            start = unit
    if start < len(prev_neighbors):
        yield slice(start, len(prev_neighbors))


def _pack_pairs(high: np.ndarray | int, low: np.ndarray) -> np.ndarray:
    return np.asarray(high, np.int64) << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sum_by_key(parts: list[np.ndarray]) -> np.ndarray:
    """Merge (key, count) arrays into sorted distinct keys and their total counts."""
    keys, counts = np.hstack(parts)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return np.stack([keys[starts], np.add.reduceat(counts[order], starts)])


def _unpack_bigram_counts(parcel: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pairs, counts = unpack(parcel, 2)
    return *_unpack_pairs(pairs), counts


@dataclass(frozen=True)
class Exchange:
    """Distributed exchange clustering for any number of units. Ids below `n_shared` are shared.

    A unit is stored in shard `unit % n_shards`, at row `unit // n_shards`.
    """

    n_shared: int
    n_shards: int
    n_classes: int

    @classmethod
    def sized_for(cls, n_words: int, n_shared: int, n_classes: int) -> Exchange:
        """Create an instance sized for `n_words` of text, with shared units split evenly by shard."""
        n_shards = min(
            max(math.ceil(n_words / _SHARD_WORDS), _ROUNDS_PER_PASS), _MAX_SHARDS
        )
        return cls(math.ceil(n_shared / n_shards) * n_shards, n_shards, n_classes)

    @property
    def _shared_rows(self) -> int:
        return self.n_shared // self.n_shards

    @property
    def _class_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_classes)

    def number(self, key: str, order_by: Column) -> Column:
        """Assign a non-shared unit id to each key. The keys must be distinct."""
        shard = F.pmod(F.xxhash64(key), F.lit(self.n_shards))
        row = (
            F.row_number()
            .over(Window.partitionBy(shard).orderBy(order_by, key))
            .cast("long")
            - 1
        )
        return self.n_shared + row * self.n_shards + shard

    def count(self, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
        """Count bigrams and serialize the partial counts into one payload per shard."""
        pairs, counts = np.unique(_pack_pairs(left, right), return_counts=True)
        left, right = _unpack_pairs(pairs)
        rows, shards = np.divmod(np.concatenate([left, right]), self.n_shards)
        keys = _pack_pairs(
            2 * rows + np.repeat([0, 1], len(pairs)), np.concatenate([right, left])
        )
        parts = partition_by_destination(shards, np.stack([keys, np.tile(counts, 2)]))
        return to_record_batch({shard: pack(part) for shard, part in parts.items()})

    def merge(self, partial_counts_df: DataFrame) -> DataFrame:
        """Incrementally aggregate the partial counts from `count` into one row per shard."""

        def aggregate_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts, n_buffered = [], 0
            for batch in batches:
                shard_id = batch["destination"][0].as_py()
                for payload in batch["parcel"]:
                    parts.append(unpack(payload.as_py(), 2))
                    n_buffered += parts[-1].shape[1]
                    if n_buffered > max(2 * _SHARD_WORDS, parts[0].shape[1]):
                        parts, n_buffered = [_sum_by_key(parts)], 0
            parts = _sum_by_key(parts)
            yield self._lay_out(shard_id, *parts)

        return group_by_destination(partial_counts_df).applyInArrow(
            aggregate_shard, _SHARD_SCHEMA
        )

    def _lay_out(
        self, shard_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a shard record that refers to each unit by its index in the `_known` class lookup.

        `own` holds the lookup index of each row, and `readers` each (shard, row) to send. `after`
        and `before` hold (row, neighbor lookup index, count). Every bigram is stored under both of
        its units, so sender and receiver agree on the units in a message and only classes are sent.
        """
        row_directions, neighbors = _unpack_pairs(keys)
        rows = row_directions >> 1
        precedes = (row_directions & 1).astype(bool)
        local_rows = np.arange(max(rows[-1] + 1, self._shared_rows))
        units = np.concatenate([local_rows * self.n_shards + shard_id, neighbors])
        owner_shards = units % self.n_shards
        source_rows = np.concatenate([local_rows, rows])
        is_sent = source_rows >= self._shared_rows
        is_received = units >= self.n_shared
        readers, _ = np.unique(
            _pack_pairs(owner_shards[is_sent], source_rows[is_sent]), return_counts=True
        )
        _, ranks = np.unique(
            _pack_pairs(owner_shards[is_received], units[is_received]),
            return_inverse=True,
        )
        units[is_received] = self.n_shared + ranks
        edges = np.stack([_pack_pairs(rows, units[len(local_rows) :]), counts])
        parts = {
            "own": units[None, : len(local_rows)],
            "readers": readers[None],
            "after": edges[:, ~precedes],
            "before": edges[:, precedes],
        }
        packed = {name: [pack(part)] for name, part in parts.items()}
        return pa.record_batch(
            {"destination": pa.array([shard_id], pa.int32()), **packed}
        )

    def _known(self, shard: dict, shared_classes: np.ndarray) -> np.ndarray:
        """Build a shard's class lookup: shared classes, then received classes by sender and row."""
        received_classes = np.frombuffer(
            b"".join(shard["inbox"] or []), self._class_type
        )
        return np.concatenate([shared_classes, received_classes]).astype(np.int64)

    def _letters(self, shard: dict, classes: np.ndarray) -> pa.RecordBatch:
        """Build a shard's outgoing messages, given the class of each of its rows."""
        readers, rows = _unpack_pairs(unpack(shard["readers"], 1)[0])
        readers = np.concatenate(
            [np.full(self._shared_rows, _BROADCAST_DESTINATION), readers]
        ).astype(np.int32)
        outgoing = np.append(classes[: self._shared_rows], classes[rows]).astype(
            self._class_type
        )
        destinations, starts = np.unique(readers, return_index=True)
        payloads = to_binary_array(
            outgoing.view(np.uint8),
            np.append(starts, len(outgoing)) * outgoing.itemsize,
        )
        senders = np.full_like(destinations, shard["destination"])
        return pa.record_batch(
            {"sender": senders, "destination": destinations, "classes": payloads}
        )

    def _first_classes(self, units: np.ndarray) -> np.ndarray:
        classes = np.where(
            units == BOUNDARY, BOUNDARY, 1 + units % (self.n_classes - 1)
        )
        return classes.astype(self._class_type)

    def _first_mail(self, shards_df: DataFrame) -> DataFrame:
        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                rows = np.arange(unpack(shard["own"], 1).size)
                classes = self._first_classes(
                    rows * self.n_shards + shard["destination"]
                )
                yield self._letters(shard, classes)

        return settle(
            shards_df.drop("after", "before").mapInArrow(
                build_messages, _MESSAGE_SCHEMA
            ),
            "mail",
        )

    def _class_bigrams(
        self, shards_df: DataFrame, shared_classes: np.ndarray
    ) -> np.ndarray:
        n_classes = self.n_classes

        def count_batch(batch: pa.RecordBatch) -> np.ndarray:
            totals = np.zeros(n_classes * n_classes)
            for shard in batch.to_pylist():
                class_lookup, (rows, neighbors, counts) = self._known(
                    shard, shared_classes
                ), _unpack_bigram_counts(shard["after"])
                offsets = class_lookup[unpack(shard["own"], 1)[0]] * n_classes
                totals += np.bincount(
                    offsets[rows] + class_lookup[neighbors],
                    counts,
                    n_classes * n_classes,
                )
            return totals.reshape(n_classes, n_classes)

        with frugally(shards_df.sparkSession):
            return sum_arrays(
                shards_df.select("own", "after", "inbox"),
                count_batch,
                (n_classes, n_classes),
            )

    def _exchanged(
        self, shard: dict, shared_classes: np.ndarray, bigrams: np.ndarray
    ) -> np.ndarray:
        """Sequentially move each unit of a shard to its best class, and return each row's class."""
        class_lookup, (local_units,), bigrams = (
            self._known(shard, shared_classes),
            unpack(shard["own"], 1),
            bigrams.copy(),
        )
        after = _unpack_bigram_counts(shard["after"])
        before = _unpack_bigram_counts(shard["before"])
        n_classes = self.n_classes
        is_active = (np.bincount(after[0], minlength=len(local_units)) > 0) & (
            local_units != BOUNDARY
        )
        active_units = local_units[is_active]
        position_lookup = np.full(len(class_lookup), len(local_units), np.int32)
        position_lookup[active_units] = np.arange(len(active_units))
        directions = []
        prev_neighbors = np.full(len(active_units), -1, np.int32)
        self_loops = np.zeros(len(active_units))
        for rows, neighbors, counts in (after, before):
            unit_pos = position_lookup[local_units][rows]
            neighbor_pos = position_lookup[neighbors]
            edges = np.flatnonzero(
                (neighbor_pos <= unit_pos) & (unit_pos < len(active_units))
            )
            back_edges = edges[neighbor_pos[edges] < unit_pos[edges]]
            self_edges = edges[neighbor_pos[edges] == unit_pos[edges]]
            np.maximum.at(
                prev_neighbors, unit_pos[back_edges], neighbor_pos[back_edges]
            )
            self_loops[unit_pos[self_edges]], counts[self_edges] = counts[self_edges], 0
            offsets = np.searchsorted(
                rows, np.append(np.flatnonzero(is_active), len(local_units))
            )
            directions.append((unit_pos, neighbors, counts, offsets))
        # Ties keep the current class; otherwise all shards would move units to the same empty class.
        tolerance = 1e-14 * _x_log_x(bigrams.sum())
        for run in _split_independent_runs(prev_neighbors):
            units, contexts = active_units[run], []
            for unit_pos, neighbors, counts, offsets in directions:
                span = slice(offsets[run.start], offsets[run.stop])
                cells = (unit_pos[span] - run.start) * n_classes + class_lookup[
                    neighbors[span]
                ]
                contexts.append(
                    np.bincount(cells, counts[span], len(units) * n_classes).reshape(
                        -1, n_classes
                    )
                )
            class_lookup[units] = _reassign_run(
                bigrams,
                np.hstack(contexts),
                self_loops[run],
                class_lookup[units],
                tolerance,
            )
        return class_lookup[local_units]

    def _moved(
        self, shards_df: DataFrame, shared_classes: np.ndarray, bigrams: np.ndarray
    ) -> tuple[np.ndarray, DataFrame]:
        """Reassign units in the given shards; return the proposed shared classes and new messages."""

        def propose_moves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                yield self._letters(
                    shard, self._exchanged(shard, shared_classes, bigrams)
                )

        messages_df = settle(
            shards_df.mapInArrow(propose_moves, _MESSAGE_SCHEMA), "mail"
        )
        new_shared_classes = shared_classes.copy()
        for message in messages_df.filter(
            F.col("destination") == _BROADCAST_DESTINATION
        ).collect():
            new_shared_classes[message.sender :: self.n_shards] = np.frombuffer(
                message.classes, self._class_type
            )
        return new_shared_classes, messages_df

    def _class_table(self, messages_df: DataFrame) -> DataFrame:
        """Build the (unit, class) table from self-addressed messages, which cover all non-shared units."""

        def decode_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for message in (
                message for batch in batches for message in batch.to_pylist()
            ):
                classes = np.frombuffer(message["classes"], self._class_type).astype(
                    np.int32
                )
                units = (
                    self.n_shared
                    + np.arange(len(classes)) * self.n_shards
                    + message["sender"]
                )
                yield pa.record_batch({"unit": units, "class": classes})

        return messages_df.filter("sender = destination").mapInArrow(
            decode_messages, "unit long, class int"
        )

    def cluster(
        self, shards_df: DataFrame, passes: int
    ) -> tuple[np.ndarray, DataFrame, np.ndarray]:
        """Cluster the units and return the shared units' classes, a (`unit`, `class`) DataFrame for
        the other units, and the class bigram counts. The DataFrame is backed by scratch storage.
        """
        spark = shards_df.sparkSession
        join_keys = ["destination"]
        n_buckets = max(
            spark.sparkContext.defaultParallelism, self.n_shards // _BUCKET_SHARDS
        )
        n_buckets, shards_path = min(n_buckets, self.n_shards), scratch_path(
            spark, "shards"
        )
        with frugally(spark):
            append_rows(shards_df, shards_path, join_keys, n_buckets)
        shards_df = read_rows(
            spark, shards_path, shards_df.schema, join_keys, n_buckets
        )

        def join_messages(message_dfs: list[DataFrame]) -> DataFrame:
            """Join messages to shards, matching the bucketing to avoid reshuffling the shards."""
            messages_df = reduce(DataFrame.union, message_dfs).filter(
                F.col("destination") != _BROADCAST_DESTINATION
            )
            inbox = F.sort_array(F.collect_list(F.struct("sender", "classes")))[
                "classes"
            ]
            inboxes_df = (
                messages_df.repartition(n_buckets, *join_keys)
                .groupBy(*join_keys)
                .agg(inbox.alias("inbox"))
            )
            return shards_df.join(inboxes_df.hint("shuffle_hash"), join_keys, "left")

        rounds = list(range(_ROUNDS_PER_PASS))
        shared_classes = self._first_classes(np.arange(self.n_shared))
        initial_messages_df = self._first_mail(shards_df)
        message_dfs = [
            initial_messages_df.filter(F.col("sender") % len(rounds) == round_id)
            for round_id in rounds
        ]
        bigrams = self._class_bigrams(join_messages(message_dfs), shared_classes)
        for round_id in rounds * passes:
            active_shards_df = join_messages(message_dfs).filter(
                F.col("destination") % len(rounds) == round_id
            )
            new_shared_classes, round_messages_df = self._moved(
                active_shards_df, shared_classes, bigrams
            )
            new_message_dfs = [
                *message_dfs[:round_id],
                round_messages_df,
                *message_dfs[round_id + 1 :],
            ]
            new_bigrams = self._class_bigrams(
                join_messages(new_message_dfs), new_shared_classes
            )
            if log_likelihood(new_bigrams) > log_likelihood(bigrams):
                shared_classes, message_dfs, bigrams = (
                    new_shared_classes,
                    new_message_dfs,
                    new_bigrams,
                )
        return (
            shared_classes,
            self._class_table(reduce(DataFrame.union, message_dfs)),
            bigrams,
        )
