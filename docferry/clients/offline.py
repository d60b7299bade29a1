"""Deterministic fakes of the remote services, for running jobs without a network."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.clients.connectors import SETTING_NAMES, Connector
from docferry.clients.protocols import BulkAction, BulkItemResponse, ModelRejectedError
from docferry.layout import DIMENSIONS
from docferry.operators.batching import BatchLimits, pack_batches

_SUFFIXES = [str(component).encode() for component in range(DIMENSIONS)]
_THROTTLED_RESPONSE = BulkItemResponse(429, "throttled: too many requests")


def compute_hash_embeddings(resumes: Iterable[dict]) -> np.ndarray:
    """Hash each resume's summary and job titles into a vector with components from -1 to 1.

    The vectors have no semantic meaning. They verify that each document gets the right embedding.
    """
    digests = []
    for resume in resumes:
        titles = [
            job.get("jobTitle") or job.get("title") or ""
            for job in resume["experiences"]
        ]
        text = "".join([resume["summary"], *titles, ":"])
        prefix_hash = hashlib.md5(text.encode(), usedforsecurity=False)
        for suffix in _SUFFIXES:
            component_hash = prefix_hash.copy()
            component_hash.update(suffix)
            digests.append(component_hash.digest())
    leading_uint16s = np.frombuffer(b"".join(digests), ">u2")[::8]
    return leading_uint16s.reshape(-1, DIMENSIONS) / 32768 - 1


class DigestModel:
    """A fake model backed by `compute_hash_embeddings`, with two optional failure modes.

    It rejects a call containing a summary longer than `max_summary` characters. It times out the
    first time it receives each payload whose account id is a multiple of `slow_every`.
    """

    def __init__(self, max_summary: int | None = None, slow_every: int | None = None):
        self._max_summary = max_summary
        self._slow_every = slow_every
        self._seen_slow: set[int] = set()

    def __call__(self, payloads: Sequence[str]) -> np.ndarray:
        resumes = [json.loads(payload) for payload in payloads]
        slow_hashes = {
            hash(text)
            for text, resume in zip(payloads, resumes)
            if self._is_slow(resume)
        }
        if not slow_hashes <= self._seen_slow:
            self._seen_slow |= slow_hashes
            raise TimeoutError("the model did not answer in time")
        if self._max_summary and any(
            len(r["summary"]) > self._max_summary for r in resumes
        ):
            raise ModelRejectedError("the input is too long")
        return compute_hash_embeddings(resumes)

    def _is_slow(self, resume: dict) -> bool:
        account_id = resume["accountId"]
        return (
            bool(self._slow_every)
            and account_id is not None
            and account_id % self._slow_every == 0
        )


class ThrottlingClient:
    """A fake bulk client that simulates every response type without storing anything.

    It rejects actions that lack a key or a valid version, and throttles the first (version mod 5)
    attempts of the others. After that, keys divisible by 7 conflict and the rest are created.
    """

    def __init__(self) -> None:
        self._throttled: Counter = Counter()

    def __call__(self, actions: Sequence[BulkAction]) -> list[BulkItemResponse]:
        return [self._answer(action) for action in actions]

    def _answer(self, action: BulkAction) -> BulkItemResponse:
        if action.key is None or action.version is None or action.version < 0:
            return BulkItemResponse(
                400, "invalid_action: it needs a key and a version of at least 0"
            )
        if self._throttled[action.sequence] < action.version % 5:
            self._throttled[action.sequence] += 1
            return _THROTTLED_RESPONSE
        del self._throttled[action.sequence]
        if action.key % 7 == 0:
            return BulkItemResponse(
                409, "version_conflict: the stored version is at least as high"
            )
        return BulkItemResponse(201)


class ThrottlingUpsertClient:
    """A fake bulk client for upserts that does not check versions or store anything.

    It throttles the first (key mod 5) attempts of an action, then accepts it.
    """

    def __init__(self) -> None:
        self._throttled: Counter = Counter()

    def __call__(self, actions: Sequence[BulkAction]) -> list[BulkItemResponse]:
        return [self._answer(action.key) for action in actions]

    def _answer(self, key: int) -> BulkItemResponse:
        if self._throttled[key] < key % 5:
            self._throttled[key] += 1
            return _THROTTLED_RESPONSE
        del self._throttled[key]
        return BulkItemResponse(200)


def create_recording_connector(path: str) -> Connector:
    """Create a connector that batches entries by the given limits and records them in a table.

    The table at `path` has one row per entry, with its JSON size `n_bytes` and its `request_id`.
    """

    def append(entries_df: DataFrame, options: Mapping[str, str]) -> None:
        limits = BatchLimits(int(options["max_entries"]), int(options["max_bytes"]))
        n_bytes = F.octet_length(F.to_json(F.struct("*"))).cast("bigint")
        batches_df = pack_batches(
            entries_df.withColumn("n_bytes", n_bytes), limits, F.col("n_bytes")
        )
        output_df = batches_df.select(
            F.inline("rows"), F.col("batch_id").alias("request_id")
        )
        output_df.write.parquet(path)

    return Connector(append, {name: name for name in SETTING_NAMES})
