"""Interfaces for model and search clients, and the retry policy for calling them.

Jobs take factories rather than instances: a factory is sent to the executors and called once per
task, so connections and credentials are created where they are used.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, TypeVar

Result = TypeVar("Result")

# Raise one of these, or a subclass, when the call may succeed on retry.
TRANSIENT_ERRORS = (TimeoutError, ConnectionError)

# The prefix and suffix around the comma-separated payloads of a model request.
REQUEST_START = '{"resumes":['
REQUEST_END = "]}"


class ModelRejectedError(Exception):
    """The model rejected the request, without necessarily identifying the offending payload."""


class BulkAction(NamedTuple):
    """A single write. `request` is its full text in the bulk format: a header and a body line."""

    sequence: Any
    key: Any
    version: int | None
    request: str


class BulkItemResponse(NamedTuple):
    status: int
    error: str | None = None


# Takes JSON payloads and returns one vector for each, in order, as lists or as a NumPy matrix.
# Must be thread-safe, as it is called concurrently.
Model = Callable[[Sequence[str]], Sequence[Sequence[float] | None]]
ModelFactory = Callable[[], Model]

# Takes actions and returns one response for each, in order.
BulkClient = Callable[[Sequence[BulkAction]], Sequence[BulkItemResponse]]
BulkClientFactory = Callable[[], BulkClient]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry up to `retries` times, with exponential backoff capped at `max_wait` seconds."""

    retries: int = 3
    first_wait: float = 2.0
    max_wait: float = 600.0

    def __post_init__(self) -> None:
        if min(self.retries, self.first_wait, self.max_wait) < 0:
            raise ValueError(f"retries and waits cannot be negative: {self}")

    def waits(self) -> Iterator[float]:
        return (min(self.first_wait * 2**n, self.max_wait) for n in range(self.retries))

    def call(self, func: Callable[..., Result], *args: Any) -> Result:
        """Call `func`, retrying on transient errors until the retries are exhausted."""
        for delay in self.waits():
            try:
                return func(*args)
            except TRANSIENT_ERRORS:
                time.sleep(delay)
        return func(*args)
