"""Classify index write outcomes by HTTP status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP statuses that an index returns for a write.
REPLACED = 200
CREATED = 201
INVALID = 400
VERSION_CONFLICT = 409
THROTTLED = 429

# Document validation errors, formatted as "type: reason" to match search service errors.
NO_KEY = "no_key: the account id is null"
BAD_VERSION = "bad_version: the version is null, negative or no whole number"
NO_DOCUMENT = "no_document: the body is null"

# Maps each outcome to its counter name.
COUNTERS = {
    "indexed": "docs_indexed",
    "conflict": "version_conflicts",
    "failed": "docs_failed",
}


def is_written(status: Column) -> Column:
    return status.between(200, 299)


def outcome_of(status: Column) -> Column:
    """Classify a status as 'indexed', 'conflict' or 'failed'. Null (a timeout) counts as failed.

    A conflict is not a failure: the index already has that version or a newer one.
    """
    return (
        F.when(is_written(status), "indexed")
        .when(status == VERSION_CONFLICT, "conflict")
        .otherwise("failed")
    )


def is_retryable(status: Column) -> Column:
    """Check for a service failure (timeout, throttling or 5xx) rather than an invalid document."""
    return status.isNull() | (status == THROTTLED) | status.between(500, 599)


def counters(outcome: Column, weight: Column | int = 1) -> list[Column]:
    """Build the `docs_indexed`, `version_conflicts` and `docs_failed` aggregates."""
    return [
        F.coalesce(F.sum(F.when(outcome == value, weight)), F.lit(0)).alias(name)
        for value, name in COUNTERS.items()
    ]


def is_bad_version(version: Column) -> Column:
    return version.isNull() | (version < 0)


def failure_reason(key: Column, version: Column, has_body: Column) -> Column:
    """Return the reason a versioned index would reject a document, or null if it is valid."""
    return (
        F.when(key.isNull(), NO_KEY)
        .when(is_bad_version(version), BAD_VERSION)
        .when(~has_body, NO_DOCUMENT)
    )
