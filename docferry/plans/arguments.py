"""Parse and validate raw job arguments before any data is read."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from docferry.layout import ALL_COUNTRIES
from docferry.operators.embedding import MODEL_BATCH_SIZE
from docferry.operators.selection import NestedSelection, Selection, TopLevelSelection

log = logging.getLogger(__name__)

# Supported values of the `mode` and `index_mode` arguments.
MODES = ("default", "dry", "fragile")
WITHOUT_EMBEDDING = "DEFAULT"
WITH_EMBEDDING = "WITH_EMBEDDING"

RawArguments = Mapping[str, str | None]


class InvalidArguments(ValueError):
    """Raised when job arguments are missing or invalid."""


@dataclass(frozen=True)
class JobArguments:
    """Record selection and write options for a job.

    Mode 'default' continues after conflicts and failures, 'fragile' aborts on them, and 'dry' is
    read-only. `batch_size` and `model_batch_size` cap the documents per bulk request and model
    call. If `batch_size` is unset, the target's own limit applies.
    """

    selection: Selection
    mode: str = "default"
    with_embedding: bool = False
    batch_size: int | None = None
    model_batch_size: int = MODEL_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise InvalidArguments(
                f"mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        for name in ("batch_size", "model_batch_size"):
            if (size := getattr(self, name)) is not None and size < 1:
                raise InvalidArguments(f"{name} must be at least 1")
        if self.with_embedding and not self.embeds:
            log.warning("mode %s ignores the request for embedding", self.mode)

    @property
    def embeds(self) -> bool:
        return self.with_embedding and self.mode == "default"


def versioned_arguments(raw: RawArguments) -> JobArguments:
    """Parse the arguments for the versioned job.

    `states` and `countries` are comma-separated lists, used verbatim; `countries` may also be
    'all'. `from_date` and `to_date` are optional non-negative integers in the stored dates' unit.
    """
    countries = _parse_comma_list(raw, "countries")
    selection = NestedSelection(
        states=_parse_comma_list(raw, "states"),
        countries=None if countries == (ALL_COUNTRIES,) else countries,
        active_from=_parse_non_negative_int(raw, "from_date"),
        active_before=_parse_non_negative_int(raw, "to_date"),
    )
    return _parse_job_arguments(selection, raw)


def upsert_arguments(raw: RawArguments) -> JobArguments:
    """Parse the arguments for the upsert job.

    Dates are in ISO 8601 format. An empty `countries` or date argument disables that filter.
    """
    selection = TopLevelSelection(
        states=_parse_comma_list(raw, "states"),
        countries=_parse_comma_list(raw, "countries") if raw.get("countries") else None,
        modified_from=_parse_iso_timestamp(raw, "from_date"),
        modified_to=_parse_iso_timestamp(raw, "to_date"),
    )
    return _parse_job_arguments(selection, raw)


def _parse_job_arguments(selection: Selection, raw: RawArguments) -> JobArguments:
    index_mode = raw.get("index_mode") or WITHOUT_EMBEDDING
    if index_mode not in (WITHOUT_EMBEDDING, WITH_EMBEDDING):
        log.warning(
            "index_mode %r is unknown and counts as %s", index_mode, WITHOUT_EMBEDDING
        )
    return JobArguments(
        selection,
        mode=raw.get("mode", "default"),
        with_embedding=index_mode == WITH_EMBEDDING,
        batch_size=_parse_non_negative_int(raw, "batch_size"),
        model_batch_size=_parse_non_negative_int(
            raw, "model_batch_size", MODEL_BATCH_SIZE
        ),
    )


def _parse_comma_list(raw: RawArguments, name: str) -> tuple[str, ...]:
    text = raw.get(name)
    if text is None:
        raise InvalidArguments(f"{name} is required")
    return tuple(text.split(","))


def _parse_non_negative_int(
    raw: RawArguments, name: str, default: int | None = None
) -> int | None:
    text = raw.get(name)
    if text is None:
        return default
    if not re.fullmatch("[0-9]{1,18}", text):
        raise InvalidArguments(f"{name} must be 1 to 18 digits, not {text!r}")
    return int(text)


def _parse_iso_timestamp(raw: RawArguments, name: str) -> str | None:
    """Normalize a timestamp to an ISO format Spark reliably parses, converting offsets to UTC."""
    text = raw.get(name)
    if not text:
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise InvalidArguments(
            f"{name} must be an ISO date or time, not {text!r}"
        ) from None
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).isoformat()
