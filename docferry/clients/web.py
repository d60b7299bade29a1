"""HTTP clients for a hosted model and a search service, with automatic credential refresh."""

from __future__ import annotations

import json
import threading
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from docferry.clients.protocols import (
    REQUEST_END,
    REQUEST_START,
    BulkAction,
    BulkItemResponse,
    ModelRejectedError,
)

# HTTP statuses grouped by handling: refresh credentials, retry later, or change the request.
_AUTH_ERROR_STATUSES = {401, 403}
_TRANSIENT_STATUSES = {408, 429, 500, 502, 503, 504}
_PAYLOAD_TOO_LARGE = 413
_REJECTED_STATUSES = {400, _PAYLOAD_TOO_LARGE, 422, 424}


class Credentials(NamedTuple):
    """Authentication headers and their expiry time in epoch seconds."""

    headers: Mapping[str, str]
    expires_at: float = float("inf")


class Response(NamedTuple):
    status: int
    text: str


# Takes a URL, a body, headers and a timeout in seconds. Use a custom transport to sign requests.
Transport = Callable[[str, bytes, Mapping[str, str], float], Response]


def http_post(
    url: str, body: bytes, headers: Mapping[str, str], timeout: float
) -> Response:
    request = urllib.request.Request(url, body, method="POST")
    for name, value in headers.items():
        # Credentials must not follow a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return Response(response.status, response.read().decode())
    except urllib.error.HTTPError as error:
        return Response(error.code, error.read().decode(errors="replace"))
    except urllib.error.URLError as error:
        raise ConnectionError(error.reason) from error


def no_credentials() -> Credentials:
    return Credentials({})


@dataclass(frozen=True)
class Endpoint:
    """HTTP endpoint settings. `credentials` runs on the executors, so no secret is serialized."""

    url: str
    credentials: Callable[[], Credentials] = no_credentials
    transport: Transport = http_post
    timeout: float = 300.0
    renew_margin: float = 60.0


class _Connection:
    """A per-task connection that refreshes its credentials, since they may expire mid-task."""

    def __init__(self, endpoint: Endpoint, content_type: str):
        self._endpoint = endpoint
        self._content_type = content_type
        self._credentials: Credentials | None = None
        self._lock = threading.Lock()

    def post(self, body: str) -> Response:
        """POST `body`. Return the response on success or payload rejection; otherwise raise."""
        credentials = self._valid_credentials()
        response = self._post(body, credentials)
        if response.status in _AUTH_ERROR_STATUSES:
            response = self._post(
                body, self._valid_credentials(turned_down=credentials)
            )
        if 200 <= response.status <= 299 or response.status in _REJECTED_STATUSES:
            return response
        error_class = (
            ConnectionError if response.status in _TRANSIENT_STATUSES else RuntimeError
        )
        raise error_class(f"HTTP {response.status}: {response.text}")

    def _post(self, body: str, credentials: Credentials) -> Response:
        endpoint = self._endpoint
        headers = {"Content-Type": self._content_type, **credentials.headers}
        return endpoint.transport(
            endpoint.url, body.encode(), headers, endpoint.timeout
        )

    def _valid_credentials(self, turned_down: Credentials | None = None) -> Credentials:
        with self._lock:
            cached = self._credentials
            deadline = time.time() + self._endpoint.renew_margin
            if cached is None or cached is turned_down or cached.expires_at <= deadline:
                self._credentials = self._endpoint.credentials()
            return self._credentials


class HostedModel:
    """Client for a model that accepts `{"resumes": [...]}` and returns a JSON array of vectors."""

    def __init__(self, endpoint: Endpoint):
        self._connection = _Connection(endpoint, "application/json")

    def __call__(self, payloads: Sequence[str]) -> list[list[float] | None]:
        response = self._connection.post(
            REQUEST_START + ",".join(payloads) + REQUEST_END
        )
        if response.status in _REJECTED_STATUSES:
            raise ModelRejectedError(f"HTTP {response.status}: {response.text}")
        vectors = json.loads(response.text)
        if not isinstance(vectors, list):
            raise ValueError(
                f"expected a list of vectors, not a {type(vectors).__name__}"
            )
        return vectors


class SearchService:
    """Client for a bulk endpoint that accepts NDJSON and returns one item per action.

    Oversized requests are split in half recursively, so only individually oversized actions fail.
    """

    def __init__(self, endpoint: Endpoint):
        self._connection = _Connection(endpoint, "application/x-ndjson")

    def __call__(self, actions: Sequence[BulkAction]) -> list[BulkItemResponse]:
        response = self._connection.post("".join(action.request for action in actions))
        if response.status == _PAYLOAD_TOO_LARGE and len(actions) > 1:
            midpoint = len(actions) // 2
            return self(actions[:midpoint]) + self(actions[midpoint:])
        if response.status in _REJECTED_STATUSES:
            return [
                BulkItemResponse(response.status, f"request_refused: {response.text}")
            ] * len(actions)
        items = json.loads(response.text)["items"]
        return [_answer(result) for item in items for result in item.values()]


def _answer(result: dict) -> BulkItemResponse:
    error = result.get("error")
    if isinstance(error, dict):
        error = f"{error.get('type')}: {error.get('reason')}"
    return BulkItemResponse(result["status"], error)
