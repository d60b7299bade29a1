"""Service stubs and helpers for recording their calls."""

import json
from pathlib import Path
from uuid import uuid4

from docferry.clients.offline import compute_hash_embeddings
from docferry.clients.web import Response


def make_call_recorder(log_dir: Path):
    """Return two functions: one records a value from an executor, the other reads all values back."""
    log_path = log_dir / f"journal-{uuid4().hex}"
    log_path.touch()

    def record_call(value) -> None:
        with open(log_path, "ab", buffering=0) as file:
            file.write(f"{json.dumps(value)}\n".encode())

    return record_call, lambda: [
        json.loads(line) for line in log_path.read_text().splitlines()
    ]


def make_stub_model_factory(on_call):
    """Return a factory for a model that passes account IDs to `on_call` and embeds each as `[id]`."""

    def model(payloads):
        account_ids = [json.loads(payload)["accountId"] for payload in payloads]
        on_call(account_ids)
        return [[account_id] for account_id in account_ids]

    return lambda: model


def model_transport(url, body, headers, timeout):
    """Handle a `HostedModel` request in-process, returning hash-based embeddings."""
    return Response(
        200, json.dumps(compute_hash_embeddings(json.loads(body)["resumes"]).tolist())
    )


def bulk_transport(url, body, headers, timeout):
    """Handle a `SearchService` request in-process. IDs divisible by 7 get a 409 conflict."""
    items = [
        {operation: {"status": 201 if metadata["_id"] % 7 else 409}}
        for line in body.splitlines()[::2]
        for operation, metadata in json.loads(line).items()
    ]
    return Response(200, json.dumps({"items": items}))
