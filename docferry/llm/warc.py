"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. `payloads` stores each distinct payload once,
keyed by its SHA-256 digest. `headers` stores each record's raw header bytes and payload digest.
Joining on the digest reconstructs the original records. Payloads are deduplicated by their full
content on write and verified against their digest on read.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.frames import BLOCK_BYTES, frugally, prepare_workers, settle
from docferry.workspace import scratch_scope

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"

# The WARC 1.1 revisit profile URI, and the base32 alphabets of RFC 4648 and Spark's `conv`.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


class CorruptArchiveError(ValueError):
    """Raised when a WARC file is malformed or an archive fails an integrity check."""


def _content_address(payload: Column) -> Column:
    """Return the payload's SHA-256 key, or null for an empty payload, which is not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _base32(sha1: Column) -> Column:
    chunks = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*chunks), _SPARK_DIGITS, _BASE32)


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    spark = headers.sparkSession
    deduplicated = payloads.filter(F.length("payload") > 0).distinct()
    with frugally(spark):
        keyed_payloads = deduplicated.select(
            _content_address(F.col("payload")).alias("digest"), "payload"
        )
        keyed_payloads.write.parquet(f"{path}/payloads", compression="zstd")
    digests = spark.read.schema("digest binary").parquet(f"{path}/payloads")
    if not digests.groupBy("digest").count().filter("count > 1").isEmpty():
        raise CorruptArchiveError("two different payloads have the same SHA-256")
    headers.write.parquet(f"{path}/headers", compression="zstd")


def archive_records(records: DataFrame, path: str) -> None:
    """Write records with binary `header` and `payload` columns to a new archive."""
    headers = records.select(
        "header", _content_address(F.col("payload")).alias("digest")
    )
    _write_archive(headers, records.select("payload"), path)


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(start_line), *lines, F.lit(CRLF))


def _record_id(*key_columns: Column) -> Column:
    """Derive a deterministic version 8 UUID from the key columns."""
    hex_digest = F.sha2(F.to_json(F.struct(*key_columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive.

    The payload is the UTF-8 encoded HTML. Among pages with identical payloads of at least
    `min_revisit_bytes`, the lowest id becomes a `response` record and the rest become `revisit`
    records that refer to it. The page id is stored in the `WARC-Page-ID` field.

    Null HTML is treated as empty, and long HTML is not truncated. A null URL defaults to
    `about:blank`, and whitespace and control characters in URLs are replaced with `%20`. Null ids
    sort last, and ties are broken by the lowest record id. Duplicate rows produce identical
    records. Other columns are ignored, and empty input produces an empty archive.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    )
    with scratch_scope(pages.sparkSession):
        captures = pages.select(
            "page_id",
            "url",
            F.unhex(F.sha2("payload", 256)).alias("digest"),
            F.sha1("payload").alias("sha1"),
            F.length("payload").cast("long").alias("n_bytes"),
        )
        record_id = _record_id(F.col("page_id"), F.col("url"), F.col("digest"))
        captures = settle(captures.withColumn("record_id", record_id), "captures")
        sort_key = F.struct(
            F.isnull("page_id").alias("last"), "page_id", "record_id", "url"
        )
        originals = settle(
            captures.groupBy("digest").agg(F.min(sort_key).alias("original")), "firsts"
        )

        n_bytes = F.col("n_bytes")
        original = F.col("original")
        is_revisit = (n_bytes >= min_revisit_bytes) & (
            F.col("record_id") != original.record_id
        )
        http_header = _build_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": F.lit("text/html; charset=utf-8"),
                "Content-Length": n_bytes,
            },
        )
        warc_header = _build_header(
            "WARC/1.1",
            {
                "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
                "WARC-Record-ID": F.col("record_id"),
                "WARC-Date": F.lit(warc_date),
                "WARC-Target-URI": F.col("url"),
                "WARC-Page-ID": F.col("page_id"),
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
                "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
                "WARC-Refers-To": F.when(is_revisit, original.record_id),
                "WARC-Refers-To-Target-URI": F.when(is_revisit, original.url),
                "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
                "Content-Type": F.lit("application/http; msgtype=response"),
                "Content-Length": F.length(http_header)
                + F.when(is_revisit, 0).otherwise(n_bytes),
            },
        )
        headers = captures.join(originals, "digest").select(
            F.concat(warc_header, http_header).cast("binary").alias("header"),
            F.when(~is_revisit & (n_bytes > 0), F.col("digest")).alias("digest"),
        )
        _write_archive(headers, pages.select("payload"), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` exactly as it was archived, along with its `header` and `payload`.

    Reading a record with a missing or corrupt payload fails the job.
    """
    headers = spark.read.schema("header binary, digest binary").parquet(
        f"{path}/headers"
    )
    payloads = spark.read.schema("digest binary, payload binary").parquet(
        f"{path}/payloads"
    )
    digest_matches = _content_address(F.col("payload")) == F.col("digest")
    verified = payloads.select(
        "digest", F.when(digest_matches, F.col("payload")).alias("payload")
    )
    error_message = F.concat(
        F.lit("missing or damaged payload "), F.lower(F.hex("digest"))
    )
    with_payload = headers.filter(F.isnotnull("digest")).join(
        verified, "digest", "left"
    )
    with_payload = with_payload.select(
        "header", F.coalesce("payload", F.raise_error(error_message))
    )
    header_only = headers.filter(F.isnull("digest")).select("header", F.lit(b""))
    records = with_payload.union(header_only).toDF("header", "payload")
    return records.withColumn(
        "record", F.concat("header", "payload", F.lit(BLANK_LINE))
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Return one row per record written by `archive_pages`, resolving revisits to their responses.

    Only the `record` column is read. `payload_bytes` and `payload_digest` are computed from the
    response's payload. For a revisit, `refers_to` is the response's page id.
    """
    warc_header, combined_headers = (
        F.substring_index(F.col("record").cast("string"), BLANK_LINE.decode(), count)
        for count in (1, 2)
    )

    def get_field(name: str) -> Column:
        value = F.regexp_extract(warc_header, rf"\r\n{name}: ([^\r]*)", 1)
        return F.nullif(value, F.lit(""))

    block_end = (
        F.octet_length(warc_header)
        + len(BLANK_LINE)
        + get_field("Content-Length").cast("int")
    )
    payload_start = F.octet_length(combined_headers) + len(BLANK_LINE)
    payload = F.substring("record", payload_start + 1, block_end - payload_start)
    parsed = records.select(
        get_field("WARC-Page-ID").cast("long").alias("page_id"),
        get_field("WARC-Type").alias("record_type"),
        F.coalesce(get_field("WARC-Refers-To"), get_field("WARC-Record-ID")).alias(
            "response_id"
        ),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload).alias("sha1"),
    )
    parsed = settle(parsed, "records")
    responses = parsed.filter("record_type = 'response'").drop("record_type").distinct()
    responses = settle(
        responses.withColumnRenamed("page_id", "response_page"), "responses"
    )
    resolved = parsed.drop("payload_bytes", "sha1").join(
        responses, "response_id", "left"
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        _base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
            "refers_to"
        ),
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records to a new directory as gzipped WARC files with Spark's default file names."""
    content = F.concat("header", "payload").cast("string")
    writer = records.select(content).write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=BLANK_LINE.decode())


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {header[:40]!r}")
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?im)^content-length:\s*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise CorruptArchiveError(
                f"a record has not the length it states: {header[:200]!r}"
            )
        is_http = re.search(rb"(?im)^content-type:\s*application/http", header)
        payload_start = (
            block.index(BLANK_LINE) + len(BLANK_LINE)
            if is_http and BLANK_LINE in block
            else 0
        )
        yield header + block[:payload_start], block[payload_start:]


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `header` and `payload` of each record from plain or gzipped WARC files.

    HTTP headers are included in `header`, so identical bodies produce identical payloads. Each task
    holds one raw file in memory and decompresses it incrementally. A corrupt file fails the job.
    """
    prepare_workers(spark)
    schema = pa.schema({"header": pa.binary(), "payload": pa.binary()})

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = io.BytesIO(content)
            rows = []
            buffered_bytes = 0
            is_gzip = content.startswith(b"\x1f\x8b")
            for header, payload in _parse_records(
                gzip.open(stream) if is_gzip else stream
            ):
                rows.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "header binary, payload binary")
