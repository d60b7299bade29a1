import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from docferry.llm import queries, warc
from tests.llm.corpus import read_rows, with_clashing_columns

PAGES = [
    (7, "http://a.example/", "<p>é😀</p>"),
    (3, "http://b.example/x y\r\nWARC-Type: forged", "<p>é😀</p>"),
    (None, "http://c.example/", "<p>é😀</p>"),
    (4, None, None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/é", "\r\n\r\nWARC/1.1\r\nWARC-Page-ID: 99\r\n\r\n"),
    (8, "http://f.example/", "long " * 400_000),
    (9, "http://g.example/", "twice"),
    (9, "http://g.example/", "twice"),
]

# Synthetic records with unusual header formatting and non-UTF-8 bytes.
HTTP_RECORD = b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: 8\r\n\r\n"
FOREIGN_RECORDS = [
    b"WARC/1.0\r\nwarc-type:warcinfo\r\ncontent-length:  4\r\n\r\n\xff\x00\r\n\r\n\r\n",
    HTTP_RECORD + b"A\r\n\r\n\xfe\n\xfd\r\n\r\n",
    HTTP_RECORD + b"B\r\n\r\n\xfe\n\xfd\r\n\r\n",
    b"WARC/1.1\r\nX-Folded: a\r\n b\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def make_page_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def expected_listing(rows, min_bytes=0):
    first_id_by_payload, listing = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = original_id != page_id and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        listing.append((page_id, len(payload), digest, *type_and_reference))
    return sorted(listing, key=repr)


def collect_listing(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("rows, min_bytes", [(PAGES, 0), (PAGES, 13), ([], 0)])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, rows, min_bytes
):
    pages_df = with_clashing_columns(
        make_page_df(spark, rows), "digest", "payload", "header"
    )
    warc.archive_pages(pages_df, str(tmp_path), min_bytes)
    listing_df = warc.list_pages(warc.read_archive(spark, str(tmp_path)))
    assert collect_listing(listing_df) == expected_listing(rows, min_bytes)
    n_payloads = spark.read.parquet(f"{tmp_path}/payloads").count()
    assert n_payloads == len({html for _, _, html in rows if html})


def test_records_are_well_formed_and_round_trip_through_warc_files(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc_dir = str(tmp_path / "files")
    captured_at = datetime(2025, 1, 2, 12, tzinfo=UTC)
    warc.archive_pages(make_page_df(spark, PAGES), archive_dir, captured_at=captured_at)
    records_df = warc.read_archive(spark, archive_dir).select("header", "payload")
    warc.write_warc_files(records_df, warc_dir, records_per_file=4)
    parsed = warc.read_warc_files(spark, warc_dir).collect()
    assert sorted(parsed) == sorted(records_df.collect()) and len(parsed) == len(PAGES)
    assert all(row.header.count(b"\r\nWARC-Type") == 1 for row in parsed)
    assert all(
        b"\r\nWARC-Date: 2025-01-02T12:00:00Z\r\n" in row.header for row in parsed
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(FOREIGN_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, FOREIGN_RECORDS))
    )
    archive_dir = str(tmp_path / "archive")
    warc_dir = tmp_path / "files"
    warc.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/*.warc*"), archive_dir
    )
    records_df = warc.read_archive(spark, archive_dir)
    assert sorted(row.record for row in records_df.collect()) == sorted(
        FOREIGN_RECORDS * 2
    )
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 2
    warc.write_warc_files(records_df, str(warc_dir), records_per_file=1)
    written = {gzip.decompress(file.read_bytes()) for file in warc_dir.glob("part-*")}
    assert written - {b""} == set(FOREIGN_RECORDS)


def test_raises_on_corrupt_data(spark, tmp_path):
    """Reading a deliberately truncated record or corrupted payload raises an error."""
    (tmp_path / "cut.warc").write_bytes(FOREIGN_RECORDS[1][:-6])
    with pytest.raises(Exception, match="has not the length"):
        warc.read_warc_files(spark, f"{tmp_path}/cut.warc").collect()

    warc.archive_pages(make_page_df(spark, PAGES[:1]), f"{tmp_path}/good")
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    corrupted_df = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        "payload", F.lit(b"x")
    )
    corrupted_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="missing or damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/bad").collect()


def test_query_lists_every_page(spark, datasets):
    rows = [tuple(page.values()) for page in read_rows(datasets["sf0.01"], "pages")]
    assert collect_listing(
        queries.archived_pages(spark, datasets["sf0.01"])
    ) == expected_listing(rows)
