"""Tests for the content-addressed WARC archive. All pages and records are synthetic."""

import hashlib
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logloom.llm import queries
from logloom.llm.warc_archive import WarcArchive, header_field, read_warc, write_warc
from tests.llm.support import (
    assert_matches_sql,
    collect_multiset,
    make_df,
    with_clashing_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
NOON = "2025-03-03T12:00:00Z"
PAGES = [
    *(
        (n, f"http://example.com/{n}", "é" * 500)
        for n in (1, 9, 9, None, *range(-20, 0))
    ),
    *((n, "http://example.com/small", "x" * 999) for n in (2, 3)),
    (None, None, "n" * 1000),
    (4, "http://example.com/a b\r\nWARC-Type: revisit\r\nPage-Id: 77", None),
    (5, "", ""),
    (6, "http://example.com/é", "\r\n\r\nWARC/1.1\r\nRefers-To-Page-Id: 1\r\n\r\n\x00"),
]


def make_external_warc_record(
    warc_type: bytes, content_type: bytes, block: bytes
) -> bytes:
    header = b"WARC/1.0\r\nwarc-type:  %s\r\nX-Odd: \xff\r\ncontent-type: %s\r\nCONTENT-LENGTH:%d"
    return (
        header % (warc_type, content_type, len(block))
        + b"\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("rows", [PAGES, []])
def test_archived_edge_case_pages_match_reference_sql(spark, at, as_if_large, rows):
    pages = make_df(spark, rows, PAGE_SCHEMA)
    with_clashing_columns(pages, "digest", "payload").write.parquet(at("pages.parquet"))
    result = queries.archived_pages(spark, at(""))
    assert_matches_sql(
        result, queries.reference_sql("archived_pages"), pages=pages.toArrow()
    )


def test_archived_pages_query_matches_reference_sql(spark, data_root):
    result = queries.archived_pages(spark, f"{data_root}/sf0.01")
    sql = queries.reference_sql("archived_pages")
    assert_matches_sql(result, sql, pages=f"{data_root}/sf0.01/pages.parquet")


def test_add_pages_writes_valid_warc_and_deduplicates_payloads(spark, at):
    archive = WarcArchive(at("archive"))
    for token in ("monday", "monday", "tuesday"):
        archive.add_pages(make_df(spark, PAGES, PAGE_SCHEMA), NOON, token=token)
    payloads = {(html or "").encode() for *_, html in PAGES}
    expected = {
        (hashlib.sha256(payload).hexdigest(), payload): 1 for payload in payloads
    }
    assert collect_multiset(archive.payloads.read(spark)) == expected

    records = archive.read(spark)
    assert records.count() == 2 * len(PAGES)
    for row in records.collect():
        header, _, block = row.record.partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
    fields = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To")
    header_values = collect_multiset(
        records.select(*(header_field(F.col("header"), name) for name in fields))
    )
    response_ids = {
        record_id
        for warc_type, record_id, _ in header_values
        if warc_type == "response"
    }
    assert {
        refers_to for warc_type, _, refers_to in header_values if warc_type == "revisit"
    } <= response_ids


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_external_warc_records_round_trip_byte_for_byte(spark, at, compression):
    body = bytes(range(256)) + b"\r\n\r\n"
    originals = [
        make_external_warc_record(
            b"warcinfo", b"application/warc-fields", b"software: none"
        ),
        make_external_warc_record(
            b"response", b"application/http", b"HTTP/1.0 200 OK\r\n\r\n" + body
        ),
        make_external_warc_record(
            b"response", b"application/http", b"HTTP/1.1 404 No\r\nA: b\r\n\r\n" + body
        ),
        make_external_warc_record(b"request", b"application/http", b"GET / HTTP/1.0"),
        make_external_warc_record(b"resource", b"image/png", b""),
    ]
    Path(at("crawl.warc")).write_bytes(b"".join(originals))
    archive = WarcArchive(at("archive"))
    parsed_df = read_warc(spark, at("crawl.warc"))
    archive.add_records(parsed_df)
    assert archive.payloads.read(spark).count() == 3
    assert collect_multiset(archive.read(spark), "record") == Counter(
        (record,) for record in originals
    )

    write_warc(archive.read(spark), at("exported"), compression)
    assert collect_multiset(read_warc(spark, at("exported"))) == collect_multiset(
        parsed_df
    )


def test_read_raises_on_corrupt_payload_or_truncated_record(spark, at):
    # The payload and the file are corrupted on purpose.
    archive = WarcArchive(at("archive"))
    digest = hashlib.sha256(b"page").hexdigest()
    archive.payloads.append(
        spark.sql(f"SELECT '{digest}' AS digest, binary('pagE') AS payload")
    )
    archive.add_pages(make_df(spark, [(1, None, "page")], PAGE_SCHEMA), NOON)
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.read(spark).collect()

    Path(at("cut.warc")).write_bytes(
        make_external_warc_record(b"resource", b"text/plain", b"text")[:-6]
    )
    with pytest.raises(PySparkException, match="damaged WARC record"):
        read_warc(spark, at("cut.warc")).collect()
