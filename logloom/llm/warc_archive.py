"""A content-addressed web archive that reconstructs the original WARC records byte for byte.

A record consists of a *header*, a payload and a blank line. The header is the WARC header block
plus, for HTTP records, the HTTP header block. The archive has two Parquet tables: ``payloads``
stores payloads deduplicated by SHA-256, and ``headers`` stores each header with its payload digest.
"""

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.frames import eager_shuffle_cleanup
from logloom.operators.joins import lookup_join
from logloom.sinks.tables import AppendTable
from logloom.workspace import Scratch

# The header and record terminator, and the revisit profile URI, per WARC 1.1 (ISO 28500).
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcArchive:
    """An append-only archive in a directory. Writes that reuse an idempotency token are skipped."""

    path: str

    @property
    def payloads(self) -> AppendTable:
        return AppendTable(f"{self.path}/payloads", "digest STRING, payload BINARY")

    @property
    def headers(self) -> AppendTable:
        """``holds_payload`` is false for records that only reference a payload by its digest."""
        return AppendTable(
            f"{self.path}/headers",
            "digest STRING, header BINARY, holds_payload BOOLEAN",
        )

    def add_records(self, records: DataFrame, token: str | None = None) -> None:
        """Append existing records, given as ``header`` and ``payload`` from :func:`read_warc`."""
        with_digest = records.select("header", "payload", _payload_digest())
        self._add(
            with_digest.withColumn("holds_payload", F.lit(True)), with_digest, token
        )

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: str,
        min_revisit_bytes: int = 1000,
        token: str | None = None,
    ) -> None:
        """Append a new record for each row of ``page_id``, ``url`` and ``html``.

        Among duplicate payloads of at least ``min_revisit_bytes``, the row with the largest id
        becomes a response record and the rest become revisit records. Rows tied for the largest id
        are all responses, and null ids sort lowest. Null html becomes an empty payload, a null URL
        becomes ``about:blank``, and extra columns are ignored. ``captured_at`` is a UTC timestamp
        such as ``2025-03-03T00:00:00Z``.
        """
        payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
        with_digest = pages.select("page_id", "url", payload).select(
            "*", _payload_digest(), F.octet_length("payload").alias("size")
        )
        with Scratch(pages.sparkSession) as scratch:
            captures = scratch.keep_numbered(with_digest.drop("payload"))
            originals = scratch.keep(
                captures.filter(F.col("size") >= min_revisit_bytes)
                .groupBy("digest")
                .agg(
                    F.max("page_id").alias("original_id"), F.count("*").alias("copies")
                )
                .filter("copies > 1")
            )
            with_original_id = lookup_join(
                captures, originals, ["digest"], "left", captures.columns
            )
            self._add(_build_headers(with_original_id, captured_at), with_digest, token)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the exact bytes of each ``record``, with its ``header``, ``digest`` and ``payload``.

        Revisit records created by :meth:`add_pages` resolve to the full payload they reference. The
        read fails if a payload is missing or does not match its digest. The join splits skewed
        digests.
        """
        headers = self.headers.read(spark)
        verified = self.payloads.read(spark).select(
            "digest",
            F.when(_payload_digest() == F.col("digest"), F.col("payload")).alias(
                "payload"
            ),
        )
        payload_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), "digest")
        )
        joined = lookup_join(
            headers, verified, ["digest"], "left", ["header"]
        ).withColumn("payload", F.coalesce("payload", payload_error.cast("binary")))
        body = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
        record = F.concat("header", body, F.lit(BLANK_LINE.encode()))
        return joined.select(record.alias("record"), "header", "digest", "payload")

    def _add(self, headers: DataFrame, payloads: DataFrame, token: str | None) -> None:
        """Commit new payloads before headers so that no header references a missing payload."""
        spark = headers.sparkSession
        deduplicated = payloads.select("digest", "payload").dropDuplicates(["digest"])
        new_payloads = deduplicated.join(
            self.payloads.read(spark).select("digest"), "digest", "left_anti"
        )
        with eager_shuffle_cleanup(spark):
            self.payloads.append(new_payloads, token)
            self.headers.append(headers, token)


def header_field(header: Column, name: str) -> Column:
    """Extract a field from a record's WARC header block, or return null if it is absent."""
    block = F.substring_index(header.cast("string"), BLANK_LINE, 1)
    values = F.regexp_extract_all(
        block, F.lit(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)")
    )
    return F.get(values, 0)


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory of WARC files, one per task."""
    content = F.expr(
        f"string(substring(record, 1, octet_length(record) - {len(BLANK_LINE)}))"
    )
    records.select(content).write.text(
        path, compression=compression, lineSep=BLANK_LINE
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of each record from plain or gzipped WARC files.

    Each task holds the raw bytes of one file in memory at a time. A corrupt file fails the read.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse_files, "header BINARY, payload BINARY")


def _payload_digest() -> Column:
    return F.sha2("payload", 256).alias("digest")


def _build_headers(captures: DataFrame, captured_at: str) -> DataFrame:
    original_id = F.col("original_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(F.col("page_id"))
    http_header = F.format_string(_HTTP_HEADER + BLANK_LINE, "size")
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for character in " \r\n":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), captured_at),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id, captured_at)),
        "Page-Id": F.col("page_id"),
        "Refers-To-Page-Id": F.when(is_revisit, original_id),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(BLANK_LINE), http_header
    )
    return captures.select(
        "digest",
        header.cast("binary").alias("header"),
        (~is_revisit).alias("holds_payload"),
    )


def _record_id(page_id: Column, captured_at: str) -> Column:
    """Derive a deterministic UUIDv8 from the capture so that task retries produce the same id."""
    capture_hash = F.sha2(
        F.concat_ws(" ", F.lit(captured_at), "digest", page_id.cast("string")), 256
    )
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(capture_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (file.as_buffer() for batch in batches for file in batch["content"]):
        stream = io.BufferedReader(pa.BufferReader(content))
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        for records in batched(_parse_records(stream), _RECORDS_PER_BATCH):
            columns = [pa.array(values, pa.binary()) for values in zip(*records)]
            yield pa.record_batch(columns, ["header", "payload"])


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ValueError(f"damaged WARC record: {header[:200]!r}")
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http_header, separator, payload = (
            block.partition(blank_line) if is_http else (b"", b"", block)
        )
        yield header + http_header + separator, payload
