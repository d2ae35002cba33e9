"""Write pages as WARC 1.1 archives (ISO 28500), with revisit records for duplicate payloads."""

import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.sieve import join_listed
from tickgauge.llm.texts import map_batches, sanitize_text
from tickgauge.scratch import Scratch
from tickgauge.sources.files import hadoop_path

MIN_REVISIT_BYTES = 100

# A gzip member ends with its uncompressed size in four little-endian bytes, so the last byte is zero below 16 MiB.
# Spark's text writer, which commits files atomically on any file system, supplies that byte as the line separator.
_MEMBER_BYTES = (1 << 24) - 1
_LAST_BYTE = "\0"
_GZIP_WBITS = zlib.MAX_WBITS | 16


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
) -> None:
    """Write a request, a response and a metadata record for each page, as ``*.warc.gz`` files in a new directory.

    The payload is ``html`` in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the lowest ``page_id`` stores the payload, and the others get a revisit record that refers to it. The
    metadata record holds the ``page-id`` unless it is null. A null URL is written as empty; spaces, tabs and line
    breaks in URLs are percent-encoded. Rows with the same id and payload get the same record ids, so they are read
    back as one capture.
    """
    date = F.lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    uri = sanitize_text("url")
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        uri.alias("uri"),
        payload.alias("payload"),
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))

    def compress_batch(batch: pa.RecordBatch) -> list:
        records_per_capture = zip(*(records.to_pylist() for records in batch.columns))
        return [
            [
                b"".join(_gzip_record(record, compression_level) for record in records)[
                    :-1
                ]
                for records in records_per_capture
            ]
        ]

    with Scratch() as scratch:
        candidates_by_digest = captures.filter(
            F.octet_length("payload") >= min_revisit_bytes
        ).groupBy("digest")
        duplicates = candidates_by_digest.agg(
            F.min("page_id").alias("original"), F.count("*").alias("pages")
        ).filter("pages > 1")
        originals = scratch.materialize(duplicates.drop("pages"), "repeated-payloads")
        records = _records(join_listed(captures, originals, ["digest"], "left"), date)
        members = map_batches(
            records, compress_batch, "members binary", sized_by="response"
        )
        members.select(F.col("members").cast("string")).write.mode(
            "errorifexists"
        ).text(output_dir, "none", _LAST_BYTE)

    filesystem, part_glob = hadoop_path(pages.sparkSession, f"{output_dir}/part-*.txt")
    for part_file in filesystem.globStatus(part_glob):
        _, archive_path = hadoop_path(
            pages.sparkSession,
            part_file.getPath().toString().removesuffix(".txt") + ".warc.gz",
        )
        if not filesystem.rename(part_file.getPath(), archive_path):
            raise OSError(f"Could not name the archive {archive_path.toString()}.")


def _records(captures: DataFrame, date: Column) -> DataFrame:
    """Build each capture's three records. The request and metadata link to the response by ``WARC-Concurrent-To``."""
    page_id = F.col("page_id")
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(page_id)
    capture_id = _record_id("capture", page_id)

    def build_record(
        record_type: Column,
        record_id: Column,
        media_type: str,
        block: Column,
        extra_headers: dict[str, Column],
    ) -> Column:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": F.col("uri"),
        }
        fields = _format_header_fields(
            base_headers
            | extra_headers
            | {
                "Content-Type": F.lit(media_type),
                "Content-Length": F.octet_length(block),
            }
        )
        headers = F.concat(F.lit("WARC/1.1\r\n"), fields, F.lit("\r\n"))
        return F.concat(
            headers.cast("binary"), block.cast("binary"), F.lit(b"\r\n\r\n")
        )

    def build_concurrent_record(
        record_type: str, media_type: str, block: Column
    ) -> Column:
        return build_record(
            F.lit(record_type),
            _record_id(record_type, page_id),
            media_type,
            block,
            {"WARC-Concurrent-To": capture_id},
        )

    host, target = (
        F.regexp_extract("uri", r"://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = F.concat(
        F.lit("GET /"),
        target,
        F.lit(" HTTP/1.1\r\n"),
        _format_header_fields({"Host": host}),
        F.lit("\r\n"),
    )
    http_headers = _format_header_fields(
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        }
    )
    http_headers = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), http_headers, F.lit("\r\n")
    ).cast("binary")
    payload_headers = {
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(is_revisit, _record_id("capture", F.col("original"))),
    }
    record_type = F.when(is_revisit, "revisit").otherwise("response")
    return captures.withColumn(
        "block",
        F.when(is_revisit, http_headers).otherwise(F.concat(http_headers, "payload")),
    ).select(
        build_concurrent_record(
            "request", "application/http; msgtype=request", request
        ).alias("request"),
        build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            F.col("block"),
            payload_headers,
        ).alias("response"),
        build_concurrent_record(
            "metadata",
            "application/warc-fields",
            _format_header_fields({"page-id": page_id}),
        ).alias("metadata"),
    )


def _format_header_fields(fields: dict[str, Column]) -> Column:
    """Format header fields as ``name: value`` lines, skipping null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        for name, value in fields.items()
    )
    return F.concat_ws("", *lines)


def _record_id(role: str, page_id: Column) -> Column:
    """Build a name-based UUID, so that ids are stable across task retries and a revisit can reference its original."""
    hashed = F.md5(F.concat_ws(" ", F.lit(role), page_id.cast("string"), "digest"))
    return F.regexp_replace(
        hashed, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_record(record: bytes, level: int) -> bytes:
    chunks = (
        record[start : start + _MEMBER_BYTES]
        for start in range(0, len(record), _MEMBER_BYTES)
    )
    return b"".join(zlib.compress(chunk, level, _GZIP_WBITS) for chunk in chunks)
