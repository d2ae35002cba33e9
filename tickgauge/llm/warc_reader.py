"""Read WARC archives and assemble their records into one nested row per capture."""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.llm.texts import BATCH_BYTES
from tickgauge.operators.groups import first_per_key
from tickgauge.scratch import materialize

_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(
    rb"\s*(WARC/\d\.\d+\r\n(?:[^\n]*\n)*?Content-Length:[ \t]*(\d{1,18}).*)",
    re.IGNORECASE | re.DOTALL,
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_RAW_RECORD_FIELDS = dict.fromkeys(["file", "head", "http_head"], pa.string()) | {
    "payload": pa.binary(),
    "intact": pa.bool_(),
}
_CAPTURE_RECORD_TYPES = ["response", "revisit", "resource"]


def field(headers: Column | str, name: str) -> Column:
    """Return the first value of a header field in a block of ``name: value`` lines, or null if it is missing."""
    return F.get(_extract_header_values(headers, name), 0)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc.gz`` and ``*.warc`` files in a directory into one row per record.

    ``head`` holds all WARC header fields; the most common ones are also extracted into columns. ``payload`` is the
    content block without its ``http_head``, and ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed
    from it. ``intact`` is false if the block does not match its declared length. Bytes between records are skipped.

    Compressed archives are streamed and can be any size. Uncompressed archives are loaded into memory, up to 2 GB each.
    """
    compressed_df = spark.read.text(
        input_dir, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    compressed_df = compressed_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("data"),
    )
    uncompressed_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc"
    ).select("path", "content")
    schema = (
        "file string, head string, http_head string, payload binary, intact boolean"
    )
    return (
        compressed_df.union(uncompressed_df)
        .mapInArrow(_parse_records, schema)
        .select(
            field("head", "WARC-Record-ID").alias("record_id"),
            F.lower(field("head", "WARC-Type")).alias("record_type"),
            field("head", "WARC-Target-URI").alias("target_uri"),
            field("head", "WARC-Date").try_cast("timestamp").alias("date"),
            _extract_header_values("head", "WARC-Concurrent-To").alias("concurrent_to"),
            field("head", "WARC-Refers-To").alias("refers_to"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            *_RAW_RECORD_FIELDS,
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, its ``response``, and arrays of its ``requests`` and ``metadata``.

    The nested structs include every column of ``records``, so drop unneeded columns first, especially ``payload``.

    Each response, revisit or resource record defines a capture. A request or metadata record is assigned to the capture
    it is linked to by ``WARC-Concurrent-To`` in either direction, falling back to the capture of a linked record. Ties
    go to the lowest id. An unmatched record becomes its own capture with a null response.

    Records are deduplicated by id. Records with a null id or any other type are dropped.
    """
    record_type = F.col("record_type")
    valid_records = records.filter(
        F.col("record_id").isNotNull()
        & record_type.isin(*_CAPTURE_RECORD_TYPES, "request", "metadata")
    )
    records = materialize(
        first_per_key(valid_records, ["record_id"], valid_records.columns),
        "warc-records",
    )
    forward_links = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    links = forward_links.union(forward_links.select("other", "record_id"))

    captures = records.filter(record_type.isin(_CAPTURE_RECORD_TYPES)).select(
        F.col("record_id").alias("other")
    )
    direct_matches = (
        links.join(captures, "other", "left_semi")
        .groupBy("record_id")
        .agg(F.min("other").alias("direct"))
    )
    direct_matches = materialize(direct_matches, "concurrent-records")
    two_hop_links = links.join(
        direct_matches.withColumnRenamed("record_id", "other"), "other"
    )
    indirect_matches = (
        two_hop_links.filter("record_id != direct")
        .groupBy("record_id")
        .agg(F.min("direct").alias("indirect"))
    )

    capture_id = F.coalesce(
        F.when(
            ~record_type.isin(_CAPTURE_RECORD_TYPES), F.coalesce("direct", "indirect")
        ),
        "record_id",
    )
    nested_records = records.select(
        "record_id", "record_type", F.struct("*").alias("record")
    )
    nested_records = nested_records.join(direct_matches, "record_id", "left").join(
        indirect_matches, "record_id", "left"
    )
    grouped = nested_records.groupBy(capture_id.alias("capture_id")).agg(
        F.sort_array(F.collect_list("record")).alias("all")
    )

    def filter_by_type(*types: str) -> Column:
        return F.filter("all", lambda record: record["record_type"].isin(*types))

    response = F.get(filter_by_type(*_CAPTURE_RECORD_TYPES), 0).alias("response")
    requests = filter_by_type("request").alias("requests")
    metadata = filter_by_type("metadata").alias("metadata")
    return grouped.select("capture_id", response, requests, metadata)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the full capture that a revisit refers to. It is null for non-revisits and missing targets."""
    captures = materialize(captures, "captures")
    originals = captures.select(
        F.col("capture_id").alias("wanted"), F.struct("*").alias("original")
    )
    is_revisit = (F.col("response.record_type") == "revisit") & F.col(
        "response.refers_to"
    ).isNotNull()
    # Join non-revisits on their own id to avoid skew from a null join key.
    join_key = F.when(is_revisit, F.col("response.refers_to")).otherwise(
        F.col("capture_id")
    )
    joined = captures.withColumn("wanted", join_key).join(originals, "wanted", "left")
    return joined.select(
        *captures.columns, F.when(is_revisit, F.col("original")).alias("original")
    )


def _extract_header_values(headers: Column | str, name: str) -> Column:
    return F.regexp_extract_all(
        headers, F.lit(rf"(?i)(?:\A|\n)\Q{name}\E:[ \t]*([^\r\n]*)"), 1
    )


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse records from the consecutive chunks of each file, which Spark may already have split at blank lines."""

    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_RAW_RECORD_FIELDS))
        )

    chunks = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["data"].to_pylist())
    )
    buffer, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for headers, block, is_intact in _iter_record_blocks(
            part for _, data in file_chunks for part in data.split(_BLANK_LINE)
        ):
            http_headers, _, payload = (
                block.partition(_BLANK_LINE)
                if _HTTP_CONTENT_TYPE_PATTERN.search(headers)
                else (None, None, block)
            )
            http_header_text = http_headers and http_headers.decode("latin-1")
            buffer.append(
                (
                    file,
                    headers.decode(errors="replace"),
                    http_header_text,
                    payload,
                    is_intact,
                )
            )
            buffered_bytes += len(headers) + len(block)
            if buffered_bytes >= BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffered_bytes = [], 0
    yield to_record_batch(buffer)


def _iter_record_blocks(parts: Iterator[bytes]) -> Iterator[tuple[bytes, bytes, bool]]:
    """Yield each record's headers, its content block, and whether the block matches its declared length.

    ``parts`` is the file content split at blank lines. A block's trailing line break merges with the blank line after
    it, in which case the block's last part also contains the next record's headers.
    """
    remainder = b""
    while (part := remainder or next(parts, None)) is not None:
        remainder = b""
        if header_match := _HEADER_PATTERN.match(part):
            content_length = int(header_match[2])
            data = bytearray()
            end = content_length + len(_BLANK_LINE)
            while len(data) < end and (next_part := next(parts, None)) is not None:
                data += next_part + _BLANK_LINE
            if is_intact := data[content_length:end] == _BLANK_LINE:
                remainder = bytes(data[end:].removesuffix(_BLANK_LINE))
            yield header_match[1], bytes(
                data.removesuffix(_BLANK_LINE)[:content_length]
            ), is_intact
