"""Test WARC writing, reading and capture assembly. All records, including the corrupt ones, are synthetic."""

import gzip
import zlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    make_pages_table,
    fetch_sql_rows,
    read_stored_rows,
)
from tickgauge.llm import definitions, queries
from tickgauge.llm.warc_reader import assemble_captures, read_records, resolve_revisits
from tickgauge.llm.warc_writer import write_archives


def make_warc_record(record_type, record_id, block=b"", *extra_headers):
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_concurrent_to_header(record_id):
    return f"WARC-Concurrent-To: <{record_id}>"


def test_query_round_trips_all_pages(spark, sample_feed):
    expected = brute_force.build_expected_captures(
        read_stored_rows(sample_feed, "pages", "page_id", "html")
    )
    assert to_sorted_tuples(queries.archived_captures(spark, sample_feed)) == expected
    assert fetch_sql_rows(definitions.ARCHIVED_CAPTURES, sample_feed) == expected


def test_handles_edge_case_pages_and_100_byte_revisit_threshold(
    spark, tmp_path, as_if_large
):
    delimiter_payloads = [
        "\r\n\r\n",
        "ends in\r\n",
        "\r",
        "x\r\n\r",
        "\r\n" * 3,
        make_warc_record("response", "inner", b"x").decode(),
    ]
    payloads = [
        *EDGE_CASE_TEXTS,
        *delimiter_payloads,
        "x" * 99,
        "é" * 50,
        "huge " * 3_500_000,
    ] * 2 + ["hot " * 30] * 200
    urls = [
        None,
        "",
        "no scheme",
        "https://a.example/b c\r\nWARC-Type: request",
        "https://é.example?q",
    ]
    pages = [(1000 - n, urls[n % len(urls)], html) for n, html in enumerate(payloads)]
    pq.write_table(
        make_pages_table([*pages, pages[0], pages[-1]]), tmp_path / "pages.parquet"
    )
    expected = brute_force.build_expected_captures(
        (page_id, html) for page_id, _, html in pages
    )
    assert to_sorted_tuples(queries.archived_captures(spark, str(tmp_path))) == expected


def test_writer_emits_one_gzip_member_per_record_and_rejects_overwrite(spark, tmp_path):
    pages_df, archive_dir = (
        make_df(
            spark, make_pages_table([(None, "https://a.example/b?c#d", "<p>é</p>")])
        ),
        tmp_path / "archives",
    )
    write_archives(pages_df, str(archive_dir), datetime(2025, 3, 9, tzinfo=UTC))
    data = b"".join(path.read_bytes() for path in archive_dir.glob("*.warc.gz"))
    members = []
    while data:
        member = zlib.decompressobj(31)
        members.append(member.decompress(data))
        assert member.eof
        data = member.unused_data
    assert [member.split(b"\r\n")[1][11:] for member in members] == [
        b"request",
        b"response",
        b"metadata",
    ]

    (capture,) = assemble_captures(read_records(spark, str(archive_dir))).collect()
    assert (capture.response.payload, capture.response.target_uri) == (
        "<p>é</p>".encode(),
        "https://a.example/b?c#d",
    )
    assert capture.requests[0].http_head == "GET /b?c HTTP/1.1\r\nHost: a.example"
    assert "WARC-Date: 2025-03-09T00:00:00Z" in capture.metadata[0].head
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages_df, str(archive_dir))


def test_assembles_captures_across_files_with_references_in_either_direction(
    spark, tmp_path
):
    first_file_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("request", "q1"),
        make_warc_record(
            "metadata", "m1", b"via: x\r\n", make_concurrent_to_header("q1")
        ),
        make_warc_record(
            "request",
            "q2",
            b"",
            make_concurrent_to_header("lost"),
            make_concurrent_to_header("r2"),
        ),
        make_warc_record("request", "orphan", b"", make_concurrent_to_header("lost")),
    ]
    second_file_records = [
        make_warc_record(
            "response", "r1", b"\xff\r\n\r\n\x00", make_concurrent_to_header("q1")
        ),
        make_warc_record("revisit", "r2", b"", "WARC-Refers-To: <r1>"),
        make_warc_record("revisit", "r3", b"", "WARC-Refers-To: <lost>"),
        *[
            make_warc_record(
                "metadata", record_id, b"", make_concurrent_to_header("r2")
            )
            for record_id in ("m3", "m2", "m2")
        ],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_file_records))
    )
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    select_exprs = (
        "requests.record_id AS q",
        "metadata.record_id AS m",
        "response.record_type",
        "original.response.payload",
    )
    assert to_sorted_tuples(captures_df.selectExpr("capture_id", *select_exprs)) == [
        ("<orphan>", ["<orphan>"], [], None, None),
        ("<r1>", ["<q1>"], ["<m1>"], "response", None),
        ("<r2>", ["<q2>"], ["<m2>", "<m3>"], "revisit", b"\xff\r\n\r\n\x00"),
        ("<r3>", [], [], "revisit", None),
    ]


def test_reader_flags_corrupt_records_and_resumes_at_next_record(spark, tmp_path):
    overlong_record = make_warc_record("response", "long", b"12").replace(
        b"12", b"1234"
    )
    truncated_record = make_warc_record("response", "cut", b"x" * 50)[:-30]
    corrupt_archive = (
        b"junk\r\n\r\n"
        + overlong_record
        + make_warc_record("response", "good", b"ok")
        + truncated_record
    )
    (tmp_path / "damaged.warc").write_bytes(corrupt_archive)
    actual = to_sorted_tuples(
        read_records(spark, str(tmp_path)), "record_id", "payload_bytes", "intact"
    )
    assert actual == [("<cut>", 24, False), ("<good>", 2, True), ("<long>", 2, False)]
