"""Tests for payload decoding and encoding. All malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import feeds
from tests.comparison import assert_same_rows, to_sorted_tuples
from tickgauge.functions import layouts
from tickgauge.operators import codec, ingest
from tickgauge.operators.audits import profile_payload_fields


def decode_payloads(spark, decoder, payloads, *columns):
    """Decode the payloads and return the selected ``columns`` in input order."""
    rows = to_sorted_tuples(
        decoder(spark.createDataFrame(feeds.messages(payloads))), "msg_offset", *columns
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_payload_is_malformed_unless_single_json_object(spark):
    valid = '{"symbol": "A", "price": "1"}'
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"A"',
        valid[:-1],
        f"[{valid}]",
        f"{valid} x",
        valid + valid,
    ]
    malformed += [
        f"{valid},{valid}",
        f"{valid}]}}",
        valid.replace('"', "'"),
        b'{"symbol": "A\xff"}',
    ]
    assert set(
        decode_payloads(
            spark, codec.decode_ticks, malformed, "is_malformed", "symbol", "price"
        )
    ) == {(True, None, None)}
    assert decode_payloads(
        spark, codec.decode_ticks, [f" \n{valid}\t", "{}"], "is_malformed", "symbol"
    ) == [
        (False, "A"),
        (False, None),
    ]


def test_parses_prices_from_numbers_and_decimal_strings(spark):
    valid = {
        "12.50": 12.5,
        " 3 ": 3.0,
        "2.5E+02": 250.0,
        "-1": -1.0,
        ".5": 0.5,
        "0": 0.0,
        "NaN": "NaN",
        7.25: 7.25,
    }
    invalid = [
        "",
        "n/a",
        "1,5",
        "12 USD",
        "12d",
        "0x1p3",
        "inf",
        "nan",
        "--",
        "１２",
        True,
        [1],
        None,
    ]
    prices = decode_payloads(
        spark,
        codec.decode_ticks,
        [{"price": price} for price in [*valid, *invalid]],
        "price",
    )
    assert prices == [*valid.values(), *[None] * len(invalid)]


def test_parses_iso_8601_timestamps_and_defaults_to_utc(spark):
    valid = {
        "2025-03-09T00:00:07.123456+00:00": 7.123456,
        "2025-03-09T00:00:07.5Z": 7.5,
        "2025-03-08T21:00:00-03:00": 0.0,
        "2025-03-09T05:30:00+0530": 0.0,
        "2025-03-09 02:30:00": 9000.0,
        "2025-03-09T00:01": 60.0,
        "2025-03-09T01:01+01:00": 60.0,
        "2025-03-09T00:00:00.000001999Z": 0.000001,
    }
    invalid = [
        "",
        "pending",
        "09/03/2025 00:10",
        "2025",
        "2025-03-09",
        "2025-02-30T00:00:00Z",
        "00:10:00",
        "now",
        5,
    ]
    payloads = [{"timestamp": timestamp} for timestamp in [*valid, *invalid]]
    assert decode_payloads(spark, codec.decode_ticks, payloads, "timestamp") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    payloads = [
        feeds.tick("A", 1, 2) | {"price": {"deep": 1}},
        {"Symbol": "A", "price": "2", "last": {"symbol": "B"}},
    ]
    assert decode_payloads(
        spark, codec.decode_ticks, payloads, "symbol", "price", "timestamp"
    ) == [
        ("A", None, 1.0),
        (None, 2.0, None),
    ]


def test_raw_text_is_unescaped_but_not_cast(spark):
    payloads = [
        '{"symbol": "\\u00fc ", "price": 1.50, "timestamp": "soon"}',
        '{"price": 0.0005}',
    ]
    assert decode_payloads(
        spark, codec.decode_tick_text, payloads, "symbol", "price", "timestamp"
    ) == [
        ("ü ", "1.5", "soon"),
        (None, "0.0005", None),
    ]


def test_stats_entries_supports_packed_and_flat_layouts(spark):
    flat = {"window": "1m", "avg_price": 3, "std_price": "NaN"}
    payloads = [
        {
            "windows": [
                {"window": "30s", "avg_price": "x", "std_price": 1},
                5,
                {"window": "2h"},
            ]
        }
        | flat,
        {"windows": []} | flat,
        {"windows": "none"} | flat,
        {"avg_price": 3},
    ]
    columns = "position", "layout", "window", "avg_price", "std_price"
    assert decode_payloads(spark, codec.stats_entries, payloads, *columns) == [
        (0, "packed", "30s", None, 1.0),
        (1, "packed", None, None, None),
        (2, "packed", "2h", None, None),
        (0, "flat", "1m", 3.0, "NaN"),
    ]


def generate_mutations(payload):
    """Return the payload and its variants with one character deleted, duplicated or replaced."""
    edits = ("", "{0}{0}", '"', "\\", "9", " ", "\n", "é")
    mutations = (
        payload[:i] + edit.format(c) + payload[i + 1 :]
        for i, c in enumerate(payload)
        for edit in edits
    )
    return [payload, *mutations]


def make_fast_and_slow_path_messages(spark, payloads):
    """Return the original messages and a copy with trailing whitespace.

    The padded JSON is equivalent but matches no known layout, which forces the slow path.
    """
    messages = spark.createDataFrame(feeds.messages(payloads))
    return messages, messages.withColumn(
        "msg_value", F.concat("msg_value", F.lit(b" "))
    )


@pytest.mark.parametrize("decoder", [codec.decode_ticks, codec.decode_tick_text])
def test_tick_fast_path_matches_slow_path(spark, decoder):
    original_df, padded_df = make_fast_and_slow_path_messages(
        spark, generate_mutations(json.dumps(feeds.tick("AB", 7.25, "12.50")))
    )
    is_fast_path = layouts.matches_layout(codec.payload_text(), layouts.TICK)
    assert original_df.filter(is_fast_path).count() > 30
    assert padded_df.filter(is_fast_path).isEmpty()
    assert_same_rows(
        decoder(original_df).drop("msg_value"), decoder(padded_df).drop("msg_value")
    )


def test_field_profile_fast_path_matches_slow_path(spark):
    packed = feeds.make_stats_payload("A", 30, ("30s", 10.5, 1e-7), ("1m", -2.0, 0.0))
    flat = {"timestamp": packed["timestamp"], "symbol": "A"} | packed["windows"][0]
    texts = (
        json.dumps(payload, separators=(",", ":"))
        for payload in (packed, flat, feeds.tick("A", 1, 2.5))
    )
    original_df, padded_df = make_fast_and_slow_path_messages(
        spark, [mutation for text in texts for mutation in generate_mutations(text)]
    )
    for layout in (layouts.PACKED, layouts.FLAT, layouts.TICK):
        assert not original_df.filter(
            layouts.matches_layout(codec.payload_text(), layout)
        ).isEmpty()
    assert_same_rows(
        profile_payload_fields({"topic": original_df}),
        profile_payload_fields({"topic": padded_df}),
    )


def test_encode_uses_utc_milliseconds_and_omits_nulls(spark):
    ticks = feeds.make_ticks_df(spark, [("Ａ", 1.234999, None)]).select(
        "timestamp", "symbol", "price"
    )
    (message,) = codec.encode(ticks).collect()
    assert message.msg_key == "Ａ"
    assert (
        message.msg_value.decode()
        == '{"timestamp":"2025-03-09T00:00:01.234Z","symbol":"Ａ"}'
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(),
            st.none() | st.floats(),
            st.none()
            | st.datetimes(
                datetime(1600, 1, 1), datetime(9000, 1, 1), timezones=st.just(UTC)
            ),
        ),
        min_size=30,
        max_size=60,
    )
)
def test_stats_round_trip_is_lossless(spark, values):
    source = spark.createDataFrame(
        feeds.make_table("tick_history", [(i, *row) for i, row in enumerate(values)])
    )
    stats = source.selectExpr(
        "event_time AS timestamp",
        "symbol",
        "string(tick_id) AS window",
        "price AS avg_price",
    )
    decoded = codec.decode_stats(codec.encode(stats, codec.TIMESTAMP_FORMAT_MICROS))
    decoded = decoded.select(
        "timestamp", "symbol", "flat_entry.window", "flat_entry.avg_price"
    )
    assert decoded.count() == len(values)
    assert stats.exceptAll(decoded).isEmpty()


def test_tick_messages_preserve_fields_and_use_poll_timestamp(spark):
    valid_bodies = [
        '{"symbol": "A", "price": null}',
        ' {"price": 1.5, "symbol": null, "last": {"timestamp": 1}, "note": "}"}\n',
        '{"timestamp": "old", "symbol": "A", "price": "1", "flags": [true, null], "gone": null}',
    ]
    invalid_bodies = [
        '{"symbol": "A"}',
        '{"data": {"symbol": "A", "price": 1}}',
        '{"symbol": "A", "Price": 1}',
    ]
    invalid_bodies += ["<html>", None]
    poll_times = [
        feeds.timestamp_at(9000),
        feeds.timestamp_at(0.0006),
        feeds.EPOCH.replace(year=1969, microsecond=500_000),
    ]
    polls = [
        (i, 1, "A", poll_times[i % 3], 500, body)
        for i, body in enumerate(valid_bodies + invalid_bodies)
    ]
    published = ingest.tick_messages(
        spark.createDataFrame(feeds.make_table("ticker_responses", polls))
    )
    assert [
        json.loads(value)
        for _, value in to_sorted_tuples(published, "msg_key", "msg_value")
    ] == [
        json.loads(body) | {"timestamp": time.isoformat()}
        for body, time in zip(valid_bodies, poll_times, strict=True)
    ]


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        ("{", "malformed"),
        (feeds.tick("  ", 0, "x") | {"timestamp": "x"}, "no_symbol"),
        (feeds.tick("A", 0, "x") | {"timestamp": "x"}, "bad_timestamp"),
        (feeds.tick("A", 0, "x"), "bad_price"),
        (feeds.tick("A", 0, "1e999"), "price_out_of_range"),
        (feeds.tick("A", 0, 0), "price_out_of_range"),
        (feeds.tick(" a", 0, 1), None),
    ],
)
def test_rejection_reason_is_first_failed_check(spark, payload, reason):
    ticks = codec.decode_ticks(spark.createDataFrame(feeds.messages([payload])))
    assert ticks.select(ingest.rejection_reason()).first()[0] == reason


def test_field_profile_counts_duplicate_json_key_once_per_message(spark):
    topic = spark.createDataFrame(
        feeds.messages(['{"a": 1, "a": 2.5}', "{}", '{"a": null}', "[]"])
    )
    profile = profile_payload_fields({"ticks": topic}).withColumn(
        "share", F.round("share", 2)
    )
    assert to_sorted_tuples(profile, "field", "json_type", "messages", "share") == [
        ("a", "null", 1, 0.33),
        ("a", "number", 1, 0.33),
    ]
