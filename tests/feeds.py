"""Test data builders. All symbols, prices and payloads, including the corrupted ones, are synthetic."""

import json
import math
import random
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickgauge.sources.topics import FolderTopic

# Midnight UTC on a day when North America changes to daylight saving time.
ORIGIN = datetime(2025, 3, 9, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")
WINDOWS = {"30s": 30, "1m": 60, "5m": 300, "15m": 900, "30m": 1800, "1h": 3600}

_TIME = pa.timestamp("us", "UTC")
_MESSAGE_COLUMNS = {
    "msg_partition": pa.int64(),
    "msg_offset": pa.int64(),
    "msg_time": _TIME,
}
_MESSAGE_COLUMNS |= {"msg_key": pa.string(), "msg_value": pa.binary()}
COLUMNS = {
    "ticker_responses": {
        "poll_id": pa.int64(),
        "poller_id": pa.int64(),
        "asked_symbol": pa.string(),
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "body": pa.string(),
    },
    "tick_messages": _MESSAGE_COLUMNS,
    "stats_messages": _MESSAGE_COLUMNS,
    "zscore_messages": _MESSAGE_COLUMNS,
    "tick_history": {
        "tick_id": pa.int64(),
        "symbol": pa.string(),
        "price": pa.float64(),
        "event_time": _TIME,
    },
    "zscore_store": {
        "doc_id": pa.int64(),
        "event_time": _TIME,
        "symbol": pa.string(),
        "window_label": pa.string(),
        "zscore_price": pa.float64(),
        "loaded_at": _TIME,
    },
    "tick_reviews": {
        "review_id": pa.int64(),
        "tick_id": pa.int64(),
        "is_bad": pa.bool_(),
        "reviewed_at": _TIME,
    },
}

_offsets = count()


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``ORIGIN``."""
    return ORIGIN + timedelta(seconds=seconds)


def make_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows],
        pa.schema(COLUMNS[table_name]),
    )


def make_ticks_df(
    spark: SparkSession, ticks: Iterable[tuple[str | None, float | None, float | None]]
) -> DataFrame:
    """Build a ticks DataFrame from ``(symbol, seconds, price)`` tuples, assigning ids in input order."""
    rows = [
        (i, symbol, price, None if second is None else timestamp_at(second))
        for i, (symbol, second, price) in enumerate(ticks)
    ]
    return spark.createDataFrame(make_table("tick_history", rows)).withColumnRenamed(
        "event_time", "timestamp"
    )


def tick(symbol: str | None, seconds: float, price: object) -> dict:
    """Build a tick payload."""
    return {
        "symbol": symbol,
        "price": None if price is None else str(price),
        "timestamp": timestamp_at(seconds).isoformat(),
    }


def make_stats_payload(
    symbol: str, seconds: float, *entries: tuple[str, float, float]
) -> dict:
    """Build a multi-window statistics payload from ``(label, mean, stddev)`` tuples."""
    windows = [
        {"window": label, "avg_price": mean, "std_price": stddev}
        for label, mean, stddev in entries
    ]
    return {
        "timestamp": timestamp_at(seconds).isoformat(),
        "symbol": symbol,
        "windows": windows,
    }


def make_scores_payload(
    symbol: str | None, seconds: float, *entries: tuple[str, object]
) -> dict:
    """Build a z-score payload from ``(label, score)`` tuples."""
    windows = [{"window": label, "zscore_price": score} for label, score in entries]
    return {
        "timestamp": timestamp_at(seconds).isoformat(),
        "symbol": symbol,
        "windows": windows,
    }


def messages(payloads: Iterable[object]) -> pa.Table:
    """Build a message table whose offsets and arrival times increase in input order and across calls."""
    return make_table(
        "tick_messages",
        [
            (0, n, timestamp_at(n), None, _encode_payload(p))
            for p, n in zip(payloads, _offsets, strict=False)
        ],
    )


def write_topic_file(topic: FolderTopic, rows: pa.Table | Sequence[object]) -> None:
    """Add a Parquet file to the topic directory atomically, as a running stream requires."""
    topic_dir = Path(topic.path)
    filename = f"{uuid.uuid4().hex}.parquet"
    topic_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows if isinstance(rows, pa.Table) else messages(rows),
        topic_dir / f"_{filename}",
    )
    (topic_dir / f"_{filename}").rename(topic_dir / filename)


def write_feed(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all seven tables, each as a directory of three Parquet files."""
    for name in COLUMNS:
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                make_table(name, tables.get(name, [])[part::3]),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate two hours of data around midnight with symbol and timestamp skew, long gaps, ties and bad records."""
    rng = random.Random(seed)
    quotes = _make_edge_case_quotes(rng)
    ids = rng.sample(range(-1000, 10 * len(quotes)), len(quotes))
    history = [
        (i, symbol, price, time)
        for i, (symbol, time, price) in zip(ids, quotes, strict=True)
    ]
    live_quotes = [
        quote for quote in quotes if quote[1] is None or quote[1] < timestamp_at(86_400)
    ]
    return {
        "tick_history": history,
        "tick_reviews": [
            (
                n,
                rng.choice(ids[:300]),
                rng.choice([True, False, False, None]),
                timestamp_at(rng.randrange(5)),
            )
            for n in range(400)
        ],
        "ticker_responses": _make_edge_case_responses(rng, live_quotes),
        "tick_messages": _simulate_delivery(
            rng, [(quote[1], _make_tick_payload(rng, *quote)) for quote in live_quotes]
        ),
        "stats_messages": _simulate_delivery(rng, _make_edge_case_stats(rng)),
        **_make_edge_case_scores(rng),
    }


# The last two symbols would sort in the opposite order in UTF-16.
_SYMBOLS = ("HOT", "AAA", "BBB", "aaa", " AAA", "", "PEG", "FLAT", "Ａ", "\U0001d400")
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"{",
    b'{"symbol": "AAA", "price": "1',
    b"[{}]",
    b"null",
    b"7",
)
_MALFORMED_PAYLOADS += (b"\xff\xfe", b'{"symbol": "AAA"} x')


def _encode_payload(payload: object) -> bytes | None:
    if payload is None or isinstance(payload, bytes):
        return payload
    return (payload if isinstance(payload, str) else json.dumps(payload)).encode()


def _make_edge_case_quotes(rng: random.Random) -> list[tuple]:
    market_log_prices = [0.0]
    for _ in range(121):
        market_log_prices.append(
            market_log_prices[-1] + rng.gauss(0, 0.001) * rng.choice([1] * 15 + [6])
        )
    quotes = []
    for i, symbol in enumerate((*_SYMBOLS, None)):
        second, price, stale_until = -3600, 1.0, -3600
        tick_intervals = (
            [0, 2, 5] if symbol == "HOT" else [0, 15, 30] * 30 + [60, 61, 400]
        )
        while (second := second + rng.choice(tick_intervals)) < 3600:
            if rng.random() < 0.01:
                stale_until = second + 120
            if second >= stale_until:
                base_price = 10.0 ** (i % 7 - 2) * math.exp(
                    market_log_prices[(second + 3600) // 60] * (i % 4 > 0)
                )
                price = float(f"{base_price * (1 + rng.gauss(0, 0.0003)):.7g}")
            price = {"PEG": rng.choice([0.9999, 1.0, 1.0, 1.0001]), "FLAT": 0.1}.get(
                symbol, price
            )
            edge_case_prices = [
                None,
                NAN,
                0.0,
                -0.0,
                -1.0,
                INFINITY,
                price * (10 if symbol == "HOT" else 1),
            ]
            time = timestamp_at(second) + timedelta(
                microseconds=rng.choice([0, 0, 0, 1, -1, 123_456])
            )
            quotes.append(
                (
                    symbol,
                    time,
                    rng.choice(edge_case_prices) if rng.random() < 0.01 else price,
                )
            )
    quotes += [
        ("HOT", timestamp_at(600), rng.choice([0.01, 0.01, 0.01, 0.0101]))
        for _ in range(600)
    ]
    quotes += [
        ("AAA", EPOCH + timedelta(seconds=second), 0.1 + second / 1e5)
        for second in (-400, -30, -1, 0, 0, 7)
    ]
    quotes += [
        ("BBB", timestamp_at(day * 86_400 + 60 * m), 1 + rng.gauss(0, 0.02))
        for day in (40, 80, 120)
        for m in range(8)
    ]
    quotes += [
        ("LONE", timestamp_at(5), 3.0),
        ("AAA", None, 1.0),
        (None, None, None),
        ("VOID", timestamp_at(10), None),
    ]
    rng.shuffle(quotes)
    return quotes


def _format_price(price: float | None) -> str | None:
    return (
        None
        if price is None
        else {"nan": "NaN", "inf": "1e999"}.get(repr(price), repr(price))
    )


def _make_tick_payload(
    rng: random.Random, symbol: str | None, time: datetime | None, price: float | None
) -> dict:
    timestamp_str = "pending"
    if time is not None:
        kolkata_time = time.astimezone(timezone(timedelta(hours=5, minutes=30)))
        timestamp_str = rng.choice(
            [time.isoformat(), kolkata_time.isoformat(), str(time.replace(tzinfo=None))]
        )
    overrides = [{}] * 40 + [
        {"Price": 1},
        {"last": {"price": "5"}},
        {"flags": []},
        {"halted": True},
        {"price": "1,5"},
    ]
    return {
        "symbol": symbol,
        "price": _format_price(price),
        "timestamp": timestamp_str,
    } | rng.choice(overrides)


def _make_edge_case_responses(rng: random.Random, quotes: list[tuple]) -> list[tuple]:
    rows = []
    for poll_id, (symbol, time, price) in enumerate(quotes):
        body = json.dumps(
            {"symbol": symbol, "price": _format_price(price)}
            | rng.choice([{}, {}, {"timestamp": 1}])
        )
        if rng.random() < 0.03:
            body = rng.choice(
                [
                    None,
                    "<html>",
                    body[:-1],
                    f"[{body}]",
                    f'{{"data": {body}}}',
                    '{"symbol": "AAA"}',
                ]
            )
        poller_id = 0 if symbol == "HOT" else poll_id % 5
        row = (
            poll_id,
            poller_id,
            "AAA",
            time or timestamp_at(0),
            rng.choice([200] * 9 + [429, None]),
            body,
        )
        rows += [row] * rng.choice([1] * 20 + [3])
    return [*rows, (-1, 9, "AAA", timestamp_at(1), 200, None)]


def _simulate_delivery(
    rng: random.Random, payloads: list[tuple[datetime | None, object]]
) -> list[tuple]:
    """Build message rows with delays, tied arrival times, redeliveries, offset gaps and malformed payloads."""
    sent_payloads = [
        *payloads,
        *rng.sample(payloads, 40),
        *((None, malformed) for malformed in _MALFORMED_PAYLOADS),
    ]
    rows, offsets = [], [0, 0, 0]
    for time, payload in sorted(
        sent_payloads, key=lambda message: message[0] or ORIGIN
    ):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 50 + [2, 30])
        delay = timedelta(seconds=rng.choice([1] * 20 + [12, 45, 700, 2500]))
        arrival_time = (
            max(time or ORIGIN, timestamp_at(-3600)).replace(microsecond=0) + delay
        )
        key = payload.get("symbol") if isinstance(payload, dict) else None
        rows.append(
            (partition, offsets[partition], arrival_time, key, _encode_payload(payload))
        )
    return rows


def _make_edge_case_stats(rng: random.Random) -> list[tuple]:
    payloads = []
    for symbol in (*_SYMBOLS[:7], "GHOST", None):
        for window_end in [*range(-3600, -1200, 30), 7, *range(-300, 3300, 30)]:
            entries = [
                {
                    "window": rng.choice([label] * 30 + ["1M", None]),
                    "avg_price": rng.choice(
                        [rng.uniform(0.9, 1.1)] * 20 + [1.0] * 10 + [None, "NaN"]
                    ),
                    "std_price": rng.choice(
                        [rng.uniform(0.1, 2)] * 20 + [0, -1.0, None, "NaN"]
                    ),
                }
                for label, seconds in WINDOWS.items()
                if window_end % seconds == 0 or window_end == 7
            ]
            base_fields = {
                "timestamp": timestamp_at(window_end).isoformat(),
                "symbol": symbol,
            }
            layouts = [{"windows": entries}] * 12 + [
                entries[-1],
                {"windows": []},
                {"windows": None} | entries[0],
            ]
            layouts += [{"windows": [*entries, 5, entries[0] | {"avg_price": 2.0}]}]
            payloads += [
                (timestamp_at(window_end), base_fields | layout)
                for layout in rng.sample(layouts, rng.choice([1] * 9 + [2]))
            ]
    return payloads


def _make_edge_case_scores(rng: random.Random) -> dict[str, list[tuple]]:
    payloads, documents = [], []
    for symbol in (*_SYMBOLS, "CCC", "DDD", None):
        base_score = 0.0
        step = 3 if symbol == "HOT" else rng.choice([30, 60, 61])
        for second in [-90_000, -7201, -3601, -3600, *range(-900, 900, step)]:
            base_score = 0.8 * base_score + rng.gauss(0, 1.2)
            entries = [
                (
                    label,
                    rng.choice(
                        [round(base_score + rng.gauss(0, 0.5), 1)] * 40 + [None, NAN]
                    ),
                )
                for label in [*WINDOWS, *rng.choice([[]] * 8 + [["2h"], ["30s"]])]
            ]
            if second < 200:
                time = rng.choice([timestamp_at(second)] * 50 + [None])
                documents += [
                    (time, symbol, label, score, timestamp_at(rng.randrange(2)))
                    for label, score in entries
                ]
            if second > -200:
                json_entries = [
                    (label, "NaN" if score is NAN else score)
                    for label, score in entries
                ]
                payloads.append(
                    (
                        timestamp_at(second),
                        make_scores_payload(symbol, second, *json_entries),
                    )
                )
    rng.shuffle(documents)
    return {
        "zscore_messages": _simulate_delivery(rng, payloads),
        "zscore_store": [(n, *row) for n, row in enumerate(documents)],
    }
