"""Decode and encode the JSON messages of the three topics, in batch or streaming mode.

A payload that is not exactly one UTF-8 JSON object decodes to all-null fields. Field names are case-sensitive,
unknown fields are ignored, and a missing or unparseable field becomes null without affecting the others.

Decoding dominates the cost of every job that reads a topic. Each decoder therefore tries a fast path for
payloads in the expected format, and falls back to slower, lenient parsing only when that fails.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions import layouts
from tickgauge.functions.json_fields import (
    parse_timestamp,
    parse_price,
    parse_statistic,
    variant_to_string,
    with_json_object,
)
from tickgauge.functions.timebins import LABELS
from tickgauge.sources.schemas import ARRIVAL_ORDER

# Payload schemas. Fields are read as strings, which works for any JSON value, and cast afterwards.
TICK_PAYLOAD_SCHEMA = "struct<symbol string, price string, timestamp string>"
# Read as a string, the JSON number 0.0005 would become 5.0E-4. A variant preserves decimal notation.
RAW_TICK_PAYLOAD_SCHEMA = "struct<symbol variant, price variant, timestamp variant>"
# Statistics and z-score messages have a timestamp, a symbol and entries, each with a window label and these fields.
STATS_NUMERIC_FIELDS = ("avg_price", "std_price")
ZSCORE_NUMERIC_FIELDS = ("zscore_price",)

TIMESTAMP_FORMAT_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
TIMESTAMP_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def payload_text() -> Column:
    """Return the message payload as a string."""
    return F.col("msg_value").cast("string")


def expand_struct(
    df: DataFrame, struct_col: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` followed by the fields of a struct that is expensive to compute.

    The struct is expanded with a generator, which blocks predicate pushdown, so no payload is parsed twice.
    """
    return df.select(*keep_cols, struct_col.alias("_fields")).select(
        *keep_cols, F.inline(F.array("_fields"))
    )


def decode_tick_text(messages: DataFrame) -> DataFrame:
    """Add a tick's ``symbol``, ``price`` and ``timestamp`` as raw strings, without trimming or validation."""
    return expand_struct(
        _parse_tick_payloads(messages, RAW_TICK_PAYLOAD_SCHEMA),
        _raw_tick(),
        messages.columns,
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Add a tick's typed ``symbol``, ``price`` and ``timestamp``, and an ``is_malformed`` flag."""
    return expand_struct(
        _parse_tick_payloads(messages, TICK_PAYLOAD_SCHEMA),
        _typed_tick(),
        messages.columns,
    )


def decode_stats(messages: DataFrame) -> DataFrame:
    """Add ``timestamp``, ``symbol``, the packed layout's ``windows`` and the flat layout's ``flat_entry``."""
    return _decode_entries(messages, STATS_NUMERIC_FIELDS)


def decode_zscores(messages: DataFrame) -> DataFrame:
    """Add a z-score message's ``timestamp``, ``symbol`` and ``windows``."""
    return _decode_entries(messages, ZSCORE_NUMERIC_FIELDS).drop("flat_entry")


def stats_entries(messages: DataFrame) -> DataFrame:
    """Explode statistics messages into one row per entry: each element of a packed message, or a whole flat message."""
    is_packed = F.col("windows").isNotNull()
    entries = F.when(is_packed, F.col("windows")).when(
        F.col("flat_entry").isNotNull(), F.array("flat_entry")
    )
    exploded = decode_stats(messages).select(
        *ARRIVAL_ORDER,
        F.when(is_packed, "packed").otherwise("flat").alias("layout"),
        "timestamp",
        "symbol",
        F.posexplode(entries).alias("position", "entry"),
    )
    return exploded.select(
        *ARRIVAL_ORDER, "position", "layout", "timestamp", "symbol", "entry.*"
    )


def decode_zscore_documents(messages: DataFrame) -> DataFrame:
    """Explode z-score messages into one row per entry, keeping only entries with one of the six window labels."""
    exploded = decode_zscores(messages).select(
        *ARRIVAL_ORDER,
        "timestamp",
        "symbol",
        F.posexplode("windows").alias("position", "entry"),
    )
    documents = exploded.select(
        *ARRIVAL_ORDER, "position", "timestamp", "symbol", "entry.*"
    )
    return documents.filter(F.col("window").isin(*LABELS))


def encode_json(*columns: str, time_format: str = TIMESTAMP_FORMAT_MILLIS) -> Column:
    """Serialize the columns as a JSON object, with timestamps in UTC and null fields omitted."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": time_format,
        "ignoreNullFields": "true",
    }
    return F.to_json(F.struct(*columns), options)


def encode(df: DataFrame, time_format: str = TIMESTAMP_FORMAT_MILLIS) -> DataFrame:
    """Serialize each row as a UTF-8 JSON message keyed by ``symbol``."""
    payload = encode_json(*df.columns, time_format=time_format)
    return df.select(
        F.col("symbol").alias("msg_key"), payload.cast("binary").alias("msg_value")
    )


def decode_rows(messages: DataFrame, schema: str) -> DataFrame:
    """Deserialize messages produced by ``encode`` into rows with the given ``schema``."""
    return expand_struct(messages, F.from_json(payload_text(), schema), [])


def _parse_tick_payloads(messages: DataFrame, schema: str) -> DataFrame:
    """Split payloads in the standard tick layout into ``_pieces``, and parse all others as JSON into ``_parsed``."""
    tokenized = messages.withColumn(
        "_pieces", layouts.split_on_quotes(payload_text(), layouts.TICK)
    )
    return with_json_object(
        tokenized, "_parsed", F.when(F.isnull("_pieces"), payload_text()), schema
    )


def _decode_entries(messages: DataFrame, numbers: tuple[str, ...]) -> DataFrame:
    """Decode payloads whose entries (a ``window`` label and the ``numbers`` fields) are in ``windows`` or top-level."""

    def build_schema(windows_type: str, number_type: str) -> str:
        return f"struct<timestamp string, symbol string, windows {windows_type}, {_entry_schema(numbers, number_type)}>"

    strict_schema = build_schema(
        f"array<struct<{_entry_schema(numbers, 'double')}>>", "double"
    )
    fast_parsed = with_json_object(messages, "_typed", payload_text(), strict_schema)
    fallback_payload = F.when(F.isnull("_typed"), payload_text())
    parsed = with_json_object(
        fast_parsed, "_parsed", fallback_payload, build_schema("variant", "string")
    )
    typed = parsed.withColumn(
        "_typed", F.coalesce("_typed", _cast_numeric_fields(numbers))
    )
    return expand_struct(typed, _entry_message(numbers), messages.columns)


def _entry_schema(numbers: Sequence[str], number_type: str) -> str:
    return ", ".join(["window string", *(f"{name} {number_type}" for name in numbers)])


# The expressions below are cached because they never change and take hundreds of JVM calls to build.


@cache
def _raw_tick() -> Column:
    tokens = F.col("_pieces")
    parsed = F.col("_parsed")
    fast_path = _named_struct(**layouts.extract_field_values(tokens, layouts.TICK))
    fallback = _named_struct(
        **{name: variant_to_string(parsed[name]) for name in layouts.TICK}
    )
    return F.when(tokens.isNotNull(), fast_path).otherwise(fallback)


@cache
def _typed_tick() -> Column:
    tokens = F.col("_pieces")
    parsed = F.col("_parsed")
    raw_values = layouts.extract_field_values(tokens, layouts.TICK)
    fast_path = _named_struct(
        symbol=raw_values["symbol"],
        price=raw_values["price"].cast("double"),
        timestamp=raw_values["timestamp"].try_cast("timestamp"),
        is_malformed=F.lit(False),
    )
    fallback = _named_struct(
        symbol=parsed["symbol"],
        price=parse_price(parsed["price"]),
        timestamp=parse_timestamp(parsed["timestamp"]),
        is_malformed=parsed.isNull(),
    )
    return F.when(tokens.isNotNull(), fast_path).otherwise(fallback)


@cache
def _cast_numeric_fields(numbers: tuple[str, ...]) -> Column:
    """Cast the numeric fields of the ``_parsed`` payload from strings. Non-object elements get all-null fields."""
    parsed = F.col("_parsed")

    def cast_entry(entry: Column) -> dict[str, Column]:
        return {
            "window": entry["window"],
            **{name: parse_statistic(entry[name]) for name in numbers},
        }

    entries = F.try_variant_get(
        parsed["windows"], "$", f"array<struct<{_entry_schema(numbers, 'string')}>>"
    )
    windows = F.transform(entries, lambda entry: _named_struct(**cast_entry(entry)))
    payload = _named_struct(
        timestamp=parsed["timestamp"],
        symbol=parsed["symbol"],
        windows=windows,
        **cast_entry(parsed),
    )
    return F.when(parsed.isNotNull(), payload)


@cache
def _entry_message(numbers: tuple[str, ...]) -> Column:
    payload = F.col("_typed")
    flat_entry = _named_struct(**{name: payload[name] for name in ("window", *numbers)})
    return _named_struct(
        timestamp=parse_timestamp(payload["timestamp"]),
        symbol=payload["symbol"],
        windows=payload["windows"],
        flat_entry=F.when(payload["window"].isNotNull(), flat_entry),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
