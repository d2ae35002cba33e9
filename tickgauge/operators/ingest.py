"""Convert polled ticker responses to tick messages, and validate decoded ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions import layouts
from tickgauge.functions.json_fields import with_json_object, drop_json_member
from tickgauge.functions.statistics import is_valid_price
from tickgauge.functions.timebins import format_utc_timestamp
from tickgauge.operators.codec import expand_struct

_JSON_WHITE_SPACE = " \t\r\n"


def with_quote(responses: DataFrame) -> DataFrame:
    """Add ``quote``: the body with any ``timestamp`` field removed, or null if the body is not a quote.

    A quote is a single JSON object with the top-level keys ``symbol`` and ``price``, regardless of their values.
    """
    body = F.col("body")
    has_standard_layout = F.col("_is_usual")
    fields = F.col("_parsed")
    flagged = responses.withColumn(
        "_is_usual", layouts.matches_layout(body, layouts.QUOTE)
    )
    parsed = with_json_object(
        flagged, "_parsed", F.when(~has_standard_layout, body), "map<string, string>"
    )
    is_quote = F.map_contains_key(fields, "symbol") & F.map_contains_key(
        fields, "price"
    )
    quote = (
        F.when(has_standard_layout, body)
        .when(
            is_quote & F.map_contains_key(fields, "timestamp"),
            drop_json_member(body, "timestamp"),
        )
        .when(is_quote, F.btrim(body, F.lit(_JSON_WHITE_SPACE)))
    )
    return expand_struct(parsed, F.struct(quote.alias("quote")), responses.columns)


def tick_messages(responses: DataFrame) -> DataFrame:
    """Build a tick message from each quote response, keeping its fields and using ``fetched_at`` as the timestamp.

    Messages are keyed by poll ID rather than by symbol, so a hot symbol is distributed across all partitions.
    """
    quotes = with_quote(responses).filter(F.col("quote").isNotNull())
    json_prefix = F.left("quote", F.length("quote") - 1)
    payload = F.concat(
        json_prefix,
        F.lit(',"timestamp":"'),
        format_utc_timestamp("fetched_at"),
        F.lit('"}'),
    )
    return quotes.select(
        "fetched_at",
        F.col("poll_id").cast("string").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def rejection_reason() -> Column:
    """Return the first rejection reason that applies to a decoded tick, or null if the tick is valid."""
    return (
        F.when(F.col("is_malformed"), "malformed")
        .when(F.col("symbol").isNull() | (F.trim("symbol") == ""), "no_symbol")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .when(F.col("price").isNull(), "bad_price")
        .when(~is_valid_price(F.col("price")), "price_out_of_range")
    )


def archive_to_ticks(archive: DataFrame) -> DataFrame:
    """Project the archive to the decoded tick columns: ``tick_id, symbol, price, timestamp``."""
    return archive.select(
        "tick_id", "symbol", "price", F.col("event_time").alias("timestamp")
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``symbol`` or ``timestamp``."""
    return df.filter(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that are valid for analysis: those with a symbol, a timestamp and a finite positive price."""
    return drop_null_keys(ticks).filter(is_valid_price(F.col("price")))
