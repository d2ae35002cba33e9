"""Watermark helpers, and multiple window sizes in a single stateful aggregation.

Spark drops late rows and evicts state based on the one column that has the watermark metadata. Here that is
always ``EVENT_CLOCK_COLUMN``, a helper column that is part of every state key and is never written to a sink.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import summarize
from tickgauge.functions.timebins import (
    DAY,
    bin_end,
    generate_bin_starts,
    explode_windows,
    add_seconds,
)

EVENT_CLOCK_COLUMN = "event_clock"

# The last whole day that pandas can represent in any time zone, in seconds since the epoch.
_MAX_CLOCK_SECONDS = 106_750 * DAY


def with_watermark(
    df: DataFrame, lateness: int, time_column: str = "timestamp"
) -> DataFrame:
    """Drop rows with a null ``time_column`` and derive a watermarked ``EVENT_CLOCK_COLUMN`` from it."""
    non_null = df.where(F.col(time_column).isNotNull())
    return non_null.withColumn(
        EVENT_CLOCK_COLUMN, _clamp_after_epoch(F.col(time_column))
    ).withWatermark(EVENT_CLOCK_COLUMN, f"{lateness} seconds")


def retain_until(df: DataFrame, expiry: Column) -> DataFrame:
    """Set the event clock so that rows are accepted, and their state kept, until the watermark reaches ``expiry``."""
    return df.withColumn(EVENT_CLOCK_COLUMN, _clamp_after_epoch(expiry)).withMetadata(
        EVENT_CLOCK_COLUMN, df.schema[EVENT_CLOCK_COLUMN].metadata
    )


def with_non_dropping_watermark(
    df: DataFrame, time_column: str = "timestamp"
) -> DataFrame:
    """Watermark at the latest ``time_column`` without dropping rows, for stateful functions that handle late data."""
    max_timestamp = F.timestamp_seconds(F.lit(_MAX_CLOCK_SECONDS))
    return retain_until(
        with_watermark(
            df.withColumn(
                EVENT_CLOCK_COLUMN, F.least(time_column, add_seconds(max_timestamp, -1))
            ),
            0,
            EVENT_CLOCK_COLUMN,
        ),
        max_timestamp,
    )


def clamp_clock_for_pandas(df: DataFrame) -> DataFrame:
    """Cap the event clock so that far-future timestamps do not overflow in a stateful pandas function."""
    return retain_until(
        df, F.least(EVENT_CLOCK_COLUMN, F.timestamp_seconds(F.lit(_MAX_CLOCK_SECONDS)))
    )


def compute_tumbling_stats(ticks: DataFrame, lateness: int) -> DataFrame:
    """Compute streaming statistics for all six window sizes with one scan, one shuffle and one state store.

    Lateness is evaluated per window: a tick too late for its 30-second window still counts in its open hourly window.
    """
    exploded = with_watermark(ticks, lateness).select("*", explode_windows())
    return _aggregate_by_window_end(
        exploded, bin_end("timestamp", F.col("seconds")), "symbol", "window"
    )


def compute_sliding_stats(
    ticks: DataFrame, lateness: int, length: int, slide: int
) -> DataFrame:
    """Compute streaming statistics over windows of ``length`` seconds that start every ``slide`` seconds."""
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    window_ends = F.explode(
        generate_bin_starts(bin_end("timestamp", slide), length, slide)
    )
    return _aggregate_by_window_end(
        with_watermark(ticks, lateness), window_ends, "symbol"
    )


def _aggregate_by_window_end(
    ticks: DataFrame, window_end: Column, *keys: str
) -> DataFrame:
    windows = retain_until(
        ticks.withColumn("timestamp", window_end), F.col("timestamp")
    )
    stats = windows.groupBy(EVENT_CLOCK_COLUMN, "timestamp", *keys).agg(
        summarize("price").alias("summary")
    )
    return stats.select(EVENT_CLOCK_COLUMN, "timestamp", *keys, "summary.*")


def _clamp_after_epoch(timestamp: Column) -> Column:
    """Clamp to just after the epoch (a new query's watermark), so a clock reset to 1970 is not late in the first batch."""
    return F.greatest(timestamp, F.timestamp_millis(F.lit(1)))
