"""Resample irregular ticks into regular series: bars, closes, returns, grids and time-weighted statistics.

All functions expect valid ticks with a ``tick_id``, which breaks ties between ticks with the same timestamp.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickgauge.functions.statistics import log_ratio, weighted_moments
from tickgauge.functions.timebins import (
    MICROS_PER_SECOND,
    MINUTE,
    PANE_SECONDS,
    bin_end,
    bin_start,
    generate_bin_starts,
    seconds_to_micros,
    seconds_between,
    add_seconds,
    time_id_sort_key,
)
from tickgauge.operators.grids import with_range_window
from tickgauge.operators.groups import last_per_key
from tickgauge.operators.moving import aggregate_windows
from tickgauge.operators.series import Series, max_fold, nearest

TICK_ORDER = ("timestamp", "tick_id")


def first_price() -> Column:
    """Return an aggregate expression for the price of the earliest tick."""
    return F.min_by("price", time_id_sort_key(*TICK_ORDER))


def last_price() -> Column:
    """Return an aggregate expression for the price of the latest tick."""
    return F.max_by("price", time_id_sort_key(*TICK_ORDER))


def ohlc_bars(ticks: DataFrame) -> DataFrame:
    """Compute open, high, low, close and tick count over the six tumbling windows."""
    return aggregate_windows(
        ticks,
        per_pane=[
            first_price().alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            last_price().alias("close_price"),
            F.count("*").alias("ticks"),
        ],
        per_window=[
            F.min_by("open_price", "pane").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "pane").alias("close_price"),
            F.sum("ticks").alias("ticks"),
        ],
    )


def minute_closes(ticks: DataFrame) -> DataFrame:
    """Compute ``close_price`` and the number of ``ticks`` per symbol and minute; ``timestamp`` is the minute's end."""
    by_minute = ticks.groupBy(
        bin_end("timestamp", MINUTE).alias("minute_end"), "symbol"
    )
    closes = by_minute.agg(
        last_price().alias("close_price"), F.count("*").alias("ticks")
    )
    return closes.withColumnRenamed("minute_end", "timestamp")


def with_epoch_seconds(closes: DataFrame) -> DataFrame:
    """Return closes with their time in epoch seconds as ``second``, avoiding pandas' timestamp range limits."""
    return closes.select(
        "symbol", F.unix_seconds("timestamp").alias("second"), "close_price"
    )


def consecutive_closes(ticks: DataFrame) -> DataFrame:
    """Return minute closes with the preceding minute's close as ``previous_close``, dropping rows without one."""

    def get_previous_close(window: WindowSpec) -> dict[str, Column]:
        is_adjacent = F.lag("timestamp").over(window) == add_seconds(
            "timestamp", -MINUTE
        )
        return {
            "previous_close": F.when(is_adjacent, F.lag("close_price").over(window))
        }

    return with_range_window(minute_closes(ticks), MINUTE, get_previous_close).where(
        F.col("previous_close").isNotNull()
    )


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Return ``log_return`` and ``previous_close`` for each row of ``consecutive_closes``."""
    log_return = log_ratio(F.col("close_price"), F.col("previous_close"))
    return consecutive_closes(ticks).select(
        "symbol", "timestamp", "previous_close", log_return.alias("log_return")
    )


def resample_forward_fill(
    ticks: DataFrame, step: int = PANE_SECONDS, max_age: int = 5 * MINUTE
) -> DataFrame:
    """Resample each symbol to multiples of ``step`` seconds, forward-filling its latest tick for up to ``max_age``."""
    previous_micro = F.timestamp_micros(F.unix_micros("timestamp") - 1)
    latest_ticks = last_per_key(
        ticks.withColumn("mark", bin_end(previous_micro, step)),
        ["mark", "symbol"],
        TICK_ORDER,
    )
    aligned = latest_ticks.withColumnsRenamed(
        {"timestamp": "tick_time", "mark": "timestamp"}
    )
    intervals = with_range_window(
        aligned,
        -max_age,
        lambda window: {"next_mark": F.lead("timestamp").over(window)},
    )
    fill_seconds = F.least(
        F.unix_seconds("next_mark") - F.unix_seconds("timestamp"), F.lit(max_age + 1)
    )
    filled = intervals.withColumn(
        "timestamp", F.explode(generate_bin_starts("timestamp", fill_seconds, step))
    )
    with_age = filled.select(
        "timestamp",
        "symbol",
        "tick_id",
        "price",
        seconds_between("tick_time", "timestamp").alias("age_seconds"),
    )
    return with_age.where(F.col("age_seconds") <= max_age)


def time_weighted_stats(
    ticks: DataFrame, seconds: int = 5 * MINUTE, max_age: int = MINUTE
) -> DataFrame:
    """Mean and deviation per symbol and window, weighting each price by how long it stood in the window.

    A price stands until the symbol's next tick, but at most ``max_standing`` seconds.
    """
    expiry = add_seconds("timestamp", max_age)
    starts = F.sequence(
        F.unix_micros(bin_start("timestamp", seconds)),
        F.unix_micros(expiry) - 1,
        seconds_to_micros(seconds),
    )
    series = Series(
        ticks.withColumn("start", F.explode(starts)), ["start", "symbol"], TICK_ORDER
    )
    scanned = series.scan(
        after={
            "next_time": nearest(F.col("timestamp")),
            "final": max_fold(F.struct(*TICK_ORDER, "price")),
        }
    )
    window_end = F.col("start") + seconds_to_micros(seconds)
    valid_until = F.least(F.unix_micros(F.least("next_time", expiry)), window_end)
    weighted = scanned.select(
        F.timestamp_micros(window_end).alias("timestamp"),
        "symbol",
        "price",
        # Weights differ by up to eight orders of magnitude. Center on a price from the same window so that
        # low-weight terms are not lost in the rounding error of high-weight terms.
        F.coalesce("final.price", "price").alias("anchor"),
        (valid_until - F.greatest(F.unix_micros("timestamp"), "start")).alias("stood"),
    )
    mean_offset, sum_squares = weighted_moments(
        F.col("price") - F.col("anchor"), F.col("stood")
    )
    by_window = weighted.where(F.col("stood") > 0).groupBy("timestamp", "symbol")
    return by_window.agg(
        (F.sum("stood") / MICROS_PER_SECOND).alias("covered_seconds"),
        (F.min("anchor") + mean_offset).alias("avg_price"),
        F.sqrt(sum_squares / F.sum("stood")).alias("std_price"),
    )
