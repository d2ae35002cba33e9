"""Mean and standard deviation of each symbol's price over the six tumbling windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import (
    merge_summaries,
    coefficient_of_variation,
    summarize,
)
from tickgauge.functions.timebins import (
    HOUR,
    LABELS,
    PANE_SECONDS,
    bin_end,
    bin_start,
    explode_windows,
    window_seconds,
)
from tickgauge.operators.groups import last_per_key
from tickgauge.operators.ingest import drop_null_keys
from tickgauge.sources.schemas import ARRIVAL_ORDER

WINDOW_KEY = ("timestamp", "symbol", "window")
FLAT_STATS_COLUMNS = (*WINDOW_KEY, "avg_price", "std_price")


def aggregate_windows(
    ticks: DataFrame, per_pane: Sequence[Column], per_window: Sequence[Column]
) -> DataFrame:
    """Aggregate ticks over all six window sizes in one scan: one row per window end, symbol and label.

    Each tick is processed once, by the ``per_pane`` aggregates. ``per_window`` then merges the panes, at most
    120 per symbol and hour regardless of tick volume. Ticks with a null timestamp are dropped.
    """
    timestamped = ticks.filter(F.col("timestamp").isNotNull())
    panes = timestamped.groupBy(
        bin_start("timestamp", PANE_SECONDS).alias("pane"), "symbol"
    ).agg(*per_pane)
    # No window crosses an hour boundary, so panes are shuffled once, before being exploded into six window sizes.
    by_hour = panes.withColumn("hour", bin_start("pane", HOUR)).repartition(
        "hour", "symbol"
    )
    exploded = by_hour.select("*", explode_windows()).withColumn(
        "timestamp", bin_end("pane", F.col("seconds"))
    )
    return exploded.groupBy(*WINDOW_KEY, "hour").agg(*per_window).drop("hour")


def moving_stats(ticks: DataFrame) -> DataFrame:
    """Compute ``avg_price``, ``std_price`` and ``price_count`` for every window with a tick, even an unpriced one.

    ``timestamp`` is the window end and ``window`` is its label. Null symbols form their own group.
    """
    windows = aggregate_windows(
        ticks,
        [summarize("price").alias("summary")],
        [merge_summaries(F.col("summary")).alias("summary")],
    )
    return windows.select(*WINDOW_KEY, "summary.*")


def window_stats(ticks: DataFrame, seconds: int, *extra_aggs: Column) -> DataFrame:
    """Compute the same statistics as ``moving_stats`` for a single window size, plus any ``extra_aggs``."""
    timestamped = ticks.filter(F.col("timestamp").isNotNull())
    windows = timestamped.groupBy(
        bin_end("timestamp", seconds).alias("window_end"), "symbol"
    )
    stats = windows.agg(summarize("price").alias("summary"), *extra_aggs)
    return (
        stats.select("*", "summary.*")
        .drop("summary")
        .withColumnRenamed("window_end", "timestamp")
    )


def log_spreads(
    ticks: DataFrame, seconds: int, *extra_aggs: Column, min_prices: int = 5
) -> DataFrame:
    """Compute ``log_spread``, the log coefficient of variation, excluding windows with too few or constant prices."""
    price = F.col("price")
    is_eligible = (F.count(price) >= min_prices) & (F.min(price) < F.max(price))
    log_cv = F.log(coefficient_of_variation(price)).alias("log_spread")
    return (
        window_stats(ticks, seconds, *extra_aggs, log_cv, is_eligible.alias("varied"))
        .filter("varied")
        .drop("varied")
    )


def pack_stats(
    stats: DataFrame, keys: Sequence[str] = ("timestamp", "symbol")
) -> DataFrame:
    """Pack flat statistics into one ``windows`` array per key (window end and symbol by default), shortest first."""
    entry = F.struct(
        window_seconds("window"),
        F.struct("window", "avg_price", "std_price").alias("entry"),
    )
    return stats.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry))["entry"].alias("windows")
    )


def filter_labelled_entries(entries: DataFrame) -> DataFrame:
    """Keep published entries that have a symbol, a timestamp and one of the six window labels."""
    return drop_null_keys(entries).filter(F.col("window").isin(*LABELS))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry by arrival order for each published window, regardless of its values."""
    latest = last_per_key(
        filter_labelled_entries(entries), WINDOW_KEY, (*ARRIVAL_ORDER, "position")
    )
    return latest.select(*FLAT_STATS_COLUMNS)
