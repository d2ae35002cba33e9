"""Outlier-robust statistics: median-based z-scores and sigma-clipped means.

Both need all prices in a group. Groups of up to ``max_rows`` rows are processed within a single task. Larger
(skewed) groups use a slower, fully distributed algorithm that gives the same exact result.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.functions.statistics import summarize, zscore
from tickgauge.functions.timebins import HOUR, MINUTE, bin_end
from tickgauge.operators.groups import (
    MAX_GROUP_ROWS,
    map_whole_groups,
    split_skewed_groups,
)
from tickgauge.operators.series import Series, total
from tickgauge.scratch import Scratch, materialize

# The median absolute deviation of a standard normal distribution.
NORMAL_MAD = 0.6745

_GROUP_KEY = ["window_end", "symbol"]
_CLIPPED_STATS_SCHEMA = "window_end bigint, symbol string, kept bigint, removed bigint, rounds int, avg_price double, std_price double"


def robust_zscores(
    ticks: DataFrame, seconds: int = 15 * MINUTE, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Score valid ticks using the exact median and median absolute deviation of their own window."""
    df = ticks.select(
        "tick_id", "symbol", "price", bin_end("timestamp", seconds).alias("window_end")
    )
    regular, skewed = split_skewed_groups(df, _GROUP_KEY, max_rows)
    abs_deviation = F.abs(F.col("price") - F.col("median_price"))
    group_window = Window.partitionBy(*_GROUP_KEY)
    with_stats = regular.withColumn(
        "median_price", F.median("price").over(group_window)
    )
    with_stats = with_stats.withColumn(
        "mad", F.median(abs_deviation).over(group_window)
    )
    if skewed is not None:
        skewed_with_median = _with_median(
            skewed.withColumn("value", F.col("price")), "median_price"
        )
        with_stats = with_stats.unionByName(
            _with_median(skewed_with_median.withColumn("value", abs_deviation), "mad")
        )
    score = NORMAL_MAD * zscore(F.col("price"), F.col("median_price"), F.col("mad"))
    return with_stats.select(
        "tick_id",
        "symbol",
        "window_end",
        "median_price",
        "mad",
        score.alias("robust_z"),
    )


def _with_median(df: DataFrame, output_col: str) -> DataFrame:
    """Replace ``value`` with its group's median: the mean of the values with at most half the rows on either side."""
    value_counts = materialize(df.groupBy(*_GROUP_KEY, "value").count(), "levels")
    count = F.col("count")
    lower = F.col("lower")
    higher = F.col("higher")
    ranked = Series(value_counts, _GROUP_KEY, ["value"]).scan(
        before={"lower": total(count)}, after={"higher": total(count)}
    )
    medians = (
        ranked.where(F.abs(lower - higher) <= count)
        .groupBy(*_GROUP_KEY)
        .agg(F.avg("value").alias(output_col))
    )
    return df.drop("value").join(materialize(medians, "medians"), _GROUP_KEY)


def sigma_clipped_stats(
    ticks: DataFrame,
    seconds: int = HOUR,
    sigma: float = 3.0,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute statistics per symbol and window, iteratively removing prices beyond ``sigma`` standard deviations."""
    if sigma < 1:
        raise ValueError("a limit below one deviation could remove every price")
    df = ticks.select(
        F.unix_seconds(bin_end("timestamp", seconds)).alias("window_end"),
        "symbol",
        "price",
    )
    regular, skewed = split_skewed_groups(df, _GROUP_KEY, max_rows)
    clipped = map_whole_groups(
        regular,
        _GROUP_KEY,
        lambda pdf, group_ids: _clip_local(pdf, group_ids, sigma),
        _CLIPPED_STATS_SCHEMA,
    )
    if skewed is not None:
        clipped = clipped.unionByName(_clip_distributed(skewed, sigma))
    window_end = F.timestamp_seconds("window_end").alias("timestamp")
    return clipped.select(
        "symbol", window_end, "kept", "removed", "rounds", "avg_price", "std_price"
    )


def _clip_local(pdf: pd.DataFrame, group_ids: np.ndarray, sigma: float) -> pd.DataFrame:
    """Apply vectorized sigma clipping to all groups in ``pdf``; ``group_ids`` holds each row's zero-based group index."""
    group_sizes = np.bincount(group_ids)
    keys = pdf[_GROUP_KEY].iloc[np.cumsum(group_sizes) - 1]
    prices = pdf["price"].to_numpy()
    rounds = np.zeros(len(group_sizes), np.int32)
    while True:
        counts = np.bincount(group_ids)
        # Shift by one of the group's own prices so that equal prices cancel without rounding error.
        shift = prices[np.cumsum(counts) - 1]
        offsets = prices - shift[group_ids]
        mean_offset = np.bincount(group_ids, offsets) / counts
        abs_deviations = np.abs(offsets - mean_offset[group_ids])
        stddev = np.sqrt(
            np.bincount(group_ids, abs_deviations**2) / np.maximum(counts - 1, 1)
        )
        is_outlier = (
            np.round(
                abs_deviations / np.where(stddev > 0, stddev, np.inf)[group_ids], 6
            )
            > sigma
        )
        if not is_outlier.any():
            return keys.assign(
                kept=counts,
                removed=group_sizes - counts,
                rounds=rounds,
                avg_price=shift + mean_offset,
                std_price=stddev,
            )
        rounds[np.unique(group_ids[is_outlier])] += 1
        prices = prices[~is_outlier]
        group_ids = group_ids[~is_outlier]


def _clip_distributed(df: DataFrame, sigma: float) -> DataFrame:
    """Sigma-clip by repeated aggregation. A group's inliers always form a price range, so only its bounds are tracked."""
    price = F.col("price")

    def aggregate_stats(prices: DataFrame, *passthrough_cols: str) -> DataFrame:
        aggregated = prices.groupBy(*_GROUP_KEY, *passthrough_cols).agg(
            summarize(price).alias("summary"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )
        return (
            aggregated.select("*", "summary.*")
            .drop("summary")
            .withColumnRenamed("price_count", "kept")
        )

    initial_state = {
        "removed": F.lit(0).cast("long"),
        "rounds": F.lit(0),
        "settled": F.lit(False),
    }
    is_inlier = (
        F.round(F.abs(zscore(price, F.col("avg_price"), F.col("std_price"))), 6)
        <= sigma
    )
    dropped_count = F.col("before") - F.col("kept")
    state_updates = {
        "removed": F.col("removed") + dropped_count,
        "rounds": F.col("rounds") + (dropped_count > 0).cast("int"),
        "settled": dropped_count == 0,
    }
    with Scratch() as scratch:
        df = scratch.materialize(df, "crowded-prices")
        group_stats = scratch.materialize(
            aggregate_stats(df).withColumns(initial_state), "clipping"
        )
        while not (unconverged := group_stats.where(~F.col("settled"))).isEmpty():
            inliers = df.join(unconverged, _GROUP_KEY).where(
                price.between(F.col("low"), F.col("high")) & is_inlier
            )
            updated = aggregate_stats(
                inliers.withColumnRenamed("kept", "before"),
                "before",
                "removed",
                "rounds",
            )
            updated = updated.withColumns(state_updates).drop("before")
            group_stats = scratch.materialize(
                group_stats.where("settled").unionByName(updated), "clipping"
            )
            scratch.drop_all_but(df, group_stats)
        return scratch.keep(group_stats).drop("low", "high", "settled")
