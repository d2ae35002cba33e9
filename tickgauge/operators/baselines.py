"""Z-scores against trailing-window and EWMA baselines, which update on every tick rather than at fixed intervals."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import add_summaries, price_zscore
from tickgauge.functions.timebins import MINUTE, bin_offset, bin_start, add_seconds
from tickgauge.operators.groups import map_sorted_groups
from tickgauge.operators.series import Series, summary_fold
from tickgauge.operators.slicing import SLICE_COLUMN

# An exponentially weighted standard deviation below this fraction of the mean is treated as zero.
_SPREAD_TOLERANCE = 1e-8


def trailing_zscores(ticks: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Score each valid tick against its symbol's ticks in ``[timestamp - seconds, timestamp)``."""
    return with_trailing_summary(ticks, "price", seconds).select(
        "tick_id",
        "symbol",
        F.col("price_count").alias("baseline_ticks"),
        "avg_price",
        "std_price",
        price_zscore(),
    )


def with_trailing_summary(df: DataFrame, value_col: str, seconds: int) -> DataFrame:
    """Add per-symbol summary statistics of ``value_col`` over ``[timestamp - seconds, timestamp)`` to each row.

    A sliding window frame would re-aggregate the whole baseline for every row. Instead, time is split into blocks of
    ``seconds``, so each baseline is a prefix of the current block plus a suffix of the previous one. Copying each row
    into the next block turns both parts into running aggregates, which take linear time.
    """
    replicated = df.withColumn("_is_echo", F.explode(F.lit([0, 1]))).withColumns(
        {
            "_block": add_seconds(
                bin_start("timestamp", seconds), F.col("_is_echo") * seconds
            ),
            # A copy at the same offset as a row lies on that row's inclusive lower bound, so it sorts after the row.
            "_offset": 2 * bin_offset("timestamp", seconds) + F.col("_is_echo"),
        }
    )
    is_original = F.col("_is_echo") == 0
    scanned = Series(replicated, ["_block", "symbol"], ["_offset"], ties=True).scan(
        before={"own_block": summary_fold(F.when(is_original, F.col(value_col)))},
        after={"previous_block": summary_fold(F.when(~is_original, F.col(value_col)))},
    )
    baseline = add_summaries(F.col("previous_block"), F.col("own_block"))
    return (
        scanned.where(is_original)
        .withColumn("baseline", baseline)
        .select(*df.columns, "baseline.*")
    )


def ewma_zscores(ticks: DataFrame, weight: float = 0.05) -> DataFrame:
    """Score each valid tick against the exponentially weighted mean and variance of its symbol's earlier ticks.

    The recurrence is sequential, but a slice's contribution can be summarized without knowing its initial
    state. A first pass summarizes the slices of hot symbols, the summaries are combined in order to get each
    slice's exact initial state, and a second pass scores all slices in parallel.
    """
    series = Series(ticks, ["symbol"], ["timestamp", "tick_id"])
    keys = ["symbol", SLICE_COLUMN]
    order_by = ["micros", "tick_id"]
    columns = [*keys, F.unix_micros("timestamp").alias("micros"), "tick_id", "price"]
    df = series.sliced.select(*columns)
    split_df = series.split_rows()
    if split_df is None:
        df = df.withColumns(
            {name: F.lit(None).cast("double") for name in ("mean", "variance")}
        )
    else:
        state_schema = (
            f"symbol string, {SLICE_COLUMN} int, mean double, variance double"
        )
        summarize = partial(_summarize_slice, weight=weight)
        summaries = map_sorted_groups(
            split_df.select(*columns),
            keys,
            order_by,
            summarize,
            f"{state_schema}, first double, ticks long",
        )
        initial_states = map_sorted_groups(
            summaries,
            ["symbol"],
            [SLICE_COLUMN],
            partial(_propagate_slice_states, weight=weight),
            state_schema,
        )
        df = df.join(F.broadcast(initial_states), keys, "left")
    output_schema = (
        "tick_id bigint, symbol string, ewma_price double, zscore_price double"
    )
    return map_sorted_groups(
        df, keys, order_by, partial(_score_slice, weight=weight), output_schema
    )


def _ewma_moments(
    prices: np.ndarray, mean: float, variance: float, weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentially weighted means and variances before the first price and after each price."""

    def compute_ewma(initial: float, values: np.ndarray) -> np.ndarray:
        return (
            pd.Series(np.r_[initial, values])
            .ewm(alpha=weight, adjust=False)
            .mean()
            .to_numpy()
        )

    means = compute_ewma(mean, prices)
    return means, compute_ewma(variance, (1 - weight) * (prices - means[:-1]) ** 2)


def _summarize_slice(
    key: tuple, frames: Iterator[pd.DataFrame], weight: float
) -> Iterator[pd.DataFrame]:
    """Compute a slice's final EWMA state as if it were the first slice of the series."""
    tick_count = 0
    first_price = 0.0
    mean = 0.0
    variance = 0.0
    for pdf in frames:
        prices = pdf["price"].to_numpy()
        if not tick_count:
            first_price = mean = prices[0]
        means, variances = _ewma_moments(prices, mean, variance, weight)
        tick_count = tick_count + len(prices)
        mean = means[-1]
        variance = variances[-1]
    yield pd.DataFrame(
        [(*key, mean, variance, first_price, tick_count)],
        columns=["symbol", SLICE_COLUMN, "mean", "variance", "first", "ticks"],
    )


def _propagate_slice_states(
    _: tuple, frames: Iterator[pd.DataFrame], weight: float
) -> Iterator[pd.DataFrame]:
    """Compute the actual initial EWMA state of each of a symbol's slices.

    A slice's final state is a weighted mean and variance in which the initial state has weight ``decay``. The
    actual initial state can therefore be substituted for the assumed one: the first price with zero variance.
    """
    summaries = pd.concat(frames)
    mean = summaries["first"].iloc[0]
    variance = 0.0
    initial_states = []
    for end_mean, end_variance, first_price, tick_count in summaries[
        ["mean", "variance", "first", "ticks"]
    ].to_numpy():
        initial_states.append((mean, variance))
        decay = (1 - weight) ** tick_count
        mean_shift = decay * (mean - first_price)
        variance_correction = (
            variance + (mean - end_mean) ** 2 - (first_price - end_mean) ** 2
        )
        mean = end_mean + mean_shift
        variance = max(end_variance + decay * variance_correction - mean_shift**2, 0.0)
    means, variances = zip(*initial_states, strict=True)
    yield summaries[["symbol", SLICE_COLUMN]].assign(mean=means, variance=variances)


def _score_slice(
    _: tuple, frames: Iterator[pd.DataFrame], weight: float
) -> Iterator[pd.DataFrame]:
    state = None
    for pdf in frames:
        prices = pdf["price"].to_numpy()
        if state is None:
            initial_state = pdf["mean"].iloc[0], pdf["variance"].iloc[0]
            state = (prices[0], 0.0) if pd.isna(initial_state[0]) else initial_state
        means, variances = _ewma_moments(prices, *state, weight)
        state = means[-1], variances[-1]
        stddevs = np.sqrt(variances[:-1])
        has_variance = stddevs > _SPREAD_TOLERANCE * means[:-1]
        scores = np.divide(
            prices - means[:-1], stddevs, out=np.zeros_like(prices), where=has_variance
        )
        yield pdf[["tick_id", "symbol"]].assign(
            ewma_price=means[1:], zscore_price=scores
        )
