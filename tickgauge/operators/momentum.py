"""Relative strength index (RSI) and moving average convergence divergence (MACD) of minute closes.

The exponential moving averages never reset, so a symbol's closes stream through a task in order, in constant memory.
There is at most one close per minute, so hot symbols do not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.operators.bars import with_epoch_seconds, minute_closes
from tickgauge.operators.groups import map_sorted_groups

_SMOOTHED_SCHEMA = "symbol string, second bigint, close_price double, macd double, signal double, gain double, loss double"


def compute_momentum(
    ticks: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    rsi_period: int = 14,
) -> DataFrame:
    """Compute ``macd``, ``macd_signal`` and ``rsi`` at each close. Periods count closes; empty minutes are skipped."""

    def smooth_closes(
        _: tuple, frames: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        fast_ema, slow_ema, signal_ema = (
            _ExponentialSmoother(2 / (period + 1)) for period in (fast, slow, signal)
        )
        gain_ema = _ExponentialSmoother(1 / rsi_period)
        loss_ema = _ExponentialSmoother(1 / rsi_period)
        last_close = []
        for frame in frames:
            closes = frame["close_price"].to_numpy()
            changes = np.diff(np.r_[last_close, closes])
            macd = fast_ema(closes) - slow_ema(closes)
            padding = [np.nan] * (len(closes) - len(changes))
            last_close = closes[-1:]
            gain = np.r_[padding, gain_ema(changes.clip(0))]
            loss = np.r_[padding, loss_ema((-changes).clip(0))]
            yield frame.assign(macd=macd, signal=signal_ema(macd), gain=gain, loss=loss)

    smoothed = map_sorted_groups(
        with_epoch_seconds(minute_closes(ticks)),
        ["symbol"],
        ["second"],
        smooth_closes,
        _SMOOTHED_SCHEMA,
    )
    avg_abs_change = F.col("gain") + F.col("loss")
    rsi = (
        F.when(avg_abs_change == 0, 50.0)
        .otherwise(100 * (F.col("gain") / avg_abs_change))
        .alias("rsi")
    )
    timestamp = F.timestamp_seconds("second").alias("timestamp")
    return smoothed.select(
        "symbol",
        timestamp,
        "close_price",
        "macd",
        F.col("signal").alias("macd_signal"),
        rsi,
    )


class _ExponentialSmoother:
    """An exponential moving average that is seeded with its first value and keeps state across calls."""

    def __init__(self, weight: float) -> None:
        self._weight, self._last = weight, np.empty(0)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        smoothed = (
            pd.Series(np.r_[self._last, values])
            .ewm(alpha=self._weight, adjust=False)
            .mean()
            .to_numpy()
        )
        offset, self._last = len(self._last), smoothed[-1:]
        return smoothed[offset:]
