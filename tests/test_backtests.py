"""Test indicators and backtests against reference implementations that loop over each symbol's close prices."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import feeds
from tests.comparison import to_pandas, sql_frame
from tickgauge.plans import learning, prices

MINUTE = pd.Timedelta(minutes=1)
HOUR = pd.Timedelta(hours=1)


def get_closes_by_symbol(data_dir):
    closes = sql_frame(
        "SELECT symbol, timestamp, close_price FROM {{closes}} ORDER BY timestamp",
        data_dir,
    )
    return {
        symbol: list(zip(group["timestamp"], group["close_price"]))
        for symbol, group in closes.groupby("symbol")
    }


def assert_close(result_df, expected, keys):
    actual_pdf = to_pandas(result_df).sort_values(keys, ignore_index=True)
    expected_pdf = pd.DataFrame(expected, columns=actual_pdf.columns).sort_values(
        keys, ignore_index=True
    )
    assert len(expected_pdf) > 0
    pd.testing.assert_frame_equal(
        actual_pdf, expected_pdf.astype(actual_pdf.dtypes), rtol=1e-7, atol=1e-10
    )


def test_momentum_indicators_match_macd_and_rsi_recurrences(spark, feed):
    expected = []
    for symbol, closes in get_closes_by_symbol(feed).items():
        fast_ema = slow_ema = prev_close = closes[0][1]
        signal, avg_gain, avg_loss = 0.0, None, None
        expected.append((symbol, *closes[0], 0.0, 0.0, None))
        for timestamp, close in closes[1:]:
            fast_ema = fast_ema + 2 / 13 * (close - fast_ema)
            slow_ema = slow_ema + 2 / 27 * (close - slow_ema)
            signal += 2 / 10 * (fast_ema - slow_ema - signal)
            gain = max(0, close - prev_close)
            loss = max(0, prev_close - close)
            prev_close = close
            avg_gain, avg_loss = (
                (gain, loss)
                if avg_gain is None
                else (
                    avg_gain + (gain - avg_gain) / 14,
                    avg_loss + (loss - avg_loss) / 14,
                )
            )
            rsi = 100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else 50
            expected.append(
                (symbol, timestamp, close, fast_ema - slow_ema, signal, rsi)
            )
    assert_close(
        prices.momentum_indicators(spark, feed), expected, ["symbol", "timestamp"]
    )


def test_value_at_risk_uses_losses_from_preceding_24_hours(spark, feed):
    expected = []
    for symbol, closes in get_closes_by_symbol(feed).items():
        losses_by_hour = defaultdict(list)
        for (start, prev_close), (end, close) in zip(closes, closes[1:]):
            if end - start == MINUTE:
                losses_by_hour[start.floor("h")].append(1 - close / prev_close)
        for hour, current_losses in losses_by_hour.items():
            lookback_losses = sorted(
                (
                    loss
                    for lag in range(1, 25)
                    for loss in losses_by_hour.get(hour - lag * HOUR, [])
                ),
                reverse=True,
            )
            if len(lookback_losses) >= 30:
                tail_losses = lookback_losses[: math.ceil(len(lookback_losses) / 20)]
                breaches = sum(loss > tail_losses[-1] + 1e-9 for loss in current_losses)
                expected.append(
                    (
                        symbol,
                        hour,
                        len(lookback_losses),
                        tail_losses[-1],
                        np.mean(tail_losses),
                        len(current_losses),
                        breaches,
                    )
                )
    assert_close(
        learning.value_at_risk_backtest(spark, feed), expected, ["symbol", "hour_start"]
    )


@pytest.mark.parametrize(("hours_later", "rows"), [(24, 1), (25, 0)])
def test_value_at_risk_looks_back_exactly_24_hours(spark, tmp_path, hours_later, rows):
    seconds = [*range(0, 1801, 60), hours_later * 3600, hours_later * 3600 + 60]
    archive = [
        (n, "A", 1.0 + n, feeds.timestamp_at(second))
        for n, second in enumerate(seconds)
    ]
    assert (
        learning.value_at_risk_backtest(
            spark, feeds.write_feed(tmp_path, {"tick_history": archive})
        ).count()
        == rows
    )


def test_zscore_backtest_trades_each_window_size_independently(spark, feed):
    archive = sql_frame(
        "SELECT * FROM {{usable_ticks}} ORDER BY timestamp, tick_id", feed
    )
    expected = []
    for symbol, ticks in archive.groupby("symbol"):
        closes = ticks.groupby(
            ticks["timestamp"].dt.floor("min").rename("minute")
        ).last()
        for window_label, seconds in feeds.WINDOWS.items():
            window_size = pd.Timedelta(seconds=seconds)
            window_stats = ticks.groupby(
                ticks["timestamp"].dt.floor(window_size) + window_size
            )["price"].agg(["mean", "std", "nunique"])
            prev_stats = (
                window_stats[window_stats["nunique"] > 1]
                .reindex(closes["timestamp"].dt.floor(window_size))
                .set_axis(closes.index)
            )
            zscores = (
                ((closes["price"] - prev_stats["mean"]) / prev_stats["std"])
                .fillna(0)
                .round(6)
            )
            pending_order = open_trade = None
            for bar_end, price, z in zip(
                closes.index + MINUTE, closes["price"], zscores
            ):
                if pending_order == "exit":
                    open_trade[5:] = (
                        bar_end,
                        price,
                        (price / open_trade[4] - 1)
                        * (1 if open_trade[3] == "long" else -1)
                        - 0.002,
                    )
                    open_trade = None
                elif pending_order:
                    expected.append(
                        open_trade := [
                            symbol,
                            window_label,
                            bar_end,
                            pending_order,
                            price,
                            None,
                            None,
                            None,
                        ]
                    )
                if open_trade:
                    pending_order = (
                        "exit"
                        if (z >= 0 if open_trade[3] == "long" else z <= 0)
                        else None
                    )
                else:
                    pending_order = "long" if z <= -2 else "short" if z >= 2 else None
    assert_close(
        learning.zscore_trade_backtest(spark, feed),
        expected,
        ["symbol", "window", "entry_time"],
    )
