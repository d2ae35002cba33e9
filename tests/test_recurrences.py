"""Test queries that are hard to express in SQL against brute-force reference implementations."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, to_sorted_tuples, sql_frame
from tests.feeds import make_ticks_df
from tickgauge.operators import baselines, drawdown, robust
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.plans import live, prices
from tickgauge.plans.definitions import load_sql_definitions
from tickgauge.sources.dataset import Dataset


def compute_reference_ewma(ordered_ticks):
    states, rows = {}, []
    for tick_id, symbol, price in ordered_ticks:
        mean, variance = states.get(symbol, (price, 0.0))
        delta = price - mean
        score = (
            delta / math.sqrt(variance) if math.sqrt(variance) > 1e-8 * mean else 0.0
        )
        states[symbol] = mean + 0.05 * delta, 0.95 * (variance + 0.05 * delta * delta)
        rows.append(
            {
                "tick_id": tick_id,
                "symbol": symbol,
                "ewma_price": states[symbol][0],
                "zscore_price": score,
            }
        )
    return pa.Table.from_pylist(rows)


def compute_reference_cusum(source, data_dir):
    rows = []
    for symbol, closes in sql_frame(
        f"SELECT * FROM {source} ORDER BY timestamp", data_dir
    ).groupby("symbol"):
        cusum_up = cusum_down = 0.0
        bars = list(closes.itertuples())
        for previous, current in zip(bars, bars[1:], strict=False):
            log_return = math.log(current.close_price / previous.close_price)
            cusum_up = max(0.0, cusum_up + log_return)
            cusum_down = max(0.0, cusum_down - log_return)
            for direction, drift in (("up", cusum_up), ("down", cusum_down)):
                if drift >= 0.005:
                    signal = {
                        "symbol": symbol,
                        "timestamp": current.timestamp.to_pydatetime(),
                        "direction": direction,
                    }
                    rows.append(
                        signal | {"close_price": current.close_price, "drift": drift}
                    )
                    cusum_up = cusum_down = 0.0
    return pa.Table.from_pylist(rows)


def compute_reference_clipped(data_dir):
    sql = """
        SELECT symbol, date_trunc('hour', timestamp) + INTERVAL 1 HOUR, list(price)
        FROM {{usable_ticks}} GROUP BY ALL"""
    rows = []
    for symbol, hour_end, all_prices in sql_frame(sql, data_dir).itertuples(
        index=False
    ):
        inliers, iterations = all_prices, 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := np.round(
                    abs(inliers - inliers.mean()) / inliers.std(ddof=1), 6
                )
                > 3
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        counts = {
            "kept": len(inliers),
            "removed": len(all_prices) - len(inliers),
            "rounds": np.int32(iterations),
        }
        moments = {
            "avg_price": inliers.mean(),
            "std_price": inliers.std(ddof=1) if np.ptp(inliers) else 0.0,
        }
        rows.append(
            {"symbol": symbol, "timestamp": hour_end.to_pydatetime()} | counts | moments
        )
    return pa.Table.from_pylist(rows)


def test_ewma_matches_reference(spark, feed):
    ticks = sql_frame(
        "SELECT tick_id, symbol, price FROM {{usable_ticks}} ORDER BY timestamp, tick_id",
        feed,
    )
    assert_same_rows(
        prices.ewma_zscore(spark, feed),
        compute_reference_ewma(ticks.itertuples(index=False)),
    )


def test_ewma_is_exact_when_slices_are_shorter_than_effective_window(spark):
    rng = random.Random(3)
    ticks = [("A", i // 3, 100 + rng.gauss(0, 1) + 900 * (i == 40)) for i in range(300)]
    expected = compute_reference_ewma(
        (i, symbol, price) for i, (symbol, _, price) in enumerate(ticks)
    )
    assert_same_rows(baselines.ewma_zscores(make_ticks_df(spark, ticks)), expected)


def test_cusum_matches_reference(spark, feed):
    assert_same_rows(
        prices.cusum_price_moves(spark, feed),
        compute_reference_cusum("{{closes}}", feed),
    )


def test_streaming_cusum_matches_reference(spark, feed):
    assert_same_rows(
        live.stream_cusum_moves(spark, feed),
        compute_reference_cusum("{{live_bars}}", feed),
    )


def test_max_drawdowns_match_reference_on_short_random_walks(spark):
    rng, ticks, expected = random.Random(11), [], []
    for symbol in map(str, range(100, 300)):
        steps = rng.choice([[-1, 0, 1], [0, 1], [-3, 1, 1, 1], [0]])
        walk = 200.0 + np.cumsum([rng.choice(steps) for _ in range(rng.randint(1, 40))])
        ticks += [(symbol, 900 * i, float(price)) for i, price in enumerate(walk)]
        trough = int(np.argmax(1 - walk / np.maximum.accumulate(walk)))
        peak = int(np.argmax(walk[: trough + 1]))
        recovery = next(
            (900 * i for i in range(trough + 1, len(walk)) if walk[i] >= walk[peak]),
            None,
        )
        expected.append((symbol, 900 * peak, 900 * trough, recovery))
    actual = drawdown.max_drawdowns(make_ticks_df(spark, ticks))
    assert (
        to_sorted_tuples(actual, "symbol", "peak_time", "trough_time", "recovered_at")
        == expected
    )


def test_sigma_clipping_matches_reference(spark, feed):
    assert_same_rows(
        prices.sigma_clipped_stats(spark, feed), compute_reference_clipped(feed)
    )


def test_sigma_clipping_matches_reference_when_groups_exceed_max_rows(
    spark, awkward_feed
):
    ticks = filter_valid_ticks(archive_to_ticks(Dataset(spark, awkward_feed).archive()))
    assert_same_rows(
        robust.sigma_clipped_stats(ticks, max_rows=150),
        compute_reference_clipped(awkward_feed),
    )


@pytest.mark.parametrize("max_rows", [10, 1000])
def test_sigma_clipping_iteratively_removes_masked_outliers(spark, max_rows):
    ticks = make_ticks_df(
        spark,
        [
            ("A", 1, price)
            for price in [1.0] * 30 + [10.0**power for power in range(1, 6)]
        ],
    )
    clipped = robust.sigma_clipped_stats(ticks, max_rows=max_rows)
    assert to_sorted_tuples(
        clipped, "kept", "removed", "rounds", "avg_price", "std_price"
    ) == [(30, 5, 5, 1.0, 0.0)]
