"""Tests that synthetic extreme floating-point values do not fail a job or corrupt other symbols' results."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import feeds
from tests.comparison import to_pandas, to_sorted_tuples
from tickgauge.models import forecast, joint_outliers, market_factor, regimes
from tickgauge.operators import bars, correlation, cusum, shapes
from tickgauge.plans import live

OPERATORS = {
    "drifts": lambda ticks, _: cusum.detect_cusum_moves(ticks),
    "shapes": lambda ticks, _: shapes.find_nearest_shapes(
        shapes.extract_price_shapes(ticks)
    ),
    "peers": lambda ticks, _: correlation.find_correlated_peers(ticks),
    "market factor": lambda ticks, _: market_factor.compute_market_factor(ticks),
    "forecast": forecast.train_and_forecast,
    "regimes": regimes.train_and_assign,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extreme_prices_produce_finite_results_for_all_symbols(spark, tmp_path, name):
    rng = random.Random(4)
    baseline_rows = [
        (symbol, second, rng.uniform(1, 1.1))
        for symbol in "ABC"
        for second in range(0, 7200, 20)
    ]
    ticks = feeds.make_ticks_df(
        spark,
        [*baseline_rows, ("A", 59, 1.7e308), ("A", 119, 5e-324), ("A", 179, 1e300)],
    )
    result = to_pandas(OPERATORS[name](ticks, str(tmp_path / "model")))
    assert set(result["symbol"]) == set("ABC")
    assert np.isfinite(result.select_dtypes(float)).all(axis=None)


@pytest.mark.parametrize("scale", [1e-300, 1e300])
def test_spreads_and_shapes_are_scale_invariant(spark, scale):
    def compute_features(factor):
        ticks = feeds.make_ticks_df(
            spark,
            [("A", 60 * minute, factor * (1 + minute % 4)) for minute in range(15)],
        )
        return [
            regimes.build_regime_features(ticks).first().log_spread,
            *shapes.extract_price_shapes(ticks).first().shape,
        ]

    assert compute_features(scale) == pytest.approx(compute_features(1.0))


def test_log_return_is_correct_when_price_ratio_overflows(spark):
    returns = bars.minute_returns(
        feeds.make_ticks_df(spark, [("A", 0, 1e-300), ("A", 60, 1e300)])
    )
    assert returns.first().log_return == pytest.approx(600 * math.log(10))


def test_extreme_zscore_is_flagged_as_joint_outlier(spark, tmp_path):
    rng = random.Random(4)
    scores = [
        (second, label, rng.uniform(-1, 1))
        for second in range(1, 30)
        for label in feeds.WINDOWS
    ]
    scores += [(0, label, 1e300) for label in feeds.WINDOWS]
    documents = [
        (n, feeds.timestamp_at(second), "A", label, z, feeds.timestamp_at(0))
        for n, (second, label, z) in enumerate(scores)
    ]
    store = spark.createDataFrame(feeds.make_table("zscore_store", documents))
    flagged = joint_outliers.train_and_flag(store, str(tmp_path / "model")).where(
        F.col("is_outlier")
    )
    assert to_sorted_tuples(flagged, "event_time") == [(0,)]


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (live.stream_higher_lower_waits, 2),
        (live.stream_tick_screening, 3),
        (live.stream_zscore_alerts, 3),
    ],
)
def test_stateful_queries_handle_timestamps_outside_pandas_range(
    spark, tmp_path, query, rows
):
    def to_message_rows(payloads):
        return [tuple(row.values()) for row in feeds.messages(payloads).to_pylist()]

    seconds = (-1.2e10, 0, 2e11)
    topics = {
        "tick_messages": to_message_rows(
            [feeds.tick("A", second, 1) for second in seconds]
        ),
        "zscore_messages": to_message_rows(
            [
                feeds.make_scores_payload(str(second), second, ("1m", 9))
                for second in seconds
            ]
        ),
    }
    assert query(spark, feeds.write_feed(tmp_path, topics)).count() == rows
