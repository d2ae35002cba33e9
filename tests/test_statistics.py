"""Tests for window statistics and z-scores, using small inputs with hand-computed results."""

import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_pandas, to_sorted_tuples
from tests.feeds import NAN, WINDOWS, timestamp_at, make_table, make_ticks_df
from tickgauge.functions.statistics import price_zscore, summarize
from tickgauge.operators import bars, moving, zscores
from tickgauge.operators.ingest import archive_to_ticks
from tickgauge.plans import prices


def test_zscore_guards_against_invalid_stddev(spark):
    cases = [
        (3.0, 1.0, 2.0),
        (3.0, 1.0, 0.0),
        (3.0, 1.0, -2.0),
        (3.0, 1.0, None),
        (None, 1.0, 2.0),
        (3.0, 1.0, NAN),
    ]
    df = spark.createDataFrame(
        [(i, *case) for i, case in enumerate(cases)],
        "i int, price double, avg_price double, std_price double",
    )
    assert [z for _, z in to_sorted_tuples(df.select("i", price_zscore()))] == [
        1.0,
        0.0,
        0.0,
        0.0,
        None,
        "NaN",
    ]


def test_windows_are_half_open_and_keyed_by_end_time(spark):
    ticks = make_ticks_df(
        spark, [("A", 0, 1.0), ("A", 29.999999, 3.0), ("A", 30, 8.0), ("A", None, 99.0)]
    )
    stats = moving.moving_stats(ticks).where(F.col("window").isin("30s", "1m"))
    assert to_sorted_tuples(
        stats, "timestamp", "window", "avg_price", "std_price", "price_count"
    ) == [
        (30, "30s", 2.0, 1.414214, 2),
        (60, "1m", 4.0, 3.605551, 3),
        (60, "30s", 8.0, 0.0, 1),
    ]


def test_null_and_nan_prices_across_panes(spark):
    prices_by_symbol = {
        "none": [None, None],
        "one": [None, 5.0],
        "lone nan": [NAN, None],
        "nans": [NAN, NAN],
        None: [1.0, NAN],
    }
    ticks = make_ticks_df(
        spark,
        [
            (s, 30 * i, price)
            for s, pair in prices_by_symbol.items()
            for i, price in enumerate(pair)
        ],
    )
    minute_stats = moving.moving_stats(ticks).where(F.col("window") == "1m")
    assert to_sorted_tuples(
        minute_stats, "symbol", "avg_price", "std_price", "price_count"
    ) == [
        (None, "NaN", "NaN", 2),
        ("lone nan", "NaN", 0.0, 1),
        ("nans", "NaN", "NaN", 2),
        ("none", None, 0.0, 0),
        ("one", 5.0, 0.0, 1),
    ]


def test_constant_price_has_zero_stddev_regardless_of_partitioning(spark):
    ticks = make_ticks_df(
        spark, [("A", second * 1.7, 0.1) for second in range(2000)]
    ).repartition(7)
    assert moving.moving_stats(ticks).select(
        "avg_price", "std_price"
    ).distinct().collect() == [(0.1, 0.0)]
    assert zscores.score_in_own_windows(ticks).select(
        "zscore_price"
    ).distinct().collect() == [(0.0,)]


def test_stddev_is_numerically_stable_for_small_changes_in_large_prices(spark):
    rng = random.Random(1)
    ticks = [
        ("A", rng.uniform(0, 3599), 50_000 + rng.choice([0, 0.001, 0.002]))
        for _ in range(3000)
    ]
    hour_stats = (
        moving.moving_stats(make_ticks_df(spark, ticks).repartition(5))
        .where(F.col("window") == "1h")
        .first()
    )
    assert hour_stats.std_price == pytest.approx(
        statistics.stdev(price for *_, price in ticks), rel=1e-7
    )


def test_mean_keeps_precision_with_many_identical_prices(spark):
    num_copies = 2_000_000
    repeated_price = 41801.05
    other_price = 41800.59
    prices_df = spark.range(num_copies + 1, numPartitions=1).select(
        F.when(F.col("id") > 0, repeated_price).otherwise(other_price)
    )
    exact_mean = (num_copies * Fraction(repeated_price) + Fraction(other_price)) / (
        num_copies + 1
    )
    (summary,) = prices_df.toDF("price").agg(summarize("price")).first()
    assert summary.avg_price == pytest.approx(float(exact_mean), rel=1e-15)


def test_packed_stats_list_shortest_window_first(spark):
    (packed,) = moving.pack_stats(
        moving.moving_stats(make_ticks_df(spark, [("A", 3599, 1.0)]))
    ).collect()
    assert [entry.window for entry in packed.windows] == list(WINDOWS)


def test_last_closed_emits_no_score_when_previous_window_is_empty(spark):
    ticks = make_ticks_df(
        spark, [("A", 0, 1.0), ("A", 10, 3.0), ("A", 30, 4.0), ("A", 95, 4.0)]
    )
    assert to_sorted_tuples(
        zscores.score_against_last_closed(ticks), "timestamp", "window", "zscore_price"
    ) == [
        (30, "30s", 1.414214),
        (95, "1m", 0.872872),
    ]


def test_total_price_count_matches_across_window_sizes(spark, feed):
    stats = prices.moving_stats(spark, feed)
    totals = to_pandas(
        stats.groupBy("symbol", "window").agg(F.sum("price_count").alias("n"))
    )
    totals_by_symbol = totals.groupby("symbol", dropna=False)["n"]
    assert (totals_by_symbol.nunique() == 1).all()
    assert (totals_by_symbol.size() == len(WINDOWS)).all()


def test_zscores_sum_to_zero_within_each_window(spark, sample_feed):
    scores = to_pandas(
        prices.zscore_own_window(spark, sample_feed).where(F.col("window") == "5m")
    )
    sums = scores.groupby(["symbol", scores["timestamp"].dt.floor("5min")])[
        "zscore_price"
    ].sum()
    assert sums.abs().max() < 1e-6


def test_bars_order_ticks_by_time_then_id_across_int64_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    sort_keys = [
        (0, min_id),
        (0, -1),
        (0, max_id),
        (0.000001, min_id + 1),
        (0.000001, max_id - 1),
    ]
    archive = make_table(
        "tick_history",
        [
            (i, "A", 1.0 + n, timestamp_at(second))
            for n, (second, i) in enumerate(sort_keys)
        ],
    )
    actual = bars.ohlc_bars(
        archive_to_ticks(spark.createDataFrame(archive)).repartition(3)
    )
    assert set(to_sorted_tuples(actual, "open_price", "close_price")) == {(1.0, 5.0)}
