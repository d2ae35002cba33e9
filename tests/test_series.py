"""Test that skew-handling operators split series into small slices and match a single unsliced window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.feeds import make_ticks_df
from tickgauge.functions.statistics import summarize
from tickgauge.functions.timebins import DAY, HOUR
from tickgauge.operators.components import connected_components
from tickgauge.operators.grids import with_range_window, with_rows_window
from tickgauge.operators.runs import find_runs
from tickgauge.operators.series import Series, max_fold, nearest, summary_fold, total
from tickgauge.operators.slicing import SLICE_COLUMN
from tickgauge.session import MIN_SLICE_ROWS_SETTING, overridden

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data with long runs of nulls. Half the rows share a key; a third share both key and time."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id < 3000 THEN 'hot' ELSE string(id % 50) END AS key",
        "CASE WHEN id < 2000 THEN 500L ELSE pmod(xxhash64(id), 1000) END AS time",
        "CASE WHEN id % 1500 < 600 THEN 1000 + sin(id) END AS value",
    )


def run_series_scan(series):
    value = F.col("value")
    result = series.scan(
        before={
            "high": max_fold(value),
            "earlier": total(F.lit(1)),
            "past": summary_fold(value),
        },
        after={"future": summary_fold(value)},
    )
    return result.select(
        "id", "high", "earlier", "past.*", F.col("future.std_price").alias("future_std")
    )


def run_reference_window(df, preceding_window, following_window):
    return df.select(
        "id",
        F.max("value").over(preceding_window).alias("high"),
        F.count("*").over(preceding_window).alias("earlier"),
        summarize("value", preceding_window).alias("past"),
        summarize("value", following_window)["std_price"].alias("future_std"),
    ).select("id", "high", "earlier", "past.*", "future_std")


@pytest.mark.parametrize(
    ("keys", "size"), [(["key"], NUM_ROWS), ([], NUM_ROWS), ([], 9)]
)
def test_scan_matches_unsliced_window(skewed, keys, size):
    df = skewed.filter(F.col("id") < size)
    asc_window = Window.partitionBy(*keys).orderBy("time", "id")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("time"), F.desc("id"))
    frames = (
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    )
    assert_same_rows(
        run_series_scan(Series(df, keys, ["time", "id"])),
        run_reference_window(df, *frames),
    )


def test_scan_excludes_tied_rows_from_window_frame(skewed):
    windows = Window.partitionBy("key").orderBy("time"), Window.partitionBy(
        "key"
    ).orderBy(F.desc("time"))
    frames = (w.rangeBetween(Window.unboundedPreceding, -1) for w in windows)
    assert_same_rows(
        run_series_scan(Series(skewed, ["key"], ["time"], ties=True)),
        run_reference_window(skewed, *frames),
    )


def test_nearest_value_propagates_across_all_null_slices(skewed):
    value = F.col("value")
    actual = Series(skewed, ["key"], ["time", "id"]).scan(
        {"previous": nearest(value)}, {"next": nearest(value)}
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = skewed.select(
        "*",
        F.last(value, True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous"),
        F.first(value, True)
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("next"),
    )
    assert_same_rows(actual, expected)


def test_skewed_key_and_timestamp_are_split_into_small_slices(skewed):
    slice_sizes = (
        Series(skewed, ["key"], ["time", "id"])
        .sliced.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 10


@pytest.mark.parametrize(
    ("min_rows", "split_keys"), [(500, [("hot",)]), (NUM_ROWS, [])]
)
def test_splits_only_series_with_enough_rows_for_two_slices(
    spark, skewed, min_rows, split_keys
):
    with overridden(spark, {MIN_SLICE_ROWS_SETTING: str(min_rows)}):
        sliced = Series(skewed, ["key"], ["time", "id"]).sliced
    assert (
        to_sorted_tuples(
            sliced.filter(F.col(SLICE_COLUMN) > 0).select("key").distinct()
        )
        == split_keys
    )


def test_unrepresentative_boundary_sample_does_not_change_results(skewed):
    biased = skewed.withColumns(
        {
            "time": F.col("time") + 400,
            "key": F.when(F.col("id") < 999, "7").otherwise("hot"),
        }
    )
    biased_series, default_series = (
        Series(skewed, ["key"], ["time", "id"], guide=df) for df in (biased, None)
    )
    assert_same_rows(run_series_scan(biased_series), run_series_scan(default_series))


def test_finds_runs_spanning_multiple_slices(spark):
    prices = [1.0] * 3 + [2.0] * 1500 + [3.0] + [2.0] * 500
    ticks = [("A", i, price) for i, price in enumerate(prices)] + [
        ("A", len(prices) + 60, 2.0),
        ("B", 0, 2.0),
    ]
    series = Series(make_ticks_df(spark, ticks), ["symbol"], ["timestamp", "tick_id"])
    runs = find_runs(series, "price", 60, {"tick_id": F.min}, keep=F.col("price") == 2)
    assert to_sorted_tuples(runs, "symbol", "tick_id", "length") == [
        ("A", 3, 1500),
        ("A", 1504, 500),
        ("A", 2004, 1),
        ("B", 2005, 1),
    ]


def test_grid_windows_span_day_boundaries_and_long_gaps(spark):
    hours = [*range(60), 500, 2000, 2001, *range(4000, 4030)]
    grid = make_ticks_df(
        spark, [(symbol, hour * HOUR, float(hour)) for symbol in "AB" for hour in hours]
    )
    full_window = Window.partitionBy("symbol").orderBy(F.unix_seconds("timestamp"))

    def sum_prior_day(window):
        return {"sum": F.sum("price").over(window.rangeBetween(-DAY, -1))}

    def sum_prior_rows(window):
        return {"sum": F.sum("price").over(window.rowsBetween(-5, -1))}

    assert_same_rows(
        with_range_window(grid, DAY, sum_prior_day),
        grid.withColumns(sum_prior_day(full_window)),
    )
    assert_same_rows(
        with_rows_window(grid, 5, sum_prior_rows, chunk=DAY),
        grid.withColumns(sum_prior_rows(full_window)),
    )


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = [(7 * i) % 41 for i in range(41)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 110)),
        (300, 300),
    ]
    roots = connected_components(spark.createDataFrame(edges, "node int, other int"))
    assert to_sorted_tuples(roots) == [(n, 0) for n in range(1, 41)] + [
        (n, 100) for n in [*range(101, 110), 200]
    ]


def test_plan_stays_small_with_many_slice_boundaries(spark, capsys):
    df = spark.range(200_000, numPartitions=4)
    with overridden(spark, {"spark.sql.shuffle.partitions": "1000"}):
        sliced = Series(df, [], ["id"]).sliced
    assert sliced.select(SLICE_COLUMN).distinct().count() > 10_000
    sliced.explain()
    assert len(capsys.readouterr().out) < 20_000
