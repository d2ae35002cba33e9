"""Batch queries on the tick archive: statistics, bars, z-scores, signals, co-movement and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tickgauge.operators import (
    bars,
    baselines,
    correlation,
    cusum,
    drawdown,
    market,
    momentum,
    moving,
    quality,
    quantiles,
    robust,
    shapes,
    signals,
    zscores,
)
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.sources.dataset import Dataset


def moving_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the archive's mean, standard deviation and count over the six tumbling windows, without storing them.

    One row per symbol and window with a tick; ``timestamp`` is the window's end and ``window`` its label.
    """
    return moving.moving_stats(archive_to_ticks(Dataset(spark, folder).archive()))


def zscore_own_window(spark: SparkSession, folder: str) -> DataFrame:
    """Score every archived tick against the six windows that contain it.

    The scores have look-ahead bias, because each window also includes later ticks. One row per tick and
    label.
    """
    scores = zscores.score_in_own_windows(
        archive_to_ticks(Dataset(spark, folder).archive())
    )
    return scores.select(
        "tick_id", "window", "timestamp", "symbol", "price", "zscore_price"
    )


def ohlc_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open, high, low and close (OHLC) bars for the six window sizes.

    Bars capture the direction and extremes that a mean and standard deviation do not. One row per symbol and window
    with a valid tick.
    """
    return bars.ohlc_bars(_load_valid_ticks(spark, folder))


def time_weighted_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time-weighted mean and standard deviation over five-minute windows.

    An unweighted mean is biased towards periods of frequent polling. One row per symbol and window with a price in
    effect; each price stays in effect for at most a minute.
    """
    return bars.time_weighted_stats(_load_valid_ticks(spark, folder))


def price_grid_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Resample ticks onto a 30-second grid, forward-filling prices over short gaps.

    On a common grid, symbols can be joined with each other and with statistics by timestamp alone. One row per symbol
    and grid point with a tick at most five minutes old.
    """
    return bars.resample_forward_fill(_load_valid_ticks(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of prices per hour and day.

    Unlike the mean, minimum and maximum, quantiles are robust to a bad tick. One row per symbol and period.
    """
    return quantiles.price_quantiles(_load_valid_ticks(spark, folder))


def sigma_clipped_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly statistics after iteratively removing prices beyond three standard deviations.

    Clipping repeats until convergence because one outlier can inflate the deviation enough to mask another. One row
    per symbol and hour, with counts of the prices kept and removed.
    """
    return robust.sigma_clipped_stats(_load_valid_ticks(spark, folder))


def robust_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Score ticks against the median and median absolute deviation of their 15-minute window.

    This keeps an outlier from lowering its own score by inflating the standard deviation. One row per valid
    tick.
    """
    return robust.robust_zscores(_load_valid_ticks(spark, folder))


def trailing_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Score each tick against the preceding five minutes.

    The baseline moves with every tick, so scores do not jump at window boundaries. One row per valid tick, with
    its baseline.
    """
    return baselines.trailing_zscores(_load_valid_ticks(spark, folder))


def ewma_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Score each tick against an exponentially weighted mean and variance of all earlier ticks.

    Weights decay without a hard cutoff, and the effective sample size is the same regardless of a symbol's tick
    rate. One row per valid tick.
    """
    return baselines.ewma_zscores(_load_valid_ticks(spark, folder))


def moving_average_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect when a symbol's 5-minute moving average crosses its 30-minute moving average.

    A crossover indicates a trend change. One row per symbol and minute with a crossover.
    """
    return signals.find_moving_average_crossovers(_load_valid_ticks(spark, folder))


def price_band_breakouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find closes that break out of the Bollinger Bands (moving average plus or minus two standard deviations).

    The bands use the previous 20 closes, so they widen in volatile periods. One row per breakout, with its
    direction.
    """
    return signals.find_band_breakouts(_load_valid_ticks(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's hourly realized volatility from its one-minute returns.

    The standard deviation of prices depends on the price level; that of returns is comparable across symbols. One
    row per symbol and hour.
    """
    return signals.realized_volatility(_load_valid_ticks(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered.

    This is the worst peak-to-trough loss from holding the symbol. One row per symbol; ``recovered_at`` is null
    if the price has not returned to its peak.
    """
    return drawdown.max_drawdowns(_load_valid_ticks(spark, folder))


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten symbols with the largest price moves in each hour.

    Moves are measured from the hour's first price to its last and ranked by magnitude. One row per hour and rank.
    """
    return signals.top_movers(_load_valid_ticks(spark, folder))


def frozen_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive ticks with an unchanged price.

    A stale feed has zero variance and so scores 0, which looks normal. One row per run of at least five ticks and
    one minute.
    """
    return signals.find_stale_price_runs(_load_valid_ticks(spark, folder))


def zscore_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether z-scores predict five-minute forward returns.

    Under mean reversion, high buckets have negative returns and low buckets positive ones. One row per integer score
    bucket from -3 to 3.
    """
    return signals.forward_returns(_load_valid_ticks(spark, folder))


def cusum_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sustained price drift with a two-sided CUSUM of one-minute returns.

    The moving mean tracks a slow drift, which keeps z-scores small. One row per signal, each triggered by a
    cumulative move of 0.5%.
    """
    return cusum.detect_cusum_moves(_load_valid_ticks(spark, folder))


def market_wide_shocks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish market-wide shocks from single-feed faults.

    Simultaneous jumps in many symbols indicate a shock; an isolated jump suggests a feed fault. One row per minute.
    """
    return market.detect_market_shocks(_load_valid_ticks(spark, folder))


def lead_spread_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Score each symbol's spread against the benchmark, which is the most active symbol.

    Dividing by the benchmark price removes the moves common to both. One row per non-benchmark symbol and minute,
    scored against the preceding hour.
    """
    return market.score_benchmark_spreads(_load_valid_ticks(spark, folder))


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's three most correlated peers by one-minute returns.

    A move that a symbol's peers do not share is suspect. One row per symbol and rank; a pair needs 30 overlapping
    minutes.
    """
    return correlation.find_correlated_peers(_load_valid_ticks(spark, folder))


def comoving_symbol_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group correlated symbols into connected components.

    Alerts within a group usually share a root cause. One row per symbol, with the symbol that identifies its group.
    """
    return correlation.find_comoving_groups(_load_valid_ticks(spark, folder))


def similar_price_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three approximate nearest neighbours of each 15-minute price shape in the archive.

    Shapes are standardized, so patterns match at any price level. One row per shape and rank.
    """
    return shapes.find_nearest_shapes(
        shapes.extract_price_shapes(_load_valid_ticks(spark, folder))
    )


def archive_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count each symbol's missing prices, invalid prices, duplicate ticks and conflicting ticks per day.

    The moving statistics include all of these, so the counts identify unreliable days. One row per symbol and UTC
    date.
    """
    return quality.count_archive_issues(
        archive_to_ticks(Dataset(spark, folder).archive())
    )


def symbol_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find spelling variants of a symbol, whose ticks are missing from its statistics.

    Differences in case, padding or full-width characters each create a distinct symbol. One row per variant, with
    the canonical spelling.
    """
    return quality.find_symbol_variants(
        archive_to_ticks(Dataset(spark, folder).archive())
    )


def momentum_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RSI and MACD momentum indicators for every symbol and minute.

    Unlike a z-score, they show whether a move is gaining or losing momentum. One row per one-minute close; a symbol's
    first close has no RSI.
    """
    return momentum.compute_momentum(_load_valid_ticks(spark, folder))


def _load_valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_ticks(archive_to_ticks(Dataset(spark, folder).archive()))
