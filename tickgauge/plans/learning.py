"""Queries that fit or evaluate a model, persist its parameters where needed, and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tickgauge.models import (
    backtest,
    bad_ticks,
    forecast,
    garch,
    joint_outliers,
    market_factor,
    mean_reversion,
    regimes,
    trading,
    value_at_risk,
)
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.scratch import new_scratch_path
from tickgauge.sources.dataset import Dataset


def bad_tick_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a bad-tick classifier on manually reviewed ticks, and score the whole archive.

    Manual review covers only a few ticks. One row per valid tick with a score from 0 to 1; the latest 30% of the
    reviewed ticks are held out for testing.
    """
    verdicts = Dataset(spark, folder).verdicts()
    return bad_ticks.train_and_score(
        _load_valid_ticks(spark, folder),
        verdicts,
        new_scratch_path(spark, "bad-tick-model"),
    )


def alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest how well each window size and z-score threshold detects the ticks that reviewers marked as bad.

    One row per window label and threshold, with its precision and recall on the reviewed ticks.
    """
    return backtest.backtest_thresholds(
        _load_valid_ticks(spark, folder), Dataset(spark, folder).verdicts()
    )


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to forecast each symbol's relative price deviation over the next five minutes.

    The forecast lets alert thresholds widen ahead of a volatile window. One row per symbol and window; the
    latest 25% of the timestamps are held out for testing.
    """
    return forecast.train_and_forecast(
        _load_valid_ticks(spark, folder), new_scratch_path(spark, "forecast-model")
    )


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster 15-minute windows into three regimes by volatility and trend.

    How to interpret a score depends on market volatility. One row per symbol and 15-minute window;
    regime 0 is the least volatile.
    """
    return regimes.train_and_assign(
        _load_valid_ticks(spark, folder), new_scratch_path(spark, "regime-model")
    )


def joint_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag multivariate outliers across the z-scores of the six window sizes.

    The scores are normally correlated, so divergence can indicate an anomaly even when none is extreme. One row per
    timestamp and symbol with all six scores.
    """
    return joint_outliers.train_and_flag(
        Dataset(spark, folder).score_store(), new_scratch_path(spark, "joint-model")
    )


def mean_reversion_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean-reversion speed of each symbol's price.

    Z-scores work best on mean-reverting prices, with a window size close to the half-life. One row per symbol with
    at least 30 returns.
    """
    return mean_reversion.fit_mean_reversion(_load_valid_ticks(spark, folder))


def market_factor_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the common market factor and each symbol's loading on it.

    Symbols with a large loading mostly follow the market, so their alerts tend to coincide. One row per symbol with
    at least 30 returns.
    """
    return market_factor.compute_market_factor(_load_valid_ticks(spark, folder))


def garch_volatility_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit GARCH(1,1) per symbol and score every one-minute return against its predicted volatility.

    The score accounts for volatility clustering, so it flags only unexpected moves. One row per return, with
    its symbol's parameters and whether the series was long enough to fit them.
    """
    return garch.compute_garch_scores(_load_valid_ticks(spark, folder))


def value_at_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each hour's one-minute 95% value at risk from the past day, and count the losses that exceeded it.

    The expected breach rate is about 5%; a much higher rate means the past day understates the risk. One row per
    symbol and hour with at least 30 earlier losses.
    """
    return value_at_risk.backtest_value_at_risk(_load_valid_ticks(spark, folder))


def zscore_trade_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a z-score trading strategy for each window size, and record a trade ledger net of fees.

    This shows whether extreme scores revert enough to cover trading costs. One row per filled entry; a position that
    is still open at the end has no exit.
    """
    return trading.backtest_trades(
        _load_valid_ticks(spark, folder), new_scratch_path(spark, "ledger")
    )


def _load_valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_ticks(archive_to_ticks(Dataset(spark, folder).archive()))
