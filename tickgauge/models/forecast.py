"""Forecast a symbol's relative price deviation in the next five minutes.

Volatility persists over multiple horizons, so the model is a linear combination of its recent levels, following
Corsi's heterogeneous autoregressive (HAR) model (2009). A rolling minimum reduces the effect of bad prints.
"""

from fractions import Fraction

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickgauge.functions.timebins import HOUR, MINUTE, add_seconds
from tickgauge.models.base import LinearModel, split_by_time
from tickgauge.operators.grids import with_range_window
from tickgauge.operators.moving import log_spreads
from tickgauge.scratch import materialize

FEATURES = ("previous", "recent_low", "recent_mean", "long_mean")
TRAIN_FRACTION = Fraction(3, 4)

_WINDOW_SECONDS = 5 * MINUTE
_RECENT_LOOKBACK_SECONDS = 20 * MINUTE
_LONG_LOOKBACK_SECONDS = 3 * HOUR


def build_volatility_features(ticks: DataFrame) -> DataFrame:
    """Return the ``actual`` log spread per symbol and window, with ``FEATURES`` computed from earlier windows only."""
    return _build_lagged_features(ticks, ahead=0).filter(F.col("previous").isNotNull())


def forecast_next(ticks: DataFrame, model: LinearModel) -> DataFrame:
    """Return a one-step-ahead ``forecast`` from each window with a value, even if the next window has not started."""
    window_end = add_seconds("timestamp", _WINDOW_SECONDS).alias("timestamp")
    return _build_lagged_features(ticks, ahead=_WINDOW_SECONDS).select(
        "symbol", window_end, model.predict().alias("forecast")
    )


def fit_forecaster(train_df: DataFrame) -> LinearModel:
    """Fit a lightly regularized linear regression. With too few rows, fall back to predicting the previous value."""
    if train_df.count() <= 2 * len(FEATURES):
        return LinearModel(0.0, {"previous": 1.0})
    return LinearModel.fit(
        LinearRegression(solver="normal", regParam=0.01), train_df, FEATURES, "actual"
    )


def train_and_forecast(ticks: DataFrame, model_path: str) -> DataFrame:
    """Train on the earliest 75% of the window end times, save the model and forecast every window."""
    features = materialize(build_volatility_features(ticks), "volatility")
    window_ends = materialize(features.select("timestamp").distinct(), "window-ends")
    examples = features.join(
        split_by_time(window_ends, ["timestamp"], TRAIN_FRACTION), "timestamp"
    )
    model = fit_forecaster(
        materialize(examples.filter(F.col("split") == "train"), "examples")
    )
    model.save(ticks.sparkSession, model_path)
    return examples.select(
        "symbol",
        "timestamp",
        "split",
        "actual",
        "previous",
        model.predict().alias("forecast"),
    )


def _build_lagged_features(ticks: DataFrame, ahead: int) -> DataFrame:
    """Return each window's log spread and the lagged features for the window that ends ``ahead`` seconds later."""

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        previous_frame, recent_frame, long_frame = (
            window.rangeBetween(ahead - lookback, ahead - _WINDOW_SECONDS)
            for lookback in (
                _WINDOW_SECONDS,
                _RECENT_LOOKBACK_SECONDS,
                _LONG_LOOKBACK_SECONDS,
            )
        )
        return {
            "previous": F.max("actual").over(previous_frame),
            "recent_low": F.min("actual").over(recent_frame),
            "recent_mean": F.avg("actual").over(recent_frame),
            "long_mean": F.avg("actual").over(long_frame),
        }

    actuals = log_spreads(ticks, _WINDOW_SECONDS).select(
        "symbol", "timestamp", F.col("log_spread").alias("actual")
    )
    return with_range_window(actuals, _LONG_LOOKBACK_SECONDS, build_rolling_features)
