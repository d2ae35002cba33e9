"""GARCH(1,1) volatility of minute returns: ``variance[t] = omega + alpha * return[t-1]**2 + beta * variance[t-1]``.

One model is fitted per symbol on its full series, which has at most one return per minute regardless of tick volume.
The fit uses zero-mean Gaussian quasi-maximum likelihood with variance targeting: omega is chosen so that the long-run
variance equals the observed variance, which also initializes the recursion. Gaps in the series are ignored.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import zscore
from tickgauge.operators.bars import minute_returns
from tickgauge.operators.market import MIN_RETURNS

MAX_PERSISTENCE = 0.999

_GRID_POINTS = 9
_GRID_REFINEMENTS = 5
_FIT_SCHEMA = (
    "symbol string, second bigint, log_return double, is_fitted boolean, omega double, alpha double, beta double, "
    "predicted_std double"
)


def compute_garch_scores(
    ticks: DataFrame, min_returns: int = MIN_RETURNS, clip: float | None = None
) -> DataFrame:
    """Return each minute return with its symbol's GARCH parameters, predicted standard deviation and z-score.

    If a series has fewer than ``min_returns`` returns or only zero returns, ``is_fitted`` is false and its variance is
    constant. A single bad print can outweigh a day of real returns, so ``clip`` caps the returns used for fitting at
    that multiple of the 90th percentile of nonzero absolute returns. Predictions always use the unclipped returns.
    """

    def fit_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("second")
        squared_returns = series["log_return"].to_numpy() ** 2
        fit_sample = (
            squared_returns
            if clip is None
            else _clip_squared_returns(squared_returns, clip)
        )
        long_run_variance = fit_sample.mean()
        is_fitted = bool(len(fit_sample) >= min_returns and long_run_variance > 0)
        alpha, beta = (
            _maximize_likelihood(fit_sample / long_run_variance)
            if is_fitted
            else (0.0, 0.0)
        )
        predicted_std = np.sqrt(
            long_run_variance
            + alpha * _discounted_sums(_lag(squared_returns - long_run_variance), beta)
        )
        omega = long_run_variance * (1 - alpha - beta)
        return series.assign(
            is_fitted=is_fitted,
            omega=omega,
            alpha=alpha,
            beta=beta,
            predicted_std=predicted_std,
        )

    returns = minute_returns(ticks).select(
        "symbol", F.unix_seconds("timestamp").alias("second"), "log_return"
    )
    fitted = returns.groupBy("symbol").applyInPandas(fit_series, _FIT_SCHEMA)
    return fitted.select(
        "symbol",
        F.timestamp_seconds("second").alias("timestamp"),
        "log_return",
        "is_fitted",
        "omega",
        "alpha",
        "beta",
        "predicted_std",
        zscore(F.col("log_return"), F.lit(0.0), F.col("predicted_std")).alias(
            "zscore_return"
        ),
    )


def _clip_squared_returns(squared_returns: np.ndarray, clip: float) -> np.ndarray:
    nonzero = squared_returns[squared_returns > 0]
    return (
        np.minimum(squared_returns, clip**2 * np.quantile(nonzero, 0.9, method="lower"))
        if len(nonzero)
        else squared_returns
    )


def _lag(values: np.ndarray) -> pd.Series:
    return pd.Series(values).shift(fill_value=0.0)


def _discounted_sums(values: pd.Series, beta: float) -> np.ndarray:
    """Return exponentially weighted running sums with decay factor ``beta``. The first value must be 0."""
    return values.ewm(alpha=1 - beta, adjust=False).mean().to_numpy() / (1 - beta)


def _maximize_likelihood(squared_returns: np.ndarray) -> tuple[float, float]:
    """Estimate alpha and beta by coarse-to-fine grid search, given squared returns normalized to mean 1.

    Both grid axes range from 0 to 1. Beta uses a scale that is finer near its upper bound, and alpha is a fraction
    of the remaining persistence, ``MAX_PERSISTENCE - beta``.
    """
    centre, radius, lagged_shocks = (0.5, 0.5), 0.5, _lag(squared_returns - 1)
    for _ in range(_GRID_REFINEMENTS):
        beta_exponents, alpha_fractions = (
            np.unique(np.clip(np.linspace(c - radius, c + radius, _GRID_POINTS), 0, 1))
            for c in centre
        )
        candidates = []
        for exponent in beta_exponents:
            beta = 1 - (1 - MAX_PERSISTENCE) ** exponent
            alphas = alpha_fractions * max(MAX_PERSISTENCE - beta, 0.0)
            variances = 1 + alphas[:, None] * _discounted_sums(lagged_shocks, beta)
            losses = (np.log(variances) + squared_returns / variances).sum(axis=1)
            best_index = losses.argmin()
            candidates.append(
                (
                    losses[best_index],
                    (exponent, alpha_fractions[best_index]),
                    (float(alphas[best_index]), float(beta)),
                )
            )
        _, centre, parameters = min(candidates)
        radius /= 3
    return parameters
