"""Estimate each symbol's speed of mean reversion with an AR(1) model of its log price."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.operators.bars import minute_returns
from tickgauge.operators.market import MIN_RETURNS


def fit_mean_reversion(ticks: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Regress each symbol's minute returns on the previous log close, and compute a half-life for slopes in (-1, 0)."""
    previous_log_close = F.log("previous_close")
    regressions = (
        minute_returns(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.regr_slope("log_return", previous_log_close).alias("slope"),
            F.regr_intercept("log_return", previous_log_close).alias("intercept"),
            (F.min(previous_log_close) < F.max(previous_log_close)).alias("varies"),
        )
    )
    is_mean_reverting = (F.round("slope", 9) > -1) & (F.round("slope", 9) < 0)
    valid_regressions = regressions.filter(
        (F.col("return_count") >= min_returns) & F.col("varies")
    ).drop("varies")
    return valid_regressions.withColumn(
        "half_life_minutes", F.when(is_mean_reverting, -math.log(2) / F.log1p("slope"))
    )
