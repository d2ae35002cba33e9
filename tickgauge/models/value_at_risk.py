"""Historical value at risk (VaR) and expected shortfall of one-minute losses, re-estimated hourly."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickgauge.functions.timebins import DAY, HOUR, MINUTE, bin_start, add_seconds
from tickgauge.operators.bars import consecutive_closes
from tickgauge.operators.grids import with_range_window

# Exceeding the VaR estimate by at most this much counts as rounding error, not as a breach.
_ROUNDING_TOLERANCE = 1e-9


def backtest_value_at_risk(
    ticks: DataFrame, tail: float = 0.05, min_losses: int = 30
) -> DataFrame:
    """Estimate VaR and expected shortfall per symbol and hour, and count that hour's ``breaches``.

    Estimates use the worst ``tail`` fraction of losses in the preceding 24 hours. Each hour's losses are collected
    into one array, so a day is 24 rows of at most 60 values, even for a hot symbol.
    """

    def collect_past_losses(window: WindowSpec) -> dict[str, Column]:
        return {
            "past": F.flatten(
                F.collect_list("losses").over(window.rangeBetween(-DAY, -HOUR))
            )
        }

    hour_start = bin_start(add_seconds("timestamp", -MINUTE), HOUR).alias("timestamp")
    loss = 1 - F.col("close_price") / F.col("previous_close")
    hourly_losses = (
        consecutive_closes(ticks)
        .groupBy("symbol", hour_start)
        .agg(F.collect_list(loss).alias("losses"))
    )
    eligible = with_range_window(hourly_losses, DAY, collect_past_losses).filter(
        F.size("past") >= max(min_losses, 1)
    )
    numerator, denominator = Fraction(tail).limit_denominator().as_integer_ratio()
    tail_losses = F.slice(
        F.sort_array("past", asc=False),
        1,
        F.ceil(F.size("past") * numerator / denominator).cast("int"),
    )
    estimates = eligible.withColumn("worst", tail_losses).withColumn(
        "value_at_risk", F.array_min("worst")
    )
    shortfall = F.aggregate("worst", F.lit(0.0), lambda acc, loss: acc + loss) / F.size(
        "worst"
    )
    breaches = F.filter(
        "losses", lambda loss: loss - F.col("value_at_risk") > _ROUNDING_TOLERANCE
    )
    return estimates.select(
        "symbol",
        F.col("timestamp").alias("hour_start"),
        F.size("past").cast("long").alias("past_minutes"),
        "value_at_risk",
        shortfall.alias("expected_shortfall"),
        F.size("losses").cast("long").alias("tested_minutes"),
        F.size(breaches).cast("long").alias("breaches"),
    )
