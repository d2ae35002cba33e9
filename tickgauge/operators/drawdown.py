"""Maximum drawdown per symbol, computed without sorting the whole archive.

Hourly highs and lows bound the drawdown within each hour, so only ticks in the few candidate hours that could
contain the maximum are sorted. A drawdown is represented as ``change = price / peak - 1``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.functions.timebins import HOUR, bin_start
from tickgauge.operators.bars import TICK_ORDER
from tickgauge.operators.series import Series, max_fold
from tickgauge.scratch import materialize


def max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown from valid ticks, with its peak, trough and recovery times."""
    troughs = materialize(
        _find_troughs(ticks.withColumn("hour", bin_start("timestamp", HOUR))), "troughs"
    )
    at_or_above_peak = ticks.join(troughs, "symbol").filter(
        F.col("price") >= F.col("peak_price")
    )
    is_after_trough = (F.col("timestamp") > F.col("trough_time")) | (
        (F.col("timestamp") == F.col("trough_time"))
        & (F.col("tick_id") > F.col("trough_id"))
    )
    # Group by a column other than the join key so adaptive query execution can split a skewed symbol's partition.
    times = at_or_above_peak.groupBy("trough_id").agg(
        F.min("timestamp").alias("peak_time"),
        F.min(F.when(is_after_trough, F.col("timestamp"))).alias("recovered_at"),
    )
    drawdowns = troughs.join(times, "trough_id").withColumn("drawdown", F.abs("change"))
    return drawdowns.select(
        "symbol",
        "drawdown",
        "peak_time",
        "peak_price",
        "trough_time",
        "trough_price",
        "recovered_at",
    )


def _find_troughs(ticks: DataFrame) -> DataFrame:
    """Return each symbol's earliest tick with the minimum ``change``, along with the preceding ``peak_price``."""
    price = F.col("price")
    hour_key = ["hour", "symbol"]
    candidate_ticks = ticks.join(
        materialize(_find_candidate_hours(ticks), "suspect-hours"), hour_key
    )
    with_peaks = Series(candidate_ticks, hour_key, TICK_ORDER).scan(
        before={"peak_in_hour": max_fold(price)}
    )
    peak = F.greatest("opening_peak", "peak_in_hour", price)
    trough_sort_key = F.struct(
        (price / peak - 1).alias("change"),
        F.col("timestamp").alias("trough_time"),
        F.col("tick_id").alias("trough_id"),
        price.alias("trough_price"),
        peak.alias("peak_price"),
    )
    return (
        with_peaks.groupBy("symbol")
        .agg(F.min(trough_sort_key).alias("trough"))
        .select("symbol", "trough.*")
    )


def _find_candidate_hours(ticks: DataFrame) -> DataFrame:
    """Return the hours that may contain a symbol's trough, with the high of all earlier hours as ``opening_peak``.

    The drop from the opening peak to an hour's low is a lower bound on the drawdown; including the hour's own high
    gives an upper bound. The first hour is always kept, since it contains the trough of a symbol that never falls.
    """
    hours = ticks.groupBy("hour", "symbol").agg(
        F.max("price").alias("high"), F.min("price").alias("low")
    )
    symbol_window = Window.partitionBy("symbol")
    preceding_window = symbol_window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = hours.withColumn(
        "opening_peak", F.max("high").over(preceding_window)
    ).withColumns(
        {
            "certain": F.min(F.col("low") / F.col("opening_peak") - 1).over(
                symbol_window
            ),
            "possible": F.col("low") / F.greatest("opening_peak", "high") - 1,
        }
    )
    is_candidate = (F.col("possible") < 0) & (F.col("possible") <= F.col("certain"))
    return bounds.filter(F.col("opening_peak").isNull() | is_candidate).select(
        "hour", "symbol", "opening_peak"
    )
