"""Per-symbol price signals and risk metrics. All functions expect valid ticks."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickgauge.functions.statistics import (
    log_ratio,
    price_zscore,
    fraction_where,
    summarize,
    zscore,
)
from tickgauge.functions.timebins import (
    HOUR,
    MINUTE,
    bin_end,
    bin_start,
    seconds_to_micros,
    add_seconds,
)
from tickgauge.operators.bars import (
    TICK_ORDER,
    first_price,
    last_price,
    minute_closes,
    minute_returns,
)
from tickgauge.operators.grids import with_range_window, with_rows_window
from tickgauge.operators.groups import top_n_per_key
from tickgauge.operators.moving import window_stats
from tickgauge.operators.runs import find_runs
from tickgauge.operators.series import Series, nearest

# Relative tolerance within which two averages are treated as equal, to ignore rounding error.
_CROSSOVER_TOLERANCE = 1e-9


def find_moving_average_crossovers(
    ticks: DataFrame, fast: int = 5 * MINUTE, slow: int = 30 * MINUTE
) -> DataFrame:
    """Find the minute ends at which the ``fast``-second moving average crosses the ``slow``-second one."""
    minute_totals = ticks.groupBy(
        bin_end("timestamp", MINUTE).alias("timestamp"), "symbol"
    ).agg(F.sum("price").alias("total"), F.count("*").alias("ticks"))

    def compute_averages(window: WindowSpec) -> dict[str, Column]:
        frames = {
            "fast_avg": window.rangeBetween(1 - fast, 0),
            "slow_avg": window.rangeBetween(1 - slow, 0),
        }
        return {
            name: F.sum("total").over(frame) / F.sum("ticks").over(frame)
            for name, frame in frames.items()
        }

    avg_diff = F.col("fast_avg") - F.col("slow_avg")
    directions = (
        with_range_window(minute_totals, max(fast, slow), compute_averages)
        .filter(F.abs(avg_diff) > _CROSSOVER_TOLERANCE * F.col("slow_avg"))
        .select("symbol", "timestamp", _direction(avg_diff), "fast_avg", "slow_avg")
    )
    with_previous = with_rows_window(
        directions, 1, lambda window: {"before": F.lag("direction").over(window)}
    )
    return with_previous.filter(F.col("direction") != F.col("before")).drop("before")


def find_band_breakouts(
    ticks: DataFrame, lookback: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Find minute closes more than ``num_std`` standard deviations from the mean of the previous ``lookback`` closes."""

    def compute_band(window: WindowSpec) -> dict[str, Column]:
        return {"band": summarize("close_price", window.rowsBetween(-lookback, -1))}

    with_band = with_rows_window(minute_closes(ticks), lookback, compute_band).select(
        "*", "band.*"
    )
    score = F.round(
        zscore(F.col("close_price"), F.col("avg_price"), F.col("std_price")), 6
    )
    breakouts = with_band.filter(
        (F.col("price_count") == lookback) & (F.abs(score) > num_std)
    )
    return breakouts.select(
        "symbol",
        "timestamp",
        _direction(score),
        "close_price",
        "avg_price",
        "std_price",
    )


def realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared minute log returns, per symbol and hour."""
    hour_start = bin_start(add_seconds("timestamp", -MINUTE), HOUR).alias("hour_start")
    log_return = F.col("log_return")
    hourly_groups = minute_returns(ticks).groupBy("symbol", hour_start)
    return hourly_groups.agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("max_abs_return"),
    )


def top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the ``top_n`` symbols with the largest absolute open-to-close return in each hour."""
    hourly_bars = ticks.groupBy(
        bin_start("timestamp", HOUR).alias("hour_start"), "symbol"
    ).agg(first_price().alias("open_price"), last_price().alias("close_price"))
    hourly_returns = hourly_bars.withColumn(
        "move", F.col("close_price") / F.col("open_price") - 1
    )
    ranked = top_n_per_key(
        hourly_returns, ["hour_start"], [F.abs("move").desc(), F.col("symbol")], top_n
    )
    return ranked.select(
        "hour_start", "rank", "symbol", "open_price", "close_price", "move"
    )


def find_stale_price_runs(
    ticks: DataFrame,
    min_ticks: int = 5,
    min_seconds: int = MINUTE,
    max_gap: int = MINUTE,
) -> DataFrame:
    """Find runs in which a symbol's price is unchanged for at least ``min_ticks`` and ``min_seconds``."""
    series = Series(
        ticks.withColumn("first_tick", F.struct(*TICK_ORDER)), ["symbol"], TICK_ORDER
    )
    is_stale = (F.col("length") >= min_ticks) & (
        F.col("end_time") >= add_seconds("start_time", min_seconds)
    )
    return find_runs(series, "price", max_gap, {"first_tick": F.min}, is_stale).select(
        F.col("first_tick.tick_id").alias("first_tick_id"),
        "symbol",
        "price",
        "start_time",
        "end_time",
        F.col("length").alias("ticks"),
    )


def forward_returns(
    ticks: DataFrame,
    baseline: int = 15 * MINUTE,
    horizon: int = 5 * MINUTE,
    tolerance: int = MINUTE,
) -> DataFrame:
    """Compute the mean forward log return and share of positive returns per z-score bucket (truncated, clamped to -3..3).

    A tick is scored against the last closed window of ``baseline`` seconds. Its outcome is the symbol's
    first tick from ``horizon`` to ``horizon + tolerance`` seconds later.
    """
    scorable = _with_baseline_and_outcome(ticks, baseline, horizon, tolerance).filter(
        F.col("std_price") > 0
    )
    bucket = F.greatest(
        F.lit(-3.0), F.least(F.lit(3.0), F.round(price_zscore(), 6))
    ).cast("int")
    return scorable.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("ticks"),
        F.avg(log_ratio(F.col("outcome_price"), F.col("price"))).alias("mean_return"),
        fraction_where(F.col("outcome_price") > F.col("price")).alias("up_share"),
    )


def _with_baseline_and_outcome(
    ticks: DataFrame, baseline: int, horizon: int, tolerance: int
) -> DataFrame:
    """Return the ticks that have an ``outcome_price``, with the statistics of the preceding window.

    To avoid a join, each window's inputs are unioned into one series for an as-of lookup: each tick as a
    probe row, each candidate outcome shifted back by the horizon, and the statistics as the last row.
    """
    is_outcome = F.col("is_outcome") == 1
    exploded = ticks.withColumn("is_outcome", F.explode(F.lit([0, 1])))
    shifted = exploded.withColumn(
        "at", add_seconds("timestamp", -horizon * F.col("is_outcome"))
    )
    earliest_probe_time = add_seconds("at", -tolerance * F.col("is_outcome"))
    window_starts = F.sequence(
        F.unix_micros(bin_start(earliest_probe_time, baseline)),
        F.unix_micros("at"),
        seconds_to_micros(baseline),
    )
    windowed = shifted.withColumn("start", F.explode(window_starts)).drop("timestamp")
    baseline_stats = window_stats(ticks, baseline).select(
        F.unix_micros("timestamp").alias("start"),
        "symbol",
        add_seconds("timestamp", baseline + tolerance).alias("at"),
        F.lit(1).alias("is_outcome"),
        F.lit(0).alias("tick_id"),
        F.col("avg_price").alias("mean"),
        F.col("std_price").alias("deviation"),
    )
    combined = windowed.unionByName(baseline_stats, allowMissingColumns=True)
    enriched = Series(
        combined, ["start", "symbol"], ["at", "is_outcome", "tick_id"], guide=windowed
    ).scan(
        after={
            "outcome_at": nearest(F.when(is_outcome, F.col("at"))),
            "outcome_price": nearest(F.when(is_outcome, F.col("price"))),
            "avg_price": nearest(F.col("mean")),
            "std_price": nearest(F.col("deviation")),
        }
    )
    return enriched.filter(
        ~is_outcome & (F.col("outcome_at") <= add_seconds("at", tolerance))
    )


def _direction(change: Column) -> Column:
    return F.when(change > 0, "up").otherwise("down").alias("direction")
