"""Cross-symbol analytics: market-wide shocks and spreads against a benchmark symbol."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import log_ratio
from tickgauge.functions.timebins import HOUR
from tickgauge.operators.bars import minute_closes, minute_returns
from tickgauge.operators.baselines import with_trailing_summary
from tickgauge.scratch import materialize

MIN_RETURNS = 30

# A standard deviation at or below this value is rounding error, so the spread is treated as constant.
_SPREAD_TOLERANCE = 1e-9


def materialize_returns(ticks: DataFrame) -> DataFrame:
    """Compute minute returns from valid ticks and materialize them in the shared scratch directory for reuse."""
    return materialize(
        minute_returns(ticks).select("symbol", "timestamp", "log_return"), "returns"
    )


def summarize_returns(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute count, mean and standard deviation per symbol, excluding symbols with too few or constant returns."""
    stats = returns.groupBy("symbol").agg(
        F.count("*").alias("return_count"),
        F.avg("log_return").alias("mean"),
        F.stddev_samp("log_return").alias("deviation"),
        (F.min("log_return") < F.max("log_return")).alias("varies"),
    )
    return stats.filter((F.col("return_count") >= min_returns) & F.col("varies")).drop(
        "varies"
    )


def standardized(returns: DataFrame, stats: DataFrame) -> DataFrame:
    """Add each return's z-score as ``score``, keeping only symbols present in ``stats``."""
    z_score = (F.col("log_return") - F.col("mean")) / F.col("deviation")
    return returns.join(stats, "symbol").withColumn("score", z_score)


def detect_market_shocks(
    ticks: DataFrame,
    z_threshold: float = 2.0,
    min_symbols: int = 3,
    min_fraction: float = 0.25,
) -> DataFrame:
    """Count symbols with outlier returns per minute, and flag a shock when enough move in the same direction."""
    returns = materialize_returns(ticks)
    z_score = F.round("score", 6)
    by_minute = standardized(returns, summarize_returns(returns)).groupBy("timestamp")
    counts = by_minute.agg(
        F.count("*").alias("symbols"),
        F.count_if(z_score >= z_threshold).alias("up_symbols"),
        F.count_if(z_score <= -z_threshold).alias("down_symbols"),
    )
    num_movers = F.greatest("up_symbols", "down_symbols")
    return counts.withColumn(
        "is_shock",
        (num_movers >= min_symbols) & (num_movers >= min_fraction * F.col("symbols")),
    )


def score_benchmark_spreads(
    ticks: DataFrame, lookback: int = HOUR, min_spreads: int = 10
) -> DataFrame:
    """Compute each symbol's log price ratio to the symbol with the most ticks, and the ratio's trailing z-score."""
    closes = materialize(minute_closes(ticks), "closes")
    tick_counts = closes.groupBy("symbol").agg(F.sum("ticks").alias("ticks"))
    benchmark = F.lit(
        tick_counts.agg(
            F.min_by("symbol", F.struct(-F.col("ticks"), "symbol"))
        ).first()[0]
    ).cast("string")
    benchmark_closes = closes.filter(F.col("symbol") == benchmark).select(
        "timestamp", F.col("close_price").alias("lead_close")
    )
    spreads = (
        closes.filter(F.col("symbol") != benchmark)
        .join(benchmark_closes, "timestamp")
        .select(
            "symbol",
            "timestamp",
            log_ratio(F.col("close_price"), F.col("lead_close")).alias("spread"),
        )
    )
    stddev = F.col("std_price")
    z_score = F.when(
        stddev > _SPREAD_TOLERANCE, (F.col("spread") - F.col("avg_price")) / stddev
    ).otherwise(0.0)
    return with_trailing_summary(spreads, "spread", lookback).select(
        "symbol",
        "timestamp",
        benchmark.alias("lead_symbol"),
        "spread",
        F.when(F.col("price_count") >= min_spreads, z_score).alias("spread_z"),
    )
