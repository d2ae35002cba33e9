"""Approximate price quantiles using mergeable sketches whose size does not grow with group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.timebins import DAY, HOUR, bin_end

PERIOD_SECONDS = {"1h": HOUR, "1d": DAY}
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def price_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute hourly and daily median and tail prices per symbol, with a rank error of at most ``ticks / accuracy``."""
    periods = F.array(
        *(
            F.struct(
                F.lit(period).alias("period"),
                bin_end("timestamp", seconds).alias("timestamp"),
            )
            for period, seconds in PERIOD_SECONDS.items()
        )
    )
    quantiles = F.percentile_approx("price", list(QUANTILES.values()), accuracy)
    groups = ticks.select("symbol", "price", F.inline(periods)).groupBy(
        "symbol", "period", "timestamp"
    )
    return groups.agg(
        F.count("*").alias("ticks"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES))
    )
