"""Backtest z-score thresholds against reviewer verdicts to choose the alert window and threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import is_finite
from tickgauge.models.bad_ticks import build_tick_labels
from tickgauge.operators.zscores import score_against_last_closed

THRESHOLDS = (2.0, 3.0, 5.0, 10.0, 20.0)


def backtest_thresholds(
    ticks: DataFrame, verdicts: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute the precision and recall of bad print detection for each window and threshold.

    A tick triggers an alert when its absolute z-score against the last closed window is at least the threshold.
    Labelled ticks are scored against windows built from all valid ticks. Suspicious ticks are more likely to be
    reviewed, so ``precision`` is useful for comparing thresholds but overestimates precision on the full feed.
    """
    scores = score_against_last_closed(
        ticks.join(build_tick_labels(verdicts), "tick_id"), history=ticks
    )
    scores_by_threshold = scores.filter(is_finite(F.col("zscore_price"))).withColumn(
        "threshold", F.explode(F.lit([float(threshold) for threshold in thresholds]))
    )
    is_alert = F.round(F.abs("zscore_price"), 6) >= F.col("threshold")
    counts = scores_by_threshold.groupBy("window", "threshold").agg(
        F.count("*").alias("judged"),
        F.count_if("label").alias("bad"),
        F.count_if(is_alert).alias("alerts"),
        F.count_if(is_alert & F.col("label")).alias("caught"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("caught", "alerts"),
            "recall": F.try_divide("caught", "bad"),
        }
    )
