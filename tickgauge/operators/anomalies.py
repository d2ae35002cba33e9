"""Reports on stored z-scores: alerts, episodes, incidents, rankings, calibration, drift and thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.functions.statistics import is_finite, fraction_where
from tickgauge.functions.timebins import (
    HOUR,
    LABELS,
    MINUTE,
    bin_start,
    time_id_sort_key,
    utc_date,
    window_label,
    window_seconds,
)
from tickgauge.operators.groups import top_n_per_key
from tickgauge.operators.runs import find_runs
from tickgauge.operators.series import Series
from tickgauge.scratch import materialize

SCORE_KEY = ("event_time", "symbol", "window")
SCORE_COLUMNS = tuple(f"z_{label}" for label in LABELS)

# Accuracy for percentile_approx: a threshold's relative rank error is at most 1 / accuracy.
_THRESHOLD_ACCURACY = 20_000


def get_keyed_documents(store: DataFrame) -> DataFrame:
    """Rename ``window_label`` to ``window`` and drop documents with a null event time, symbol or window label."""
    return store.withColumnRenamed("window_label", "window").filter(
        F.col("event_time").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("window").isNotNull()
    )


def get_latest_documents(store: DataFrame) -> DataFrame:
    """Deduplicate by event time, symbol and window label, keeping the most recently loaded score."""
    latest_score = F.max_by("zscore_price", time_id_sort_key("loaded_at", "doc_id"))
    return (
        get_keyed_documents(store)
        .groupBy(*SCORE_KEY)
        .agg(latest_score.alias("zscore_price"))
    )


def get_latest_scores(store: DataFrame) -> DataFrame:
    """Return the latest documents whose score is finite, without falling back to older finite scores."""
    return get_latest_documents(store).filter(is_finite(F.col("zscore_price")))


def pivot_scores(store: DataFrame) -> DataFrame:
    """Pivot the latest scores to one row per event time and symbol, with a column per window label (null if missing)."""
    grouped = (
        get_latest_scores(store)
        .filter(F.col("window").isin(*LABELS))
        .groupBy("event_time", "symbol")
    )
    return grouped.agg(
        *(
            F.max(F.when(F.col("window") == label, F.col("zscore_price"))).alias(name)
            for label, name in zip(LABELS, SCORE_COLUMNS, strict=True)
        )
    )


def multi_window_alerts(
    store: DataFrame, extreme: float = 3.0, min_windows: int = 2
) -> DataFrame:
    """Return the events whose score reaches ``extreme`` in the same direction in at least ``min_windows`` window sizes."""
    window_counts = pivot_scores(store).select(
        "event_time",
        "symbol",
        sum(
            F.when(F.col(name) >= extreme, 1).otherwise(0) for name in SCORE_COLUMNS
        ).alias("high_windows"),
        sum(
            F.when(F.col(name) <= -extreme, 1).otherwise(0) for name in SCORE_COLUMNS
        ).alias("low_windows"),
        *SCORE_COLUMNS,
    )
    return window_counts.filter(
        F.greatest("high_windows", "low_windows") >= min_windows
    )


def anomaly_episodes(
    store: DataFrame, extreme: float = 2.0, max_gap: int = MINUTE
) -> DataFrame:
    """Merge consecutive extreme scores of the same sign into episodes, per symbol and window label."""
    score = F.col("zscore_price")
    scores = get_latest_scores(store).select(
        *SCORE_KEY,
        F.when(score >= extreme, "high").when(score <= -extreme, "low").alias("side"),
        F.struct(-F.abs(score), "event_time", "zscore_price").alias("peak"),
    )
    series = Series(
        scores, ["symbol", "window"], ["event_time"], guide=get_keyed_documents(store)
    )
    return find_runs(
        series, "side", max_gap, {"peak": F.min}, F.col("side").isNotNull()
    ).select(
        "symbol",
        "window",
        "start_time",
        "end_time",
        "side",
        F.col("length").alias("scores"),
        F.col("peak.zscore_price").alias("peak_z"),
        F.col("peak.event_time").alias("peak_time"),
    )


def incidents(
    store: DataFrame, extreme: float = 3.0, max_gap: int = 2 * MINUTE
) -> DataFrame:
    """Sessionize each symbol's extreme scores into incidents, splitting on gaps longer than ``max_gap``.

    Scores are merged regardless of window label or sign: one price move can appear in up to six windows and then
    reverse, producing many episodes but one incident. ``longest_window`` is the longest window that detected it.
    """
    abs_score = F.abs("zscore_price")
    seconds = window_seconds("window")
    extremes = get_latest_scores(store).filter(
        (abs_score >= extreme) & seconds.isNotNull()
    )
    events = extremes.groupBy("event_time", "symbol").agg(
        F.count("*").alias("scores"),
        F.max(abs_score).alias("peak_abs_z"),
        F.max(seconds).alias("seconds"),
    )
    series = Series(
        materialize(events.withColumn("is_extreme", F.lit(True)), "extremes"),
        ["symbol"],
        ["event_time"],
    )
    aggregations = {"scores": F.sum, "peak_abs_z": F.max, "seconds": F.max}
    runs = find_runs(series, "is_extreme", max_gap, aggregations, keep=F.lit(True))
    longest_window = window_label("seconds").alias("longest_window")
    return runs.select(
        "symbol", "start_time", "end_time", "scores", "peak_abs_z", longest_window
    )


def top_anomalies(store: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` symbols by peak absolute score for each UTC date and window label."""
    abs_score_desc = F.abs("zscore_price").desc()
    scores = get_latest_scores(store).withColumn("event_date", utc_date("event_time"))
    peaks = top_n_per_key(
        scores,
        ["symbol", "event_date", "window"],
        [abs_score_desc, F.col("event_time")],
        1,
    )
    ranked = top_n_per_key(
        peaks, ["event_date", "window"], [abs_score_desc, F.col("symbol")], count
    )
    return ranked.select(
        "event_date", "window", "rank", "symbol", "event_time", "zscore_price"
    )


def calibration(store: DataFrame) -> DataFrame:
    """Compute score moments and tail fractions per window label and symbol, per window label, and overall."""
    score = F.col("zscore_price")
    level = (
        F.when(F.grouping("window") == 1, "all")
        .when(F.grouping("symbol") == 1, "window")
        .otherwise("symbol")
    )
    # Spark's rollup omits the grand total on empty input. An all-null row forces it without affecting the aggregates.
    null_row = store.sparkSession.range(1, numPartitions=1).drop("id")
    rollup = (
        get_latest_scores(store)
        .unionByName(null_row, allowMissingColumns=True)
        .rollup("window", "symbol")
    )
    metrics = rollup.agg(
        level.alias("level"),
        F.count(score).alias("scores"),
        F.avg(score).alias("mean_z"),
        F.zeroifnull(F.stddev_samp(score)).alias("std_z"),
        fraction_where(score == 0).alias("zero_share"),
        fraction_where(F.abs(score) >= 2).alias("beyond_2_share"),
        fraction_where(F.abs(score) >= 3).alias("beyond_3_share"),
    )
    report = metrics.filter((F.col("scores") > 0) | (F.col("level") == "all"))
    return report.select("level", *metrics.drop("level").columns)


def score_drift(store: DataFrame, outermost: int = 4) -> DataFrame:
    """Measure the drift of each hour's score distribution from the overall distribution for its window label.

    Scores are bucketed by whole standard deviations, up to ``outermost`` on either side. ``drift`` is the total
    variation distance: the fraction of the hour's scores that must change bucket for the distributions to match.
    """
    bucket = F.floor(
        F.greatest(F.least("zscore_price", F.lit(outermost)), F.lit(-outermost - 1))
    ).alias("bucket")
    histogram = (
        get_latest_scores(store)
        .groupBy("window", bin_start("event_time", HOUR).alias("hour_start"), bucket)
        .count()
    )

    def sum_counts_by(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("window", *keys))

    # Each window label has at most ten histogram rows per hour, regardless of the number of scores.
    fraction_diff = (
        F.col("count") / sum_counts_by("hour_start")
        - sum_counts_by("bucket") / sum_counts_by()
    )
    by_hour = histogram.withColumn(
        "surplus", F.greatest(fraction_diff, F.lit(0.0))
    ).groupBy("window", "hour_start")
    return by_hour.agg(F.sum("count").alias("scores"), F.sum("surplus").alias("drift"))


def alert_thresholds(
    store: DataFrame, per_mille: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Estimate a threshold per window label and target alert rate, with the exact count of absolute scores above it."""
    abs_scores = materialize(
        get_latest_scores(store).select("window", F.abs("zscore_price").alias("size")),
        "sizes",
    )
    quantiles = [1 - rate / 1000 for rate in per_mille]
    estimates = abs_scores.groupBy("window").agg(
        F.percentile_approx("size", quantiles, _THRESHOLD_ACCURACY).alias("threshold")
    )
    # Quantile sketches depend on merge order. Materialize the thresholds so that task retries see the same values.
    with_rates = estimates.withColumn("per_mille", F.lit(list(per_mille)))
    thresholds = materialize(
        with_rates.select("window", F.inline(F.arrays_zip("per_mille", "threshold"))),
        "thresholds",
    )
    grouped = abs_scores.join(thresholds, "window").groupBy(
        "window", "per_mille", "threshold"
    )
    counts = grouped.agg(
        F.count("*").alias("scores"),
        F.count_if(F.col("size") > F.col("threshold")).alias("alerts"),
    )
    return counts.select("window", "per_mille", "scores", "threshold", "alerts")
