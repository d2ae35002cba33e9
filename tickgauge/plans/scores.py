"""Batch queries on the z-score store."""

from pyspark.sql import DataFrame, SparkSession

from tickgauge.operators import anomalies
from tickgauge.sources.dataset import Dataset


def multi_window_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """List the timestamps at which a price is extreme for several window sizes.

    A short window alone flags many prices; requiring several reduces false positives. One row per timestamp and
    symbol, with all six scores.
    """
    return anomalies.multi_window_alerts(Dataset(spark, folder).score_store())


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consecutive extreme scores into episodes with a start, end and peak.

    A sustained anomaly counts as one event rather than one per tick. One row per episode of a symbol and label.
    """
    return anomalies.anomaly_episodes(Dataset(spark, folder).score_store())


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a symbol's extreme scores across all window sizes into incidents, so each move is reviewed only once.

    One row per incident, with its time range, its peak and the longest window that detected it.
    """
    return anomalies.incidents(Dataset(spark, folder).score_store())


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten symbols with the most extreme scores per day and window size.

    Each symbol appears once, with its most extreme score, so one noisy feed cannot dominate the ranking. One row per
    date, label and rank.
    """
    return anomalies.top_anomalies(Dataset(spark, folder).score_store())


def zscore_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Check how well the stored z-scores are calibrated.

    A threshold of 3 is only meaningful if the scores' standard deviation is close to 1. One row per label and symbol,
    plus rollup rows per label and overall.
    """
    return anomalies.calibration(Dataset(spark, folder).score_store())


def zscore_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each hour's score distribution drifts from its label's baseline distribution.

    Drift suggests that the feed or market has changed and that thresholds need retuning. One row per label and hour;
    ``drift`` ranges from 0 to 1.
    """
    return anomalies.score_drift(Dataset(spark, folder).score_store())


def approx_alert_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the thresholds that give 1, 10 and 50 alerts per thousand scores.

    Scores have heavy tails, so thresholds from the normal distribution alert far too often. One row per label and
    rate.
    """
    return anomalies.alert_thresholds(Dataset(spark, folder).score_store())
