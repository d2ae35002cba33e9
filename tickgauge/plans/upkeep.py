"""Batch jobs that ingest, backfill, refresh, merge, replay and expire stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.jobs import cleanup, scores, stats, ticks
from tickgauge.operators.codec import decode_stats
from tickgauge.plans.workspace import Workspace
from tickgauge.sources.dataset import STATS, TICKS, Dataset
from tickgauge.sources.schemas import MESSAGE_ID


def parse_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the tick topic into a typed landing table.

    Decoding dominates the cost of reading the topic, so batch jobs should only do it once. Returns one row per
    message, with nulls for fields that cannot be parsed.
    """
    return ticks.land_ticks(
        spark,
        Dataset(spark, folder).topic(TICKS),
        Workspace(spark, "landing").path("ticks"),
    )


def tick_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate ticks and return the quarantined messages with their rejection reasons.

    The streaming jobs silently skip invalid ticks, and zero or negative prices distort their results. Returns one
    row per rejected message; the raw payload stays in the quarantine table for repair.
    """
    target = Workspace(spark, "validation").path("ticks")
    _, quarantine_df = ticks.validate_ticks(
        spark, Dataset(spark, folder).topic(TICKS), target
    )
    return quarantine_df.select(
        *MESSAGE_ID, "reason", F.length("msg_value").alias("payload_bytes")
    )


def tick_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the tick topic into a copy of the archive, skipping (symbol, time) keys that already exist.

    The topic overlaps the archive and contains duplicates, so a plain append would double-count ticks. Returns
    every row of the merged archive, with its ``origin``.
    """
    dataset = Dataset(spark, folder)
    table_path = Workspace(spark, "archive").path("ticks")
    ticks.import_archive(dataset.archive(), table_path)
    return ticks.merge_into_archive(spark, dataset.topic(TICKS), table_path)


def tick_archive_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a clean archive with normalized symbols and one price per symbol and time, and quarantine the rest.

    Otherwise, inconsistent symbols, duplicates and rejected ticks affect every downstream analysis. Returns one row
    per archived tick, with its ``outcome`` and the ID of the tick retained in its place.
    """
    dataset = Dataset(spark, folder)
    cleaned = cleanup.clean_archive(
        dataset.archive(), dataset.verdicts(), Workspace(spark, "cleanup").path("ticks")
    )
    return cleaned.select(
        "tick_id", "clean_symbol", "price", "event_time", "outcome", "kept_tick_id"
    )


def moving_stats_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store statistics for all six window sizes over the full archive.

    This gives historical data the same baselines that the stream computes for live data. Returns one row per symbol
    and non-empty window, including open windows.
    """
    return stats.backfill_stats(
        Dataset(spark, folder).archive(), Workspace(spark, "backfill").path("stats")
    )


def moving_stats_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the archive's statistics, update them incrementally from the tick topic, and return the changes.

    This picks up late-arriving ticks that the stream drops, without rescanning the archive. Returns one row per
    ``inserted`` or ``updated`` window.
    """
    dataset = Dataset(spark, folder)
    table_path = Workspace(spark, "refresh").path("stats")
    stats.backfill_stats(dataset.archive(), table_path)
    return stats.refresh_stats(spark, dataset.topic(TICKS), table_path)


def stats_repack(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the statistics topic as one current packed message per symbol and window end.

    The z-score job ignores flat messages and scores restated ones twice. After repacking, each window has only
    the entry that arrived last.
    """
    packed_topic = Workspace(spark, "repack").topic("stats")
    stats.repack_stats(spark, Dataset(spark, folder).topic(STATS), packed_topic)
    return decode_stats(packed_topic.read(spark)).select(
        "timestamp", "symbol", "windows"
    )


def stats_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive's statistics as packed messages for the z-score job.

    Use this to seed a new statistics topic or backfill after an outage. Returns one row per message: a symbol, a
    window end and the windows ending at that time.
    """
    packed_topic = Workspace(spark, "archived-stats").topic("stats")
    stats.publish_archived_stats(Dataset(spark, folder).archive(), packed_topic)
    return decode_stats(packed_topic.read(spark)).select(
        "timestamp", "symbol", "windows"
    )


def zscore_last_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Score every archived tick against the last closed window of each size, and store the scores.

    The scores have no look-ahead bias, so they are safe for backtesting. Returns one row per tick and window label
    whose preceding window is non-empty.
    """
    return scores.backfill_scores(
        Dataset(spark, folder).archive(), Workspace(spark, "scores").path("scores")
    )


def zscore_store_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the z-score topic from the stored documents.

    The store outlasts topic retention, so this lets a new consumer replay history. Returns one row per timestamp
    and symbol, with the message's JSON payload.
    """
    return scores.republish_scores(
        Dataset(spark, folder).score_store(),
        Workspace(spark, "replay").topic("zscores"),
    )


def zscore_store_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the store's expired documents into hourly summaries.

    The store grows by six documents per tick, and old ones are rarely read individually. Returns one row per
    expired hour, symbol and window label; unexpired documents are written to a new store.
    """
    ws = Workspace(spark, "retention")
    return scores.expire_scores(
        Dataset(spark, folder).score_store(), ws.path("summaries"), ws.path("store")
    )
