"""Additional streaming jobs on the live topics, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.models.base import LinearModel
from tickgauge.operators.codec import decode_rows
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.plans.workspace import Workspace
from tickgauge.sources.dataset import STATS, TICKS, ZSCORES, Dataset
from tickgauge.sources.schemas import DOCUMENT_FIELDS
from tickgauge.streaming import (
    alerts,
    bars,
    last_closed,
    live_tables,
    monitors,
    screening,
    waits,
)


def stream_zscore_last_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Score every live tick against the published statistics of its last closed windows.

    Those windows ended before the tick, so its score has no look-ahead. One row per tick and matching entry,
    written as soon as both have arrived.
    """
    data = Dataset(spark, folder)
    workspace = Workspace(spark, "last-closed")
    ticks_topic = data.topic(TICKS)
    stats_topic = data.topic(STATS)
    last_closed.start_last_closed_zscores(
        spark, ticks_topic, stats_topic, workspace.path("scores"), workspace.run
    )
    return workspace.read("scores")


def stream_dedup_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered ticks in the stream.

    Duplicate ticks bias window means and understate standard deviations. One row per distinct symbol,
    timestamp and price.
    """
    workspace = Workspace(spark, "dedup")
    monitors.start_dedup(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("ticks"),
        workspace.run,
    )
    return monitors.distinct_tick_log(workspace.path("ticks")).read(spark)


def stream_sliding_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Publish statistics over a five-minute window that slides every 30 seconds.

    Unlike a tumbling window, this baseline is never more than 30 seconds old. One row per symbol and closed
    window.
    """
    workspace = Workspace(spark, "sliding-stats")
    monitors.start_sliding_stats(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("stats"),
        workspace.run,
    )
    return workspace.read("stats")


def stream_feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each symbol's ticks and emit each session once it closes.

    A gap between a symbol's sessions is an outage of over a minute. One row per closed session, with
    its first and last timestamps and its tick count.
    """
    workspace = Workspace(spark, "sessions")
    monitors.start_sessions(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("sessions"),
        workspace.run,
    )
    return workspace.read("sessions")


def stream_ohlc_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each symbol's one-minute OHLC bar when the minute closes.

    Charts and return-based signals use bars rather than means. One row per symbol and closed minute with
    a valid tick.
    """
    workspace = Workspace(spark, "bars")
    bars.start_bars(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("bars"),
        workspace.run,
    )
    return workspace.read("bars")


def stream_cusum_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Use CUSUM to detect sustained drift in live prices that individual z-scores miss.

    The moving mean tracks a slow drift, which keeps z-scores small. One row per signal, with its direction
    and cumulative move.
    """
    workspace = Workspace(spark, "drifts")
    bars.start_drift_signals(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("signals"),
        workspace.run,
    )
    return workspace.read("signals")


def stream_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each symbol's latest price and its z-score against the cumulative statistics.

    Dashboards can read this small table instead of the topic. One row per symbol; a late tick updates the
    statistics but never overwrites a newer price.
    """
    workspace = Workspace(spark, "latest-prices")
    live_tables.start_latest_prices(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("prices"),
        workspace.run,
    )
    return live_tables.latest_price_table(workspace.path("prices")).read(spark)


def stream_open_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the statistics of each symbol's latest open windows.

    Statistics are published only when their window closes, which can take an hour. One row per symbol and label,
    with the running aggregates.
    """
    workspace = Workspace(spark, "open-windows")
    live_tables.start_open_windows(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("windows"),
        workspace.run,
    )
    return live_tables.open_window_table(workspace.path("windows")).read(spark)


def approx_feed_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly distinct counts of symbols and quotes in the live feed.

    A drop in symbols indicates poller outages, and far more ticks than quotes indicates duplicates. One row per
    hour; sketches keep the state at a fixed size.
    """
    workspace = Workspace(spark, "cardinality")
    live_tables.start_cardinality(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.path("hours"),
        workspace.run,
    )
    return live_tables.cardinality_table(workspace.path("hours")).read(spark)


def stream_zscore_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert when a z-score becomes extreme, and clear it when the score returns to normal.

    Alerts are raised at 3 and cleared only below 1; this hysteresis prevents flapping near the threshold.
    One row per state change of a symbol and label.
    """
    workspace = Workspace(spark, "alerts")
    alerts.start_alerts(
        spark,
        Dataset(spark, folder).topic(ZSCORES),
        workspace.path("alerts"),
        workspace.run,
    )
    return alerts.alert_log(workspace.path("alerts")).read(spark)


def zscore_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the z-score stream into a copy of the store, and mark each score as kept, inserted or updated.

    An append-only load keeps every version, so each reader must select the latest. This table has one row
    per timestamp, symbol and label, taken from the latest arrival.
    """
    data = Dataset(spark, folder)
    workspace = Workspace(spark, "score-upserts")
    table_path = workspace.path("scores")
    live_tables.import_scores(data.score_store(), table_path)
    live_tables.start_score_upserts(
        spark, data.topic(ZSCORES), table_path, workspace.run
    )
    change_type = (
        F.when(F.col("arrival").isNull(), "kept")
        .when(F.col("was_imported"), "updated")
        .otherwise("inserted")
    )
    return (
        live_tables.current_score_table(table_path)
        .read(spark)
        .select(*DOCUMENT_FIELDS, change_type.alias("change"))
    )


def stream_higher_lower_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the wait times from each live tick to its symbol's next higher and next lower quotes.

    Short waits in both directions indicate an active market; no move in either indicates a stale feed. One row per
    tick whose following minute is complete; a wait is null if no such quote occurred in that minute.
    """
    workspace = Workspace(spark, "waits")
    waits_topic = workspace.topic("waits")
    waits.start_waits(
        spark, Dataset(spark, folder).topic(TICKS), waits_topic, workspace.run
    )
    return decode_rows(waits_topic.read(spark), waits.MESSAGE_SCHEMA)


def stream_tick_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine live ticks classified as bad by a model trained on the reviewed archive.

    One bad tick distorts all six of its windows, so the statistics job should read only the ticks that pass. One row
    per valid tick, passed or ``held``, with its score.
    """
    data = Dataset(spark, folder)
    workspace = Workspace(spark, "screening")
    screening.train_screen(
        filter_valid_ticks(archive_to_ticks(data.archive())),
        data.verdicts(),
        workspace.path("model"),
    )
    model = LinearModel.load(spark, workspace.path("model"))
    passed_topic = workspace.topic("passed")
    screening.start_screening(
        spark,
        data.topic(TICKS),
        model,
        passed_topic,
        workspace.path("quarantine"),
        workspace.run,
    )
    quarantined = (
        screening.quarantine_log(workspace.path("quarantine"))
        .read(spark)
        .withColumn("held", F.lit(True))
    )
    return (
        decode_rows(passed_topic.read(spark), screening.SCREENED_SCHEMA)
        .withColumn("held", F.lit(False))
        .union(quarantined)
    )
