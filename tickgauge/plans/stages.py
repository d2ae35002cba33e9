"""The streaming stages from poller responses to stored scores, each run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.functions.json_fields import extract_raw_number
from tickgauge.operators.codec import decode_stats, decode_tick_text, decode_zscores
from tickgauge.plans.workspace import Workspace
from tickgauge.sources.dataset import STATS, TICKS, ZSCORES, Dataset
from tickgauge.sources.stores import FolderStore
from tickgauge.streaming import stages


def extract_ticks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert poller responses into timestamped tick messages, and return the published messages.

    This stage runs first because ticker responses have no reliable timestamp and are often errors. One row per
    published message, with its poll ID, three fields as strings, field count and raw JSON.
    """
    workspace = Workspace(spark, "extract")
    ticks_topic = workspace.topic("ticks")
    stages.start_extract(
        spark, Dataset(spark, folder).response_log(), ticks_topic, workspace.run
    )
    payload = F.col("msg_value").cast("string")
    return decode_tick_text(ticks_topic.read(spark)).select(
        F.col("msg_key").cast("long").alias("poll_id"),
        *(
            F.coalesce(extract_raw_number(payload, field), field).alias(field)
            for field in ("symbol", "price")
        ),
        "timestamp",
        F.size(F.array_distinct(F.json_object_keys(payload))).alias("field_count"),
        payload.alias("value"),
    )


def raw_tick_tail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three raw string fields of every tick message.

    Nothing is cast or filtered, so use this to inspect producer output when typed results look wrong. One row
    per message.
    """
    workspace = Workspace(spark, "tail")
    stages.start_tail(
        spark,
        Dataset(spark, folder).topic(TICKS),
        workspace.run,
        workspace.path("tail"),
    )
    return workspace.read("tail")


def moving_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tick stream's statistics for closed windows of all six sizes as flat messages.

    These are the baselines for scoring prices. One row per published message, with the window end, symbol,
    label, mean and standard deviation. The latest windows are still open and are not emitted.
    """
    workspace = Workspace(spark, "moving-stats")
    stats_topic = workspace.topic("stats")
    stages.start_moving_stats(
        spark, Dataset(spark, folder).topic(TICKS), stats_topic, workspace.run
    )
    return decode_stats(stats_topic.read(spark)).select(
        "timestamp", "symbol", "flat_entry.*"
    )


def stream_stats_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the same statistics as one packed message per symbol and window end.

    The z-score job joins with this layout. A message waits until all windows that end with it have closed, and
    lists them shortest first.
    """
    workspace = Workspace(spark, "packed-stats")
    stats_topic = workspace.topic("stats")
    stages.start_moving_stats(
        spark,
        Dataset(spark, folder).topic(TICKS),
        stats_topic,
        workspace.run,
        packed=True,
    )
    return decode_stats(stats_topic.read(spark)).select(
        "timestamp", "symbol", "windows"
    )


def zscore_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the z-scores of ticks that fall exactly on the end of published windows.

    One row per published message, with a timestamp, a symbol and a score for every matching pair of tick and
    statistics entry. A message is emitted once both topics have advanced 10 seconds past its timestamp.
    """
    data = Dataset(spark, folder)
    workspace = Workspace(spark, "zscores")
    zscores_topic = workspace.topic("zscores")
    stages.start_zscores(
        spark, data.topic(TICKS), data.topic(STATS), zscores_topic, workspace.run
    )
    return decode_zscores(zscores_topic.read(spark)).select(
        "timestamp", "symbol", "windows"
    )


def load_zscores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the z-score topic into an empty store, one document per window.

    Most reads target one window size, so the store is partitioned by label. One row per stored document; unknown
    labels are skipped, and duplicates are kept.
    """
    workspace = Workspace(spark, "load")
    store = FolderStore(workspace.path("store"))
    stages.start_load(
        spark, Dataset(spark, folder).topic(ZSCORES), store, workspace.run
    )
    return store.read(spark)


def end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four stages, from poller responses to stored z-score documents.

    Each stage reads only upstream output, which verifies that their message formats are compatible. One row
    per stored document.
    """
    return _run_all_stages(spark, folder, "exact_time")


def end_to_end_last_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four stages, scoring every tick against its last closed windows.

    Few ticks fall exactly on a window's end, so use this rule for alerting. One row per stored document.
    """
    return _run_all_stages(spark, folder, "last_closed")


def _run_all_stages(spark: SparkSession, folder: str, rule: stages.Rule) -> DataFrame:
    responses = Dataset(spark, folder).response_log()
    workspace = Workspace(spark, "all-stages")
    store = FolderStore(workspace.path("store"))
    topics = (
        workspace.topic("ticks"),
        workspace.topic("stats"),
        workspace.topic("zscores"),
    )
    stages.start_all_stages(spark, responses, *topics, store, workspace.run, rule)
    return store.read(spark)
