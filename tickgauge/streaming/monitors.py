"""Append-only views of the live tick feed: deduplicated ticks, sliding windows and session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickgauge.functions.timebins import DAY, MINUTE, PANE_SECONDS, add_seconds
from tickgauge.operators.codec import decode_ticks
from tickgauge.sources.topics import Topic
from tickgauge.streaming.batches import BatchLog
from tickgauge.streaming.event_time import (
    EVENT_CLOCK_COLUMN,
    compute_sliding_stats,
    with_watermark,
)
from tickgauge.streaming.runner import Run, start_query, to_folder

# Spark drops sessions that end before 1970 even in the first batch, and clamping timestamps would merge them.
# The event clock is therefore shifted forward by exactly 2000 years, which is only visible in the reported watermark.
_SESSION_CLOCK_LEAD = 730_485 * DAY


def distinct_tick_log(path: str) -> BatchLog:
    """Return the log of deduplicated ticks."""
    return BatchLog(path, "symbol string, timestamp timestamp, price double")


def start_dedup(
    spark: SparkSession, ticks: Topic, folder: str, run: Run
) -> StreamingQuery:
    """Deduplicate ticks by symbol, timestamp and price, and append them to the ``distinct_tick_log``.

    Duplicates are detected regardless of message formatting or redelivery. ``dropDuplicates`` would shuffle all
    duplicates of a tick to one task, whereas an aggregation combines them before the shuffle. A tick is new if it
    was first seen in the current batch.
    """

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        # Adding zero turns -0.0 into 0.0; state keys are compared as bytes.
        decoded = decode_ticks(messages).select(
            "symbol", "timestamp", (F.col("price") + 0.0).alias("price")
        )
        watermarked = with_watermark(decoded, run.lateness).withColumn(
            "batch_time", F.current_timestamp()
        )
        deduplicated = watermarked.groupBy(EVENT_CLOCK_COLUMN, *decoded.columns).agg(
            F.min("batch_time").alias("first_seen")
        )
        new_ticks = deduplicated.filter(F.col("first_seen") == F.current_timestamp())
        return new_ticks.writeStream.outputMode("update").foreachBatch(
            distinct_tick_log(folder).append
        )

    return start_query(spark, run, [ticks], build_writer)


def start_sliding_stats(
    spark: SparkSession,
    ticks: Topic,
    folder: str,
    run: Run,
    length: int = 5 * MINUTE,
    slide: int = PANE_SECONDS,
) -> StreamingQuery:
    """Append the statistics of the last ``length`` seconds to ``folder``, every ``slide`` seconds."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        return to_folder(
            compute_sliding_stats(
                decode_ticks(messages), run.lateness, length, slide
            ).drop(EVENT_CLOCK_COLUMN),
            folder,
        )

    return start_query(spark, run, [ticks], build_writer)


def start_sessions(
    spark: SparkSession, ticks: Topic, folder: str, run: Run, max_gap: int = MINUTE
) -> StreamingQuery:
    """Sessionize ticks by symbol and append each session to ``folder`` after ``max_gap`` seconds of inactivity."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        shifted = decode_ticks(messages).withColumn(
            EVENT_CLOCK_COLUMN, add_seconds("timestamp", _SESSION_CLOCK_LEAD)
        )
        watermarked = shifted.withWatermark(
            EVENT_CLOCK_COLUMN, f"{run.lateness} seconds"
        )
        sessions = watermarked.groupBy(
            "symbol", F.session_window(EVENT_CLOCK_COLUMN, f"{max_gap} seconds")
        ).agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count("*").alias("ticks"),
        )
        return to_folder(sessions.drop("session_window"), folder)

    # Merge sessions within each partition first, so a hot symbol's ticks are not all shuffled to one task.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return start_query(spark, run, [ticks], build_writer, local_merge_conf)
