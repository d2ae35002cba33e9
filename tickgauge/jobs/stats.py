"""Batch jobs to backfill, refresh and repack moving statistics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.functions.statistics import SUMMARY_FIELDS, merge_summaries
from tickgauge.functions.timebins import add_seconds, utc_date
from tickgauge.operators.codec import (
    TIMESTAMP_FORMAT_MICROS,
    decode_ticks,
    encode,
    stats_entries,
)
from tickgauge.operators.ingest import archive_to_ticks
from tickgauge.operators.moving import (
    WINDOW_KEY,
    get_latest_entries,
    moving_stats,
    pack_stats,
)
from tickgauge.sources.layers import TARGET_FILE_BYTES, LayeredTable
from tickgauge.sources.tables import clustered
from tickgauge.sources.topics import Topic
from tickgauge.streaming.batches import get_stream_id
from tickgauge.streaming.runner import Run, start_query


def stats_table(path: str) -> LayeredTable:
    """Return the statistics table, partitioned by window label and the UTC date of the ticks.

    Each window records the table versions in which it was created and last updated.
    """
    return LayeredTable(
        path,
        "timestamp timestamp, symbol string, window string, avg_price double, std_price double, "
        "price_count bigint, created_in bigint, changed_in bigint, event_date date",
        ("window", "event_date"),
        _merged,
    )


def backfill_stats(archive: DataFrame, table: str) -> DataFrame:
    """Compute statistics over the archive for all six window sizes, overwrite the table and return its rows."""
    target_table = stats_table(table)
    target_table.overwrite(
        clustered(
            _compute_window_stats(archive_to_ticks(archive), target_table),
            target_table.partitions,
        )
    )
    return target_table.read(archive.sparkSession).select(*WINDOW_KEY, *SUMMARY_FIELDS)


def refresh_stats(spark: SparkSession, ticks: Topic, table: str) -> DataFrame:
    """Merge new ticks, however late, into the statistics and return the changed windows with their ``change`` type.

    A checkpoint tracks the messages consumed since the last backfill, so only new ones are read. Their summaries
    are appended as partial aggregates, so the write reads neither the archive nor existing windows.
    """
    target_table = stats_table(table)
    start_version = target_table.version(spark)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_table.append(
            _compute_window_stats(batch_df, target_table),
            (get_stream_id(batch_df), batch_id),
        )

    run = Run(f"{table}/_refreshes/{start_version.overwritten_in}", drain=True)
    source_topic = replace(ticks, start="earliest")
    start_query(
        spark,
        run,
        [source_topic],
        lambda messages_df: decode_ticks(messages_df).writeStream.foreachBatch(
            append_batch
        ),
    )
    changed_df = target_table.read(spark, changed_since=start_version).filter(
        F.col("changed_in") > start_version.number
    )
    change_type = (
        F.when(F.col("created_in") > start_version.number, "inserted")
        .otherwise("updated")
        .alias("change")
    )
    return changed_df.select(*WINDOW_KEY, *SUMMARY_FIELDS, change_type)


def compact_stats(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact incremental refreshes of the statistics table to keep merge-on-read cheap."""
    stats_table(table).compact(spark, target_bytes)


def repack_stats(spark: SparkSession, stats: Topic, packed: Topic) -> None:
    """Republish flat, packed and restated statistics as one current packed message per symbol and window end."""
    packed.publish(
        encode(
            pack_stats(get_latest_entries(stats_entries(stats.read(spark)))),
            TIMESTAMP_FORMAT_MICROS,
        )
    )


def publish_archived_stats(archive: DataFrame, packed: Topic) -> None:
    """Publish the archive's statistics as packed messages, to seed a new topic or backfill after an outage."""
    packed.publish(encode(pack_stats(moving_stats(archive_to_ticks(archive)))))


def _compute_window_stats(ticks: DataFrame, table: LayeredTable) -> DataFrame:
    """Compute statistics for the table's next version. A window ending at midnight belongs to the previous day."""
    next_version = F.lit(table.version(ticks.sparkSession).number + 1)
    metadata_cols = {
        "created_in": next_version,
        "changed_in": next_version,
        "event_date": utc_date(add_seconds("timestamp", -1)),
    }
    return moving_stats(ticks).withColumns(metadata_cols)


def _merged(windows: DataFrame) -> DataFrame:
    merged_df = windows.groupBy(*WINDOW_KEY, "event_date").agg(
        merge_summaries(F.struct(*SUMMARY_FIELDS)).alias("summary"),
        F.min("created_in").alias("created_in"),
        F.max("changed_in").alias("changed_in"),
    )
    return merged_df.select("*", "summary.*").drop("summary")
