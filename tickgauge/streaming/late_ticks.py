"""Moving statistics that write late ticks to a side output instead of dropping them silently.

Spark's built-in watermark has no side output. This job therefore persists its open windows between batches
itself, and uses a single cutoff to decide both which ticks are aggregated and which are logged as late.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickgauge.functions.statistics import SUMMARY_FIELDS, merge_summaries
from tickgauge.functions.timebins import (
    MICROS_PER_SECOND,
    PANE_SECONDS,
    bin_end,
    explode_windows,
    add_seconds,
)
from tickgauge.operators.codec import decode_ticks
from tickgauge.operators.moving import WINDOW_KEY, window_stats
from tickgauge.scratch import cached
from tickgauge.sources.schemas import MESSAGE_ID
from tickgauge.sources.topics import Topic
from tickgauge.streaming.batches import BatchLog, BatchStateTable
from tickgauge.streaming.runner import Run, start_query

IsClosed = Callable[[Column | str], Column]

_WINDOW_SCHEMA = "timestamp timestamp, symbol string, window string, avg_price double, std_price double, price_count bigint"


def closed_window_log(path: str) -> BatchLog:
    """Return the log of closed-window statistics. Each window is published once."""
    return BatchLog(path, _WINDOW_SCHEMA)


def late_tick_log(path: str) -> BatchLog:
    """Return the log of late ticks, with one row per tick and missed window. ``delivery`` is the 1-based batch number."""
    return BatchLog(
        path,
        "msg_partition bigint, msg_offset bigint, window string, window_end timestamp, delivery int, "
        "symbol string, price double, timestamp timestamp",
    )


def start_stats_with_late_ticks(
    spark: SparkSession, ticks: Topic, stats_folder: str, late_folder: str, run: Run
) -> StreamingQuery:
    """After each batch, append the newly closed windows and the ticks that arrived after their window closed."""
    closed_windows = closed_window_log(stats_folder)
    late_ticks = late_tick_log(late_folder)
    # The latest tick's window is always open, so the maximum event time can be stored on the open-window rows.
    open_windows = BatchStateTable(
        f"{run.checkpoint}/open-windows", f"{_WINDOW_SCHEMA}, newest_micros bigint"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = open_windows.receive(batch_df.sparkSession, batch_id)
        with cached(batch_df) as batch_ticks:
            previous_max_micros, max_micros = _get_max_tick_micros(
                state_df, batch_ticks
            )
            was_closed, is_closed = (
                _make_closed_predicate(micros, run.lateness)
                for micros in (previous_max_micros, max_micros)
            )
            late_ticks.append(
                _find_late_ticks(batch_ticks, was_closed).withColumn(
                    "delivery", F.lit(batch_id + 1)
                ),
                batch_id,
            )
            with cached(
                _update_window_stats(state_df, batch_ticks, was_closed)
            ) as windows:
                closed_windows.append(windows.filter(is_closed("timestamp")), batch_id)
                still_open = windows.filter(~is_closed("timestamp"))
                open_windows.pass_on(
                    still_open.withColumn("newest_micros", F.lit(max_micros)), batch_id
                )

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        timestamped_ticks = decode_ticks(messages).filter(
            F.col("timestamp").isNotNull()
        )
        return timestamped_ticks.select(
            *MESSAGE_ID, "symbol", "price", "timestamp"
        ).writeStream.foreachBatch(process_batch)

    return start_query(spark, run, [ticks], build_writer)


def _get_max_tick_micros(
    state_df: DataFrame, ticks: DataFrame
) -> tuple[int | None, int | None]:
    """Return the maximum event time before this batch and the maximum including it, in microseconds."""
    timestamps = state_df.select("newest_micros").unionByName(
        ticks.select("timestamp"), allowMissingColumns=True
    )
    previous_max = F.max("newest_micros")
    return timestamps.agg(
        previous_max, F.greatest(previous_max, F.unix_micros(F.max("timestamp")))
    ).first()


def _make_closed_predicate(max_micros: int | None, lateness: int) -> IsClosed:
    """Return a predicate for window ends at least ``lateness`` seconds before ``max_micros`` (always false if None)."""
    if max_micros is None:
        return lambda _: F.lit(False)
    return (
        lambda window_end: F.unix_micros(window_end)
        <= max_micros - lateness * MICROS_PER_SECOND
    )


def _find_late_ticks(ticks: DataFrame, was_closed: IsClosed) -> DataFrame:
    """Return one row per tick and window that closed before it arrived. On-time ticks are never exploded."""
    late_ticks = ticks.filter(was_closed(bin_end("timestamp", PANE_SECONDS))).select(
        "*", explode_windows()
    )
    return late_ticks.withColumn(
        "window_end", bin_end("timestamp", F.col("seconds"))
    ).filter(was_closed("window_end"))


def _update_window_stats(
    state_df: DataFrame, ticks: DataFrame, was_closed: IsClosed
) -> DataFrame:
    """Merge the batch's ticks into the statistics of existing and new windows, skipping already closed windows."""
    panes = window_stats(ticks, PANE_SECONDS).select("*", explode_windows())
    windowed_panes = panes.withColumn(
        "timestamp", bin_end(add_seconds("timestamp", -PANE_SECONDS), F.col("seconds"))
    )
    partial_stats = state_df.unionByName(
        windowed_panes.filter(~was_closed("timestamp")), allowMissingColumns=True
    )
    merged = partial_stats.groupBy(*WINDOW_KEY).agg(
        merge_summaries(F.struct(*SUMMARY_FIELDS)).alias("summary")
    )
    return merged.select(*WINDOW_KEY, "summary.*")
