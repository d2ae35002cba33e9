"""Streaming OHLC bars, and CUSUM drift signals computed from their close prices."""

from collections.abc import Iterator
from dataclasses import astuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickgauge.functions.timebins import MINUTE, bin_end
from tickgauge.operators import cusum
from tickgauge.operators.bars import with_epoch_seconds
from tickgauge.operators.codec import decode_ticks
from tickgauge.operators.ingest import filter_valid_ticks
from tickgauge.sources.schemas import ARRIVAL_ORDER
from tickgauge.sources.topics import FolderSource, Topic
from tickgauge.streaming.event_time import (
    EVENT_CLOCK_COLUMN,
    retain_until,
    with_watermark,
)
from tickgauge.streaming.runner import Run, start_query, to_folder


def closed_bars(ticks: DataFrame, lateness: int, seconds: int) -> DataFrame:
    """Aggregate valid ticks into OHLC bars, emitted once closed. Timestamp ties are broken by arrival order."""
    bar_end = bin_end("timestamp", seconds)
    sort_key = F.struct("timestamp", *ARRIVAL_ORDER)
    windows = retain_until(
        with_watermark(filter_valid_ticks(ticks), lateness), bar_end
    ).groupBy(EVENT_CLOCK_COLUMN, bar_end.alias("bar_end"), "symbol")
    bars = windows.agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.count("*").alias("ticks"),
    )
    return bars.drop(EVENT_CLOCK_COLUMN).withColumnRenamed("bar_end", "timestamp")


def start_bars(
    spark: SparkSession, ticks: Topic, folder: str, run: Run, seconds: int = MINUTE
) -> StreamingQuery:
    """Append each symbol's open, high, low and close over ``seconds`` to ``folder``, once the bar has closed."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        return to_folder(
            closed_bars(decode_ticks(messages), run.lateness, seconds), folder
        )

    return start_query(spark, run, [ticks], build_writer)


def start_drift_signals(
    spark: SparkSession,
    ticks: Topic,
    folder: str,
    run: Run,
    threshold: float = cusum.DEFAULT_THRESHOLD,
) -> list[StreamingQuery]:
    """Append a signal to ``folder`` when a symbol's cumulative one-minute rises or falls reach ``threshold``.

    The first query emits closed one-minute bars in event-time order, so even a hot symbol yields one row per minute.
    The second runs CUSUM over their close prices, keeping each symbol's sums in keyed state.
    """

    def update_cusum(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        cusum_state = cusum.CusumState(*state.getOption or ())
        signals = list(
            cusum_state.follow(pd.concat(frames).sort_values("second"), threshold)
        )
        state.update(astuple(cusum_state))
        if signals:
            yield pd.DataFrame(
                signals, columns=["symbol", "second", "close_price", "rise", "fall"]
            )

    def build_writer(bars: DataFrame) -> DataStreamWriter:
        steps = (
            with_epoch_seconds(bars)
            .groupBy("symbol")
            .applyInPandasWithState(
                update_cusum,
                cusum.STEP_SCHEMA,
                "close double, rise double, fall double",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return to_folder(cusum.steps_to_signals(steps), folder)

    closes_source = _Closes(f"{run.checkpoint}/closes")
    bars_query = start_bars(spark, ticks, closes_source.path, run.stage("bars"))
    return [
        bars_query,
        start_query(spark, run.stage("sums"), [closes_source], build_writer),
    ]


class _Closes(FolderSource):
    schema = "symbol string, timestamp timestamp, close_price double"
