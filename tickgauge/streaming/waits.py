"""Compute the time from each live tick to the next higher and next lower quote for its symbol.

The per-key overhead of calling Python far exceeds the cost of processing a typical symbol's block. Symbols are
therefore hashed into buckets (the ``lane`` column), one per shuffle task, and grouped by bucket and block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickgauge.functions.timebins import MICROS_PER_SECOND, MINUTE
from tickgauge.operators.codec import TIMESTAMP_FORMAT_MICROS, decode_ticks
from tickgauge.operators.ingest import filter_valid_ticks
from tickgauge.session import task_count
from tickgauge.sources import files
from tickgauge.sources.topics import Topic
from tickgauge.streaming import blocks
from tickgauge.streaming.event_time import (
    EVENT_CLOCK_COLUMN,
    clamp_clock_for_pandas,
    with_watermark,
)
from tickgauge.streaming.runner import Run, start_publishing

_WAITS_SCHEMA = "higher_seconds double, lower_seconds double"
MESSAGE_SCHEMA = f"msg_partition bigint, msg_offset bigint, symbol string, timestamp timestamp, price double, {_WAITS_SCHEMA}"

_STATE_SCHEMA = "symbols array<string>, ticks binary"
_FIELDS = ("micros", "msg_partition", "msg_offset", "price")
# ``series`` is the index of the tick's symbol in the group's ``symbols`` array.
_TICK_DTYPE = np.dtype(
    [("series", "<i8"), *((name, blocks.TICK_DTYPE[name]) for name in _FIELDS)]
)


def start_waits(
    spark: SparkSession,
    ticks: Topic,
    waits: Topic,
    run: Run,
    horizon: int = MINUTE,
    block: int = 15 * MINUTE,
) -> StreamingQuery:
    """Publish a message for each valid tick once event time has advanced ``horizon`` plus ``lateness`` seconds past it.

    Each message contains the tick and the seconds until the first strictly later higher and lower prices. Either
    field is omitted if there is no match within the horizon. A task holds ``block`` seconds of one bucket's ticks at a time.
    """
    horizon_micros = horizon * MICROS_PER_SECOND
    num_buckets = _get_bucket_count(spark, run)
    # Offset each symbol by this stride so a block's symbols share one time axis without overlapping horizons.
    stride_micros = block * MICROS_PER_SECOND + 2 * horizon_micros

    def compute_block_waits(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        symbols, sorted_ticks = _merge_ticks_by_symbol(frames, *state.getOption or ())
        symbol_ids = sorted_ticks["series"]
        in_block = sorted_ticks["micros"] < key[1]
        horizon_end_ms = np.maximum(
            (sorted_ticks["micros"] + horizon_micros) // 1000, 1
        )
        is_final = horizon_end_ms < state.getCurrentWatermarkMs()
        if (is_pending := in_block & ~is_final).any():
            state.update(
                (
                    symbols.tolist(),
                    sorted_ticks[
                        ~is_final & np.isin(symbol_ids, symbol_ids[is_pending])
                    ].tobytes(),
                )
            )
            state.setTimeoutTimestamp(int(horizon_end_ms[is_pending].min()))
        else:
            state.remove()
        if (is_ready := in_block & is_final).any():
            shifted_times = sorted_ticks["micros"] + symbol_ids * stride_micros
            higher, lower = (
                _seconds_to_next_greater(
                    shifted_times, sign * sorted_ticks["price"], horizon_micros
                )[is_ready]
                for sign in (1, -1)
            )
            yield blocks.to_result_frame(
                symbols[symbol_ids[is_ready]],
                sorted_ticks[is_ready],
                higher_seconds=higher,
                lower_seconds=lower,
            )

    def build_waits(messages: DataFrame) -> DataFrame:
        block_ticks = blocks.assign_to_blocks(
            with_watermark(filter_valid_ticks(decode_ticks(messages)), run.lateness),
            block,
            -horizon,
            EVENT_CLOCK_COLUMN,
        )
        bucket = F.pmod(F.xxhash64("symbol"), F.lit(num_buckets)).alias("lane")
        bucketed_ticks = clamp_clock_for_pandas(
            block_ticks.select(bucket, *blocks.BLOCK_KEY, *_FIELDS, EVENT_CLOCK_COLUMN)
        )
        wait_times = bucketed_ticks.groupBy("lane", "block_end").applyInPandasWithState(
            compute_block_waits,
            f"{blocks.RESULT_SCHEMA}, {_WAITS_SCHEMA}",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return wait_times.withColumn("timestamp", F.timestamp_micros("micros")).drop(
            "micros"
        )

    return start_publishing(
        spark, run, [ticks], build_waits, waits, TIMESTAMP_FORMAT_MICROS
    )


def _get_bucket_count(spark: SparkSession, run: Run) -> int:
    """Return the bucket count. The bucket is part of the state key, so the initial count is persisted in the checkpoint."""
    path = f"{run.checkpoint}/lanes"
    if not files.exists(spark, path):
        files.create_text_atomically(spark, path, str(task_count(spark)))
    return int(files.read_text(spark, path))


def _merge_ticks_by_symbol(
    frames: Iterator[pd.DataFrame],
    symbols: Sequence[str] = (),
    serialized_ticks: bytes = b"",
) -> tuple[np.ndarray, np.ndarray]:
    """Merge incoming frames with the group's state. Return the symbols and all ticks sorted by ``series`` and time."""
    symbol_to_id = {symbol: idx for idx, symbol in enumerate(symbols)}
    indexed_frames = (
        frame.assign(
            series=[
                symbol_to_id.setdefault(symbol, len(symbol_to_id))
                for symbol in frame["symbol"].tolist()
            ]
        )
        for frame in filter(len, frames)
    )
    sorted_ticks = blocks.merge_and_sort_ticks(
        indexed_frames, serialized_ticks, _TICK_DTYPE, ("series", "micros")
    )
    return np.array(list(symbol_to_id), object), sorted_ticks


def _seconds_to_next_greater(
    times: np.ndarray, values: np.ndarray, horizon_micros: int
) -> np.ndarray:
    """Return the seconds from each tick to the first later one with a greater value, or NaN beyond ``horizon_micros``.

    ``times`` must be ascending. Uses binary lifting over a sparse table of range maxima to skip ranges of 2^k ticks
    with no greater value, longest first. Range length is bounded by the maximum number of ticks within any horizon.
    """
    next_idx = np.searchsorted(times, times, "right")
    lookahead_counts = (
        np.searchsorted(times, times + horizon_micros, "right") - next_idx
    )
    range_max = [np.r_[values, np.inf]]
    for level in range(int(lookahead_counts.max()).bit_length() - 1):
        range_max.append(
            np.maximum(
                range_max[-1],
                np.r_[range_max[-1][1 << level :], np.full(1 << level, np.inf)],
            )
        )
    for level in reversed(range(len(range_max))):
        next_idx += (range_max[level][next_idx] <= values) << level
    wait_micros = np.r_[times, times[-1] + horizon_micros + 1][next_idx] - times
    return np.where(
        wait_micros <= horizon_micros, wait_micros / MICROS_PER_SECOND, np.nan
    )
