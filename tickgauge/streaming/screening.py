"""Quarantine likely bad ticks from the live feed, using a model trained on reviewed archive ticks.

Live ticks are scored without waiting for the next tick, so all features are backward-looking. They measure a price's
distance from both the previous price and the median of the last three, in absolute terms and relative to the symbol's
recent moves. Training and inference share the same feature function.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickgauge.functions.timebins import HOUR, MICROS_PER_SECOND, MINUTE
from tickgauge.models.bad_ticks import (
    BASIS_POINT,
    bad_tick_probability,
    fit_classifier,
    build_tick_labels,
)
from tickgauge.models.base import LinearModel
from tickgauge.operators.codec import TIMESTAMP_FORMAT_MICROS, decode_ticks, encode
from tickgauge.operators.groups import map_sorted_groups
from tickgauge.operators.ingest import filter_valid_ticks
from tickgauge.scratch import Scratch, cached
from tickgauge.sources.topics import Topic, initialize_topics
from tickgauge.streaming import blocks
from tickgauge.streaming.batches import BatchLog, get_load_id
from tickgauge.streaming.event_time import (
    EVENT_CLOCK_COLUMN,
    with_non_dropping_watermark,
)
from tickgauge.streaming.runner import Run, start_query

SCREENED_SCHEMA = "msg_partition bigint, msg_offset bigint, symbol string, timestamp timestamp, price double, score double"

_FEATURES = ("jump", "relative_jump")
_FEATURES_SCHEMA = ", ".join(
    [blocks.RESULT_SCHEMA, *(f"{name} double" for name in _FEATURES)]
)
# The feature lookback window is bounded by both tick count and age.
_CONTEXT_TICKS = 24
_CONTEXT_SECONDS = 10 * MINUTE
_BLOCK_SECONDS = 30 * MINUTE


def quarantine_log(path: str) -> BatchLog:
    """Return the log of quarantined ticks and their scores."""
    return BatchLog(path, SCREENED_SCHEMA)


def train_screen(
    ticks: DataFrame, verdicts: DataFrame, model_path: str, block: int = _BLOCK_SECONDS
) -> None:
    """Train and save a bad-tick classifier on all labeled archive ticks, using only backward-looking features."""

    def compute_block_features(
        key: tuple, frames: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        context = b""
        for frame in frames:
            sorted_ticks = blocks.merge_and_sort_ticks([frame], context)
            yield _compute_features(key[0], sorted_ticks)
            context = _serialize_context(sorted_ticks, 0)

    message_columns = {
        "msg_time": F.col("timestamp"),
        "msg_partition": F.lit(0),
        "msg_offset": F.col("tick_id"),
    }
    block_ticks = blocks.assign_to_blocks(
        ticks.withColumns(message_columns), block, _CONTEXT_SECONDS
    )
    features = map_sorted_groups(
        block_ticks,
        blocks.BLOCK_KEY,
        ["micros", "msg_offset"],
        compute_block_features,
        _FEATURES_SCHEMA,
    )
    training_data = features.withColumnRenamed("msg_offset", "tick_id").join(
        build_tick_labels(verdicts), "tick_id"
    )
    with Scratch() as scratch:
        model = fit_classifier(
            scratch.materialize(training_data, "examples"), _FEATURES
        )
    model.save(ticks.sparkSession, model_path)


def start_screening(
    spark: SparkSession,
    ticks: Topic,
    model: LinearModel,
    passed: Topic,
    quarantine: str,
    run: Run,
    hold_at: float = 0.5,
    block: int = _BLOCK_SECONDS,
    remember: int = HOUR,
) -> StreamingQuery:
    """Score valid ticks on arrival. Quarantine those scoring at least ``hold_at`` and publish the rest to ``passed``.

    Late ticks are never dropped. Each symbol's ``block`` keeps recent ticks in state until ``remember`` seconds
    after the block ends.
    """

    def compute_block_features(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            return state.remove()
        sorted_ticks = blocks.merge_and_sort_ticks(frames, *state.getOption or ())
        state.update((_serialize_context(sorted_ticks, run.lateness),))
        state.setTimeoutTimestamp(
            max(
                int(key[1]) // 1000 + remember * 1000, state.getCurrentWatermarkMs() + 1
            )
        )
        yield _compute_features(key[0], sorted_ticks)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as scored:
            quarantine_log(quarantine).append(
                scored.where(F.col("score") >= hold_at), batch_id
            )
            passed.publish(
                encode(scored.where(F.col("score") < hold_at), TIMESTAMP_FORMAT_MICROS),
                get_load_id(batch_df, batch_id),
            )

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        block_ticks = blocks.assign_to_blocks(
            with_non_dropping_watermark(filter_valid_ticks(decode_ticks(messages))),
            block,
            _CONTEXT_SECONDS,
            EVENT_CLOCK_COLUMN,
        )
        features = block_ticks.groupBy(*blocks.BLOCK_KEY).applyInPandasWithState(
            compute_block_features,
            _FEATURES_SCHEMA,
            "ticks binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        scored = features.select(
            "*",
            F.timestamp_micros("micros").alias("timestamp"),
            bad_tick_probability(model),
        )
        return scored.drop("micros", *_FEATURES).writeStream.foreachBatch(route_batch)

    initialize_topics(spark, passed)
    return start_query(spark, run, [ticks], build_writer)


def _serialize_context(sorted_ticks: np.ndarray, lateness: int) -> bytes:
    """Serialize the lookback context for future ticks, including those up to ``lateness`` seconds out of order."""
    cutoff_idx = np.searchsorted(
        sorted_ticks["micros"],
        sorted_ticks["micros"][-1] - lateness * MICROS_PER_SECOND,
        "right",
    )
    context = sorted_ticks[max(0, cutoff_idx - _CONTEXT_TICKS) :].copy()
    context["is_own"] = False
    return context.tobytes()


def _compute_features(symbol: str, sorted_ticks: np.ndarray) -> pd.DataFrame:
    """Compute features for all non-context ticks. A tick with no history has a jump of zero."""
    log_prices = np.log(sorted_ticks["price"])
    times = sorted_ticks["micros"]
    indices = np.arange(len(sorted_ticks))
    start_idx = np.maximum(
        np.searchsorted(times, times - _CONTEXT_SECONDS * MICROS_PER_SECOND),
        indices - _CONTEXT_TICKS,
    )
    lag_idx = np.maximum(indices - np.array([[1], [2], [3]]), start_idx)
    jump = np.minimum(
        np.abs(log_prices - log_prices[lag_idx[0]]),
        np.abs(log_prices - np.median(log_prices[lag_idx], axis=0)),
    )

    # Take the geometric mean of recent moves, including an extra 1 bp move so it is defined for constant prices.
    moves_bps = np.abs(np.diff(log_prices, prepend=log_prices[0])) / BASIS_POINT
    log_sums = np.cumsum(np.log(np.where(moves_bps > 0, moves_bps, 1)))
    move_counts = np.cumsum(moves_bps > 0)
    mean_move_bps = np.exp(
        (log_sums[lag_idx[0]] - log_sums[start_idx])
        / (move_counts[lag_idx[0]] - move_counts[start_idx] + 1)
    )
    is_output = sorted_ticks["is_own"]
    jump_bps = jump / BASIS_POINT
    return blocks.to_result_frame(
        symbol,
        sorted_ticks[is_output],
        jump=np.log1p(jump_bps)[is_output],
        relative_jump=np.log1p(jump_bps / mean_move_bps)[is_output],
    )
