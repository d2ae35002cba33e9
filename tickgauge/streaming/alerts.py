"""Z-score alerts with hysteresis: raised at an upper threshold and cleared only below a lower one.

Spark keeps state per (symbol, window) key: whether the alert is active, and the scores that are still within the
allowed lateness. A micro-batch only processes keys that receive new scores or whose event-time timeout fires.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickgauge.functions.statistics import is_finite
from tickgauge.functions.timebins import MICROS_PER_SECOND
from tickgauge.operators.codec import decode_zscore_documents
from tickgauge.operators.ingest import drop_null_keys
from tickgauge.scratch import cached
from tickgauge.sources.topics import Topic, without_rate_limit
from tickgauge.streaming.batches import BatchLog
from tickgauge.streaming.event_time import with_non_dropping_watermark
from tickgauge.streaming.runner import Run, start_query

_STATE_SCHEMA = "alerted boolean, forgotten bigint, decided bigint, scores binary"
_EVENT_SCHEMA = (
    "symbol string, window string, micros bigint, action string, abs_z double"
)
_SCORE_DTYPE = np.dtype([("micros", "<i8"), ("abs_z", "<f8")])
_MIN_TIMESTAMP_MICROS = -(2**62)


def alert_log(path: str) -> BatchLog:
    """Return the log of alert transitions, where ``action`` is ``raise`` or ``clear``."""
    return BatchLog(
        path,
        "symbol string, window string, timestamp timestamp, action string, abs_z double",
    )


def late_score_log(path: str) -> BatchLog:
    """Return the log of scores rejected as late, stored next to the ``alert_log`` at ``path``."""
    return BatchLog(
        f"{path.rstrip('/')}-late",
        "symbol string, window string, timestamp timestamp, abs_z double",
    )


def start_alerts(
    spark: SparkSession,
    zscores: Topic,
    folder: str,
    run: Run,
    raise_at: float = 3.0,
    clear_below: float = 1.0,
) -> StreamingQuery:
    """Process scores in event-time order per symbol and window, and append alert transitions to the ``alert_log``.

    A score is buffered until the stream is ``lateness`` seconds past it. In drain mode, the backlog is read as one
    batch and evaluated in full. A score goes to the ``late_score_log`` if it would invalidate a published transition,
    or if a newer score for its key has already been evicted from state.
    """
    if clear_below > raise_at:
        raise ValueError("clear_below must not exceed raise_at")
    rule = _Hysteresis(
        raise_at, clear_below, run.lateness * MICROS_PER_SECOND, run.drain
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        with cached(
            events.withColumn("timestamp", F.timestamp_micros("micros"))
        ) as cached_events:
            alert_log(folder).append(
                cached_events.where(F.col("action").isNotNull()), batch_id
            )
            late_score_log(folder).append(
                cached_events.where(F.col("action").isNull()), batch_id
            )

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        scores = drop_null_keys(decode_zscore_documents(messages)).where(
            is_finite(F.col("zscore_price"))
        )
        abs_scores = scores.select(
            "symbol", "window", "timestamp", F.abs("zscore_price").alias("abs_z")
        )
        watermarked = (
            with_non_dropping_watermark(abs_scores)
            .withColumn("micros", F.unix_micros("timestamp"))
            .drop("timestamp")
        )
        events = watermarked.groupBy("symbol", "window").applyInPandasWithState(
            rule.follow,
            _EVENT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        return events.writeStream.foreachBatch(write_batch)

    return start_query(
        spark,
        run,
        [without_rate_limit(zscores) if run.drain else zscores],
        build_writer,
    )


@dataclass(frozen=True)
class _Hysteresis:
    """Alert state machine for one key. Scores are ``_SCORE_DTYPE`` arrays, sorted and deduplicated by timestamp."""

    raise_at: float
    clear_below: float
    lateness: int
    decide_all: bool

    def follow(
        self, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Merge incoming scores into the key's state and emit new alert transitions and late scores.

        In the state, ``forgotten`` is the timestamp of the last evicted score, ``alerted`` is the alert status after
        that score, and ``decided`` is the timestamp up to which transitions have been published.
        """
        alerted, evicted_until, published_until, serialized_scores = (
            state.getOption
            or (False, _MIN_TIMESTAMP_MICROS, _MIN_TIMESTAMP_MICROS, b"")
        )
        buffered = np.frombuffer(serialized_scores, _SCORE_DTYPE)
        incoming = _max_score_per_timestamp(
            buffered[:0],
            *(
                _max_score_per_timestamp(
                    np.rec.fromarrays([f["micros"], f["abs_z"]], _SCORE_DTYPE)
                )
                for f in frames
            ),
        )
        published = self._changes(_scores_up_to(buffered, published_until), alerted)
        is_late = incoming["micros"] <= evicted_until
        for i in np.flatnonzero(~is_late & (incoming["micros"] <= published_until)):
            merged = _max_score_per_timestamp(buffered, incoming[[i]])
            is_late[i] = not published.keys() <= self._changes(merged, alerted).keys()
            buffered = buffered if is_late[i] else merged
        scores = _max_score_per_timestamp(buffered, incoming[~is_late])

        cutoff = (
            max([state.getCurrentWatermarkMs() * 1000, *scores["micros"][-1:].tolist()])
            - self.lateness
        )
        ready = (
            scores
            if self.decide_all
            else _scores_up_to(scores, max(cutoff, published_until))
        )
        expired = _scores_up_to(scores, cutoff)
        events = [
            (*transition, abs_z)
            for transition, abs_z in self._changes(ready, alerted).items()
            if transition not in published
        ]
        events += [
            (micros, None, abs_z) for micros, abs_z in incoming[is_late].tolist()
        ]

        alerted ^= len(self._changes(expired, alerted)) % 2 == 1
        state.update(
            (
                alerted,
                _latest_timestamp(expired, evicted_until),
                _latest_timestamp(ready, published_until),
                scores[len(expired) :].tobytes(),
            )
        )
        if len(ready) < len(scores):
            state.setTimeoutTimestamp(
                max(1, (int(scores["micros"][len(ready)]) + self.lateness) // 1000)
            )
        if events:
            yield pd.DataFrame(events, columns=["micros", "action", "abs_z"]).assign(
                symbol=key[0], window=key[1]
            )

    def _changes(
        self, scores: np.ndarray, alerted: bool
    ) -> dict[tuple[int, str], float]:
        """Map each transition's (timestamp, action) to its score. Scores between the two thresholds are ignored."""
        outside_deadband = scores[
            (scores["abs_z"] >= self.raise_at) | (scores["abs_z"] < self.clear_below)
        ]
        transitions = outside_deadband[
            np.diff(outside_deadband["abs_z"] >= self.raise_at, prepend=alerted)
        ].tolist()
        return {
            (micros, "raise" if abs_z >= self.raise_at else "clear"): abs_z
            for micros, abs_z in transitions
        }


def _max_score_per_timestamp(*arrays: np.ndarray) -> np.ndarray:
    """Return the maximum score for each timestamp, sorted by timestamp."""
    scores = np.concatenate(arrays, dtype=_SCORE_DTYPE)
    scores = scores[np.lexsort((-scores["abs_z"], scores["micros"]))]
    return scores[np.diff(scores["micros"], prepend=_MIN_TIMESTAMP_MICROS) != 0]


def _scores_up_to(scores: np.ndarray, micros: int) -> np.ndarray:
    return scores[scores["micros"] <= micros]


def _latest_timestamp(scores: np.ndarray, default: int) -> int:
    return int(scores["micros"].max(initial=default))
