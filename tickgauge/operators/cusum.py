"""Detect sustained price drifts with a two-sided CUSUM of minute returns (Page, 1954).

Each signal resets the sums, so a symbol's closes must be processed in order. They stream through a task in constant
memory, and there is at most one close per minute, so hot symbols do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.operators.bars import with_epoch_seconds, minute_closes
from tickgauge.operators.groups import map_sorted_groups

DEFAULT_THRESHOLD = 0.005
STEP_SCHEMA = (
    "symbol string, second bigint, close_price double, rise double, fall double"
)


@dataclass
class CusumState:
    """A symbol's last close and its upward and downward cumulative sums since the last signal."""

    close: float | None = None
    rise: float = 0.0
    fall: float = 0.0

    def follow(self, closes: pd.DataFrame, threshold: float) -> Iterator[tuple]:
        """Update the state from time-ordered closes, yielding a ``STEP_SCHEMA`` row for each signal."""
        for symbol, second, close in zip(
            *(closes[name].tolist() for name in ("symbol", "second", "close_price"))
        ):
            ratio = close / (self.close or close)
            log_return = (
                math.log(ratio)
                if 0 < ratio < math.inf
                else math.log(close) - math.log(self.close)
            )
            self.close, self.rise, self.fall = (
                close,
                max(0.0, self.rise + log_return),
                max(0.0, self.fall - log_return),
            )
            if self.rise >= threshold or self.fall >= threshold:
                yield symbol, second, close, self.rise, self.fall
                self.rise = self.fall = 0.0


def detect_cusum_moves(
    ticks: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the minutes at which a symbol's upward or downward cumulative sum reaches ``threshold``."""

    def detect_signals(
        _: tuple, frames: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        state = CusumState()
        return (pd.DataFrame(state.follow(frame, threshold)) for frame in frames)

    return steps_to_signals(
        map_sorted_groups(
            with_epoch_seconds(minute_closes(ticks)),
            ["symbol"],
            ["second"],
            detect_signals,
            STEP_SCHEMA,
        )
    )


def steps_to_signals(steps: DataFrame) -> DataFrame:
    """Convert ``STEP_SCHEMA`` rows to signals with a timestamp, a ``direction`` and the cumulative ``drift``."""
    direction = (
        F.when(F.col("rise") > F.col("fall"), "up").otherwise("down").alias("direction")
    )
    drift = F.greatest("rise", "fall").alias("drift")
    return steps.select(
        "symbol",
        F.timestamp_seconds("second").alias("timestamp"),
        direction,
        "close_price",
        drift,
    )
