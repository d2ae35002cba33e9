"""Time-bucketed keyed state for operations on neighbouring ticks.

Ticks are keyed by symbol and time *block*, so a hot symbol's backlog is distributed over many tasks and a key's state
expires with its block. Ticks near a block boundary are also replicated to the adjacent block, where they provide
context but produce no output.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.timebins import bin_end, add_seconds

BLOCK_KEY = ["symbol", "block_end"]
RESULT_SCHEMA = "symbol string, msg_partition bigint, msg_offset bigint, micros bigint, price double"
# Record layout of a tick in tasks and in state. Timestamps are in microseconds.
_SORT_FIELDS = ("micros", "arrival", "msg_partition", "msg_offset")
TICK_DTYPE = np.dtype(
    [*((name, "<i8") for name in _SORT_FIELDS), ("price", "<f8"), ("is_own", "?")]
)


def assign_to_blocks(
    ticks: DataFrame, block_seconds: int, overlap_seconds: int, *extra_columns: str
) -> DataFrame:
    """Assign each tick to its own block and, if different, the block at its timestamp plus ``overlap_seconds``.

    The result has the ``BLOCK_KEY`` columns, the ``TICK_DTYPE`` fields and ``extra_columns``.
    """
    if abs(overlap_seconds) > block_seconds:
        raise ValueError("a block must be at least as long as the reach")
    block_ends = (
        F.unix_micros(bin_end(add_seconds("timestamp", shift), block_seconds))
        for shift in (0, overlap_seconds)
    )
    exploded = ticks.select(
        "*",
        F.posexplode(F.array_distinct(F.array(*block_ends))).alias("copy", "block_end"),
    )
    fields = {
        "micros": F.unix_micros("timestamp"),
        "arrival": F.unix_micros("msg_time"),
        "is_own": F.col("copy") == 0,
    }
    return exploded.withColumns(fields).select(
        *BLOCK_KEY, *TICK_DTYPE.names, *extra_columns
    )


def merge_and_sort_ticks(
    frames: Iterable[pd.DataFrame],
    state_bytes: bytes = b"",
    dtype: np.dtype = TICK_DTYPE,
    order: Sequence[str] = _SORT_FIELDS,
) -> np.ndarray:
    """Merge incoming ticks with those in a key's state and sort by ``order`` (default: event time, then arrival)."""
    incoming = (
        np.rec.fromarrays([frame[name].to_numpy() for name in dtype.names], dtype)
        for frame in frames
    )
    ticks = np.concatenate([np.frombuffer(state_bytes, dtype), *incoming], dtype=dtype)
    return ticks[np.lexsort([ticks[name] for name in reversed(order)])]


def to_result_frame(
    symbol: str | np.ndarray, ticks: np.ndarray, **results: np.ndarray
) -> pd.DataFrame:
    """Build a pandas DataFrame of ``RESULT_SCHEMA`` columns plus ``results``. ``symbol`` is a scalar or one per tick."""
    fields = {
        name: ticks[name] for name in ("msg_partition", "msg_offset", "micros", "price")
    }
    return pd.DataFrame({"symbol": symbol, **fields, **results})
