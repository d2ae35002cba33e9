"""Backtest a z-score mean-reversion strategy: go long on low scores, short on high scores, and exit on reversion.

To avoid look-ahead bias, scores use only windows that closed before their tick, and orders are filled at the next
close. Positions depend on all earlier closes, so each symbol's minute closes are streamed through one task in order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.timebins import LABELS, MINUTE, bin_end
from tickgauge.operators.bars import last_price
from tickgauge.operators.groups import map_sorted_groups
from tickgauge.operators.zscores import score_against_last_closed
from tickgauge.sources.layers import LayeredTable

_TRADE_SCHEMA = "symbol string, window string, sign int, entry bigint, entry_price double, exit bigint, exit_price double"


def ledger_table(path: str) -> LayeredTable:
    """Return the ledger table: one row per trade, partitioned by window label. Open trades have null exit columns."""
    return LayeredTable(
        path,
        "symbol string, window string, entry_time timestamp, side string, entry_price double, exit_time timestamp, "
        "exit_price double, net_return double",
        ("window",),
    )


def backtest_trades(
    ticks: DataFrame,
    ledger: str,
    enter_at: float = 2.0,
    leave_at: float = 0.0,
    fee: float = 0.002,
) -> DataFrame:
    """Backtest each symbol and window label, overwrite the table at ``ledger`` with the trades, and return it.

    A long position opens at a score of ``-enter_at`` or less and closes at ``-leave_at`` or more; short positions are
    symmetric. ``fee`` is the round-trip cost as a fraction of the entry price.
    """

    def simulate_trades(
        key: tuple, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        traders = {label: _Trader(enter_at, leave_at) for label in LABELS}
        for pdf in batches:
            yield pd.DataFrame(
                (*key, label, *trade)
                for label in LABELS
                for trade in traders[label].follow(pdf, label)
            )
        open_trades = [
            (*key, label, *trader.position)
            for label, trader in traders.items()
            if trader.position
        ]
        yield pd.DataFrame(open_trades).reindex(columns=range(7))

    trades = map_sorted_groups(
        _score_minute_closes(ticks),
        ["symbol"],
        ["second"],
        simulate_trades,
        _TRADE_SCHEMA,
    )
    ledger_columns = {
        "entry_time": F.timestamp_seconds("entry"),
        "exit_time": F.timestamp_seconds("exit"),
        "side": F.when(F.col("sign") > 0, "long").otherwise("short"),
        "net_return": F.col("sign") * (F.col("exit_price") / F.col("entry_price") - 1)
        - fee,
    }
    table = ledger_table(ledger)
    table.overwrite(trades.withColumns(ledger_columns))
    return table.read(ticks.sparkSession)


def _score_minute_closes(ticks: DataFrame) -> DataFrame:
    """Return each minute's end time as ``second``, its closing ``price``, and one z-score column per window label."""
    by_minute = ticks.groupBy(
        "symbol", F.unix_seconds(bin_end("timestamp", MINUTE)).alias("second")
    )
    closes = by_minute.agg(
        F.max("timestamp").alias("timestamp"), last_price().alias("price")
    )
    scores = closes.unionByName(
        score_against_last_closed(closes, ticks), allowMissingColumns=True
    )
    score_by_label = {
        label: F.max(F.when(F.col("window") == label, F.col("zscore_price")))
        for label in LABELS
    }
    rounded_scores = (
        F.round(F.zeroifnull(score), 6).alias(label)
        for label, score in score_by_label.items()
    )
    return scores.groupBy("symbol", "second").agg(
        F.max("price").alias("price"), *rounded_scores
    )


@dataclass
class _Trader:
    """Trading state for one symbol and window label.

    ``wanted`` is the target side: 1 long, -1 short, 0 flat. ``position`` is the open position as (side, time, price).
    """

    enter_at: float
    leave_at: float
    wanted: int = 0
    position: tuple[int, int, float] | None = None

    def follow(self, closes: pd.DataFrame, label: str) -> Iterator[tuple]:
        """At each close, fill any pending order and then update the target side. Yield each closed trade."""
        for second, price, score in zip(
            *(closes[name].tolist() for name in ("second", "price", label))
        ):
            if self.position and not self.wanted:
                yield *self.position, second, price
                self.position = None
            elif self.wanted and not self.position:
                self.position = self.wanted, second, price
            if not self.position:
                self.wanted = (score <= -self.enter_at) - (score >= self.enter_at)
            elif self.wanted * score >= -self.leave_at:
                self.wanted = 0
