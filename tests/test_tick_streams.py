"""Tests for streams that buffer ticks in state: wait times to the next higher or lower quote, and bad-tick screening."""

import numpy as np
import pandas as pd
import pytest

from tests import feeds
from tests.comparison import to_pandas, assert_same_rows, to_sorted_tuples, sql_frame
from tests.crashes import crash_after
from tests.feeds import write_topic_file, tick
from tickgauge.models.base import LinearModel
from tickgauge.operators.codec import decode_rows, decode_ticks
from tickgauge.plans import live
from tickgauge.session import overridden, task_count
from tickgauge.sources.schemas import MESSAGE_ID
from tickgauge.sources.topics import FolderTopic
from tickgauge.streaming import screening, waits


@pytest.fixture
def ticks(tmp_path):
    return FolderTopic(str(tmp_path / "ticks"))


@pytest.fixture
def published(tmp_path):
    return FolderTopic(str(tmp_path / "published"))


def test_waits_look_ahead_60_seconds_and_emit_after_70_across_restarts(
    spark, ticks, published, run
):
    def run_batch(*quotes):
        write_topic_file(ticks, [tick("A", second, price) for second, price in quotes])
        query = waits.start_waits(spark, ticks, published, run)
        rows = to_sorted_tuples(
            decode_rows(published.read(spark), waits.MESSAGE_SCHEMA).drop(
                *MESSAGE_ID, "symbol"
            )
        )
        return rows, query.lastProgress.stateOperators[0].numRowsTotal

    assert run_batch((-30, 5), (-30, 6), (30.000001, 1), (40, 9)) == ([], 2)
    assert run_batch((30.000001, 1), (40.001, 9)) == (
        [(-30, 5, None, None), (-30, 6, None, None)],
        1,
    )
    actual, num_state_rows = run_batch((100, 8), (9000, 1))
    assert actual[2:] == [
        *[(30.000001, 1, 9.999999, None)] * 2,
        (40, 9, None, 60),
        (40.001, 9, None, 59.999),
        (100, 8, None, None),
    ]
    assert num_state_rows == 1


def test_waits_preserve_64_bit_message_ids(spark, ticks, published, run):
    ticks.publish(
        spark.createDataFrame(
            feeds.messages([tick("A", 0, 1), *(tick(str(n), 99, 1) for n in range(40))])
        )
    )
    waits.start_waits(spark, ticks, published, run)
    expected = decode_ticks(ticks.read(spark)).where("symbol = 'A'").select(*MESSAGE_ID)
    assert_same_rows(
        decode_rows(published.read(spark), waits.MESSAGE_SCHEMA).select(*MESSAGE_ID),
        expected,
    )


def test_waits_bucket_symbols_into_state_keys_that_survive_partition_count_change(
    spark, ticks, published, run
):
    symbols = [f"S{i}" for i in range(20 * task_count(spark))]
    write_topic_file(ticks, [tick(symbol, 100, 2) for symbol in symbols])
    query = waits.start_waits(spark, ticks, published, run)
    assert query.lastProgress.stateOperators[0].numRowsTotal <= task_count(spark)

    write_topic_file(
        ticks,
        [*(tick(symbol, 105, 3) for symbol in reversed(symbols)), tick("LAST", 171, 1)],
    )
    with overridden(
        spark, {"spark.sql.shuffle.partitions": str(task_count(spark) + 3)}
    ):
        waits.start_waits(spark, ticks, published, run)
    actual = to_sorted_tuples(
        decode_rows(published.read(spark), waits.MESSAGE_SCHEMA).drop(*MESSAGE_ID)
    )
    assert actual == [(symbol, 100, 2, 5, None) for symbol in sorted(symbols)]


def test_waits_isolate_symbols_in_same_bucket(
    spark, ticks, published, run, monkeypatch
):
    monkeypatch.setattr(waits, "task_count", lambda _: 1)
    # Synthetic, nearly identical symbols, with ticks on the boundaries of a time block and its lookahead.
    symbols = sorted(["", "A", "a", "A ", "A\0", "A\0B", "\uff21"])
    quotes = [
        tick(symbol, second, n + 1)
        for n, symbol in enumerate(symbols)
        for second in (0, 899.999999, 959.999999)
    ]
    invalid_ticks = [
        None,
        tick(None, 1, 99),
        tick("A", 1, None),
        tick("A", 2, "NaN"),
        tick("A", 3, -1),
    ]
    write_topic_file(
        ticks,
        [*quotes, *invalid_ticks, *[tick("a", 930, 0.5)] * 2, tick("LAST", 990, 1)],
    )
    waits.start_waits(spark, ticks, published, run)
    assert to_sorted_tuples(
        decode_rows(published.read(spark), waits.MESSAGE_SCHEMA).drop(
            *MESSAGE_ID, "price"
        )
    ) == [
        (symbol, second, None, 30.000001 if symbol == "a" and second else None)
        for symbol in symbols
        for second in (0, 899.999999)
    ]


def test_screening_quarantines_most_spikes_and_few_normal_ticks(spark, sample_feed):
    valid_filter = (
        "symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0"
    )
    expected = sql_frame(
        "SELECT msg_partition, msg_offset, msg_time FROM {{live_ticks}} WHERE "
        + valid_filter,
        sample_feed,
    )
    actual = to_pandas(live.stream_tick_screening(spark, sample_feed)).merge(
        expected, "outer", validate="1:1"
    )
    assert (
        actual.notna().all(axis=None)
        and (actual["held"] == (actual["score"] >= 0.5)).all()
    )

    actual = actual.sort_values(["timestamp", "msg_time", *MESSAGE_ID])
    log_prices = np.log(actual["price"]).groupby(actual["symbol"])
    median_move = (
        log_prices.diff()
        .abs()
        .replace(0, np.nan)
        .groupby(actual["symbol"])
        .transform("median")
    )
    neighbor_diffs = pd.concat(
        [log_prices.diff(1) / median_move, log_prices.diff(-1) / median_move], axis=1
    )
    spikes = actual[
        (neighbor_diffs > 6).all(axis=1) | (neighbor_diffs < -6).all(axis=1)
    ]
    normal_ticks = actual[(neighbor_diffs.abs() <= 2).all(axis=1)]
    assert len(spikes) >= 30
    assert (
        spikes["score"].to_numpy()[:, None] > normal_ticks["score"].to_numpy()
    ).mean() >= 0.95
    assert spikes["held"].mean() > 0.7 and normal_ticks["held"].mean() < 0.01


def test_screening_restores_state_and_replays_idempotently(
    spark, tmp_path, ticks, published, run
):
    quarantine_path = str(tmp_path / "quarantine")

    def run_screening():
        screening.start_screening(
            spark,
            ticks,
            LinearModel(-9.0, {"relative_jump": 3.0}),
            published,
            quarantine_path,
            run,
        )

    write_topic_file(
        ticks,
        [tick("A", second, 100 + second % 3 / 100) for second in range(-200, 0, 5)],
    )
    run_screening()
    write_topic_file(
        ticks,
        [tick("A", 1, 150), tick("A", 2, 100), tick("A", -7, 100), tick("NEW", 1, 150)],
    )
    crash_after(FolderTopic, "publish", run_screening)
    run_screening()
    assert to_sorted_tuples(
        screening.quarantine_log(quarantine_path).read(spark), "symbol", "timestamp"
    ) == [("A", 1)]
    accepted_ticks = to_sorted_tuples(
        decode_ticks(published.read(spark)), "symbol", "timestamp"
    )
    assert len(accepted_ticks) == len(set(accepted_ticks)) == 43
