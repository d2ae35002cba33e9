"""Tests for the additional streaming jobs across multiple batches, with a restart before each batch."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tests.crashes import crash_after, remove_last_commit
from tests.feeds import (
    WINDOWS,
    write_topic_file,
    messages,
    make_scores_payload,
    make_stats_payload,
    tick,
)
from tickgauge.operators.codec import decode_zscores
from tickgauge.plans.definitions import load_sql_definitions
from tickgauge.session import MIN_SLICE_ROWS_SETTING, overridden
from tickgauge.sources.dataset import TICKS, Dataset
from tickgauge.sources.topics import FolderTopic
from tickgauge.streaming import (
    alerts,
    bars,
    last_closed,
    late_ticks,
    live_tables,
    monitors,
)
from tickgauge.streaming.batches import BatchLog, BatchStateTable


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def split_into_out_of_order_batches(folder, name):
    """Return a topic's messages as three batches that each span the whole feed, so they arrive far out of order."""
    return [
        pq.read_table(path)
        for path in sorted(Path(folder, f"{name}.parquet").iterdir())
    ]


def test_last_closed_join_matches_in_either_order_and_evicts_state(
    spark, tmp_path, topic, target, run
):
    stats = FolderTopic(str(tmp_path / "stats"))
    batches = [
        (
            [tick("A", 61, 5), tick("A", 95, 7)],
            [make_stats_payload("A", 60, ("1m", 1.0, 2.0))],
        ),
        ([tick("A", 119, 9)], [make_stats_payload("A", 90, ("30s", 3.0, 4.0))]),
        ([tick("A", 9000, 1)], [make_stats_payload("B", 9000, ("30s", 1.0, 1.0))]),
        ([tick("A", 62, 5)], []),
    ]
    for new_ticks, new_stats in batches:
        write_topic_file(topic, new_ticks)
        write_topic_file(stats, new_stats)
        query = last_closed.start_last_closed_zscores(
            spark, topic, stats, target, run, {"A": 3}
        )
    assert to_sorted_tuples(
        spark.read.parquet(target), "timestamp", "window", "zscore_price"
    ) == [
        (61, "1m", 2.0),
        (95, "1m", 3.0),
        (95, "30s", 1.0),
        (119, "1m", 4.0),
        (119, "30s", 1.5),
    ]
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal
        == 1 + last_closed.DEFAULT_SALTS
    )


def test_default_salting_spreads_new_hot_key_with_few_stats_state_rows(
    spark, tmp_path, topic, target, run
):
    stats = FolderTopic(str(tmp_path / "stats"))
    write_topic_file(
        stats, [make_stats_payload("A", 0, *((label, 1.0, 1.0) for label in WINDOWS))]
    )
    write_topic_file(topic, [tick("B", 0, 1)])
    query = last_closed.start_last_closed_zscores(spark, topic, stats, target, run)
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal
        == 1 + 12 * last_closed.DEFAULT_SALTS
    )
    write_topic_file(topic, [tick("A", 1, 2)] * 1000)
    last_closed.start_last_closed_zscores(spark, topic, stats, target, run)
    rows_per_task = spark.read.parquet(target).groupBy(F.input_file_name()).count()
    assert rows_per_task.agg(F.sum("count"), F.max("count") < 3500).first() == (
        6000,
        True,
    )


def test_ticks_and_stats_in_same_block_share_state_rows(
    spark, tmp_path, topic, target, run
):
    stats = FolderTopic(str(tmp_path / "stats"))
    write_topic_file(
        stats,
        [
            make_stats_payload("A", end, ("30s", float(end), 1.0))
            for end in range(0, 300, 30)
        ],
    )
    write_topic_file(topic, [tick("A", second, second) for second in range(300)])
    query = last_closed.start_last_closed_zscores(spark, topic, stats, target, run)
    assert to_sorted_tuples(
        spark.read.parquet(target), "timestamp", "zscore_price"
    ) == [(n, n % 30) for n in range(300)]
    assert (
        query.lastProgress.stateOperators[0].numRowsTotal
        == 2 * last_closed.DEFAULT_SALTS
    )


def test_pending_tick_uses_one_state_row_and_joins_later_stats(
    spark, tmp_path, topic, run
):
    stats = FolderTopic(str(tmp_path / "stats"))
    zscores = FolderTopic(str(tmp_path / "zscores"))
    early_stats = make_stats_payload("A", 0, ("30s", 1.0, 1.0), ("1m", 1.0, 2.0))
    batches = [
        ([tick("A", 1, 5), tick("A", 70, 5)], [early_stats, early_stats]),
        (
            [tick("B", 9000, 1)],
            [
                make_stats_payload("A", 0, ("1m", 1.0, 4.0)),
                make_stats_payload("B", 9000, ("1m", 1.0, 1.0)),
            ],
        ),
    ]
    state_row_counts = []
    for new_ticks, new_stats in batches:
        write_topic_file(topic, new_ticks)
        write_topic_file(stats, new_stats)
        query = last_closed.start_last_closed_messages(
            spark, topic, stats, zscores, run, {"*": 1}
        )
        state_row_counts.append(
            sorted(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
    published = to_sorted_tuples(
        decode_zscores(zscores.read(spark)), "timestamp", "windows"
    )
    assert published == [
        (1, [("1m", 1.0), ("1m", 2.0), ("1m", 2.0), ("30s", 4.0), ("30s", 4.0)])
    ]
    assert state_row_counts[0] == [1, 2]


def test_suggests_salts_only_for_hot_keys(spark, awkward_feed):
    assert (
        last_closed.suggest_salts(Dataset(spark, awkward_feed).envelopes(TICKS))["HOT"]
        > 4
    )
    uniform_messages = messages([tick(str(n % 50), 0, 1) for n in range(500)])
    assert last_closed.suggest_salts(spark.createDataFrame(uniform_messages)) == {}


def test_suggests_salts_only_for_skew_within_a_pane(spark):
    ticks = [tick("STEADY", 10 * n, 1) for n in range(300)] + [
        tick("FLOOD", 5, 1)
    ] * 200
    with overridden(spark, {MIN_SLICE_ROWS_SETTING: "10"}):
        assert last_closed.suggest_salts(
            spark.createDataFrame(messages(ticks))
        ).keys() == {"FLOOD"}


def test_dedup_compares_parsed_values_and_evicts_expired_state(
    spark, topic, target, run
):
    reformatted_duplicate = tick("A", 0, "1.0e0") | {
        "timestamp": "2025-03-09T01:00:00+01:00",
        "seq": 1,
    }
    batches = [
        [tick("A", 0, 1), tick(None, 0, "NaN")],
        [
            reformatted_duplicate,
            tick(None, 0, "NaN"),
            tick("A", 0, 2),
            tick("A", 60, 1),
        ],
    ]
    for payloads in batches:
        write_topic_file(topic, payloads)
        query = monitors.start_dedup(spark, topic, target, run)
    deduplicated_df = monitors.distinct_tick_log(target).read(spark)
    assert to_sorted_tuples(deduplicated_df) == [
        (None, 0, "NaN"),
        ("A", 0, 1.0),
        ("A", 0, 2.0),
        ("A", 60, 1.0),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_session_extends_across_batches_until_inactivity_gap(spark, topic, target, run):
    for seconds in ([0, 60], [120, 180.000001], [250]):
        write_topic_file(topic, [tick("A", second, None) for second in seconds])
        monitors.start_sessions(spark, topic, target, run)
    assert to_sorted_tuples(spark.read.parquet(target)) == [("A", 0, 120, 3)]


def test_older_window_does_not_overwrite_open_window(spark, topic, target, run):
    for payloads in ([tick(None, 31, 4), tick("B", 5, 1)], [tick(None, 29, 2)]):
        write_topic_file(topic, payloads)
        live_tables.start_open_windows(spark, topic, target, run)
    table = (
        live_tables.open_window_table(target)
        .read(spark)
        .filter(F.col("window").isin("30s", "1m"))
    )
    assert to_sorted_tuples(
        table, "symbol", "window", "timestamp", "avg_price", "price_count"
    ) == [
        (None, "1m", 60, 3.0, 2),
        (None, "30s", 60, 4.0, 1),
        ("B", "1m", 60, 1.0, 1),
        ("B", "30s", 30, 1.0, 1),
    ]


def test_redelivered_ticks_do_not_affect_distinct_counts(spark, topic, target, run):
    for payloads in (
        [tick("A", 1, 1), tick("B", 1, None)],
        [tick("A", 1, 1), tick("A", 2, 1)],
    ):
        write_topic_file(topic, payloads)
        live_tables.start_cardinality(spark, topic, target, run)
    assert to_sorted_tuples(
        live_tables.cardinality_table(target).read(spark).drop("event_date")
    ) == [(0, 4, 2, 3)]


def test_alert_persists_across_restarts_and_replays_until_cleared(
    spark, topic, target, run
):
    def start_job():
        alerts.start_alerts(spark, topic, target, run)

    batches = [
        [(20, -3.0), (10, 2.9)],
        [(30, 1.0)],
        [(40, 5.0), (5, 0.0)],
        [(60, 0.5), (50, 0.9), (50, 2.0), (70, 4.0)],
    ]
    for scores in batches:
        write_topic_file(
            topic,
            [
                make_scores_payload("A", second, ("1m", score))
                for second, score in scores
            ],
        )
        crash_after(BatchLog, "append", start_job)
        start_job()
    transitions = to_sorted_tuples(
        alerts.alert_log(target).read(spark), "timestamp", "action", "abs_z"
    )
    assert transitions == [(20, "raise", 3.0), (60, "clear", 0.5), (70, "raise", 4.0)]
    assert to_sorted_tuples(alerts.late_score_log(target).read(spark)) == [
        ("A", "1m", 5, 0.0)
    ]


@pytest.mark.parametrize("restart_between", [False, True])
def test_alerts_follow_event_time_order_regardless_of_batching(
    spark, topic, target, run, restart_between
):
    topic = replace(topic, options={"maxFilesPerTrigger": "1"})
    write_topic_file(topic, [make_scores_payload("A", 2, ("1m", 0.1))])
    if restart_between:
        alerts.start_alerts(spark, topic, target, run)
    write_topic_file(topic, [make_scores_payload("A", 1, ("1m", 9.0))])
    alerts.start_alerts(spark, topic, target, run)
    assert to_sorted_tuples(
        alerts.alert_log(target).read(spark), "timestamp", "action"
    ) == [(1, "raise"), (2, "clear")]


def test_live_alerts_buffer_out_of_order_scores_and_skip_idle_state_updates(
    spark, topic, target, run
):
    write_topic_file(
        topic, [make_scores_payload(f"IDLE{n}", -100, ("1m", 0.0)) for n in range(20)]
    )
    alerts.start_alerts(spark, topic, target, run)
    query = alerts.start_alerts(spark, topic, target, replace(run, drain=False))
    try:
        for symbol, second, expected in [
            ("A", 5, []),
            ("A", 3, []),
            ("B", 13.001, [("A", 3, "raise")]),
        ]:
            write_topic_file(topic, [make_scores_payload(symbol, second, ("1m", 4.0))])
            query.processAllAvailable()
            assert (
                to_sorted_tuples(
                    alerts.alert_log(target).read(spark),
                    "symbol",
                    "timestamp",
                    "action",
                )
                == expected
            )
    finally:
        query.stop()
    assert (
        max(
            state.numRowsUpdated
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        == 1
    )


def test_drift_accumulates_across_restarts_and_replays(spark, topic, target, run):
    def start_job():
        bars.start_drift_signals(spark, topic, target, run)

    for closes in (
        [(0, 1.0), (60, 1.003), (130, 1.004)],
        [(135, 1.006), (190, 1.002)],
        [(250, 1.0), (310, 9.0)],
    ):
        write_topic_file(topic, [tick("A", second, price) for second, price in closes])
        start_job()
        remove_last_commit(run.stage("sums"))
        start_job()
    signals = to_sorted_tuples(
        spark.read.parquet(target), "timestamp", "direction", "close_price", "drift"
    )
    assert signals == [(180, "up", 1.006, 0.005982), (300, "down", 1.0, 0.005982)]


def test_late_ticks_go_to_side_output_without_updating_published_windows(
    spark, tmp_path, topic, target, run
):
    def start_job():
        late_ticks.start_stats_with_late_ticks(
            spark, topic, target, str(tmp_path / "late"), run
        )

    write_topic_file(topic, [tick("A", 10, 1), tick("A", 40, 3)])
    start_job()
    write_topic_file(topic, [tick("A", 20, 8), tick("A", 70, 1)])
    crash_after(BatchStateTable, "pass_on", start_job)
    start_job()
    write_topic_file(topic, [tick(None, 59, None)])
    start_job()
    assert to_sorted_tuples(
        late_ticks.closed_window_log(target).read(spark),
        "timestamp",
        "window",
        "avg_price",
    ) == [
        (30, "30s", 1.0),
        (60, "1m", 4.0),
        (60, "30s", 3.0),
    ]
    late_df = late_ticks.late_tick_log(str(tmp_path / "late")).read(spark)
    assert to_sorted_tuples(
        late_df, "delivery", "window", "window_end", "timestamp"
    ) == [
        (2, "30s", 30, 20),
        (3, "1m", 60, 59),
        (3, "30s", 60, 59),
    ]
