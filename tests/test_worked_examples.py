"""Boundary-case tests for queries, using a few synthetic rows with hand-computed results."""

from datetime import date
from math import exp

import pytest

from tests import feeds
from tests.comparison import to_sorted_tuples
from tests.feeds import NAN, timestamp_at, make_scores_payload, make_stats_payload, tick
from tickgauge.plans.catalog import QUERIES


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that builds tables from shorthand rows, runs a query and returns its sorted rows."""

    def run_query(
        name,
        *columns,
        archive=(),
        store=(),
        polls=(),
        ticks=(),
        stats=(),
        zscores=(),
        **table_overrides,
    ):
        topics = {
            "tick_messages": ticks,
            "stats_messages": stats,
            "zscore_messages": zscores,
        }
        tables = {
            topic: to_message_rows(payloads) for topic, payloads in topics.items()
        }
        tables["tick_history"] = [
            (n, symbol, price, when(time))
            for n, (symbol, time, price) in enumerate(archive)
        ]
        tables["zscore_store"] = [
            (n, when(time), *rest, timestamp_at(0))
            for n, (time, *rest) in enumerate(store)
        ]
        tables["ticker_responses"] = [
            (poll_id, poller_id, "A", timestamp_at(time), *rest)
            for poll_id, poller_id, time, *rest in polls
        ]
        return to_sorted_tuples(
            QUERIES[name](spark, feeds.write_feed(tmp_path, tables | table_overrides)),
            *columns,
        )

    return run_query


def to_message_rows(payloads):
    return [tuple(row.values()) for row in feeds.messages(payloads).to_pylist()]


def when(seconds):
    return None if seconds is None else timestamp_at(seconds)


def make_ticks(symbol, *times_and_prices):
    return [(symbol, time, price) for time, price in times_and_prices]


def make_minute_ticks(symbol, prices):
    return [(symbol, 60 * minute, price) for minute, price in enumerate(prices)]


def quote(price):
    return f'{{"symbol":"A","price":"{price}"}}'


def test_price_is_forward_filled_for_exactly_300_seconds(answer):
    archive = [*make_ticks("A", (0, 1), (0, 2), (10, NAN), (330.5, 3)), (None, 0, 1)]
    first_fill = [(grid_time, "A", 1, 2, grid_time) for grid_time in range(0, 301, 30)]
    second_fill = [
        (grid_time, "A", 3, 3, grid_time - 330.5) for grid_time in range(360, 631, 30)
    ]
    assert answer("price_grid_fill", archive=archive) == first_fill + second_fill


def test_time_weight_is_capped_at_60_seconds_and_spans_window_boundaries(answer):
    archive = [
        *make_ticks("A", (270, 9), (270, 1), (290, 4), (400, 2)),
        ("B", -1, 5),
        ("C", 240, 1),
    ]
    assert answer("time_weighted_stats", archive=archive) == [
        (0, "B", 1, 5, 0),
        (300, "A", 30, 2, 1.414214),
        (300, "B", 59, 5, 0),
        (300, "C", 60, 1, 0),
        (600, "A", 110, 2.909091, 0.995859),
    ]


def test_moving_averages_look_back_exactly_5_and_30_minutes(answer):
    archive = make_ticks("A", (0, 1), (300, 3), (360, 0.25), (600, 0.75), (1740, 5))
    actual = answer("moving_average_crossovers", archive=archive)
    assert actual == [("A", 660, "down", 0.5, 1.25), ("A", 1800, "up", 5, 2)]


def test_breakout_requires_twenty_non_constant_closes_and_over_two_stddevs(answer):
    baseline = [13, 7, 10.5, 10.5, 9.5, 9.5] + [10] * 14
    closes = {"ON": [*baseline, 12], "UP": [*baseline, 12.001], "DOWN": baseline}
    closes |= {"FLAT": [1] * 20 + [9], "FEW": [*baseline[:19], 99]}
    archive = [row for item in closes.items() for row in make_minute_ticks(*item)] + [
        ("DOWN", 90_000, 7.999)
    ]
    assert answer("price_band_breakouts", archive=archive) == [
        ("DOWN", 90_060, "down", 7.999, 10, 1),
        ("UP", 1260, "up", 12.001, 10, 1),
    ]


def test_returns_span_midnight_but_not_gaps(answer):
    archive = make_ticks(
        "A", (-61, 1), (-1, exp(0.3)), (0, exp(0.7)), (60, exp(0.4)), (180, 9)
    )
    assert answer("realized_volatility", archive=archive) == [
        ("A", -3600, 1, 0.3, 0.3),
        ("A", 0, 2, 0.5, 0.4),
    ]


def test_top_movers_break_ties_by_symbol_and_are_limited_to_ten(answer):
    flat_ticks = [(symbol, 5, 1) for symbol in "abcdefghi"]
    archive = [
        *make_ticks("Z", (0, 2), (3599.999, 1), (3600, 7)),
        *make_ticks("Y", (0, 2), (0, 3)),
        *flat_ticks,
    ]
    assert answer(
        "top_movers", "hour_start", "rank", "symbol", "move", archive=archive
    ) == [
        (0, 1, "Y", 0.5),
        (0, 2, "Z", -0.5),
        *((0, rank, symbol, 0) for rank, symbol in enumerate("abcdefgh", 3)),
        (3600, 1, "Z", 0),
    ]


def test_frozen_run_requires_five_ticks_spanning_60_seconds_with_no_gap_over_60(answer):
    times = {"A": [0, 15, 30, 45, 60], "B": [-120, -60, 0, 60, 120, 180.001]}
    times |= {"C": [0, 1, 2, 3, 59.999], "D": [0, 1, 2, 60]}
    archive = [
        (symbol, time, 1)
        for symbol, symbol_times in times.items()
        for time in symbol_times
    ] + [("A", 20, NAN)]
    assert answer("frozen_price_runs", archive=archive) == [
        (0, "A", 1, 0, 60, 5),
        (5, "B", 1, -120, 120, 5),
    ]


def test_forward_return_uses_price_300_to_360_seconds_ahead(answer):
    archive = make_ticks(
        "A",
        (-3, 9),
        (-2, 10),
        (-1, 11),
        (0, 12),
        (300, 17),
        (660, 8.5),
        (959.999, 1),
        (1020.001, 1),
    )
    assert answer("zscore_forward_returns", archive=archive) == [
        (2, 1, 0.348307, 1),
        (3, 1, -0.693147, 0),
    ]


def test_market_shock_requires_three_symbols_with_thirty_returns(answer):
    jump = [1] * 10 + [2] * 21
    closes = {
        "A": jump,
        "B": jump,
        "C": jump,
        "D": [2] * 20 + [1] * 11,
        "FEW": jump[:30],
        "FLAT": [1] * 31,
    }
    actual = answer(
        "market_wide_shocks",
        archive=[row for item in closes.items() for row in make_minute_ticks(*item)],
    )
    expected_jumps = {660: (3, 0, True), 1260: (0, 1, False)}
    assert actual == [
        (end, 4, *expected_jumps.get(end, (0, 0, False)))
        for end in range(120, 1861, 60)
    ]


def test_spread_zscore_requires_ten_prior_spreads_within_60_minutes(answer):
    spreads = make_minute_ticks("A", map(exp, [1.5, -1.5] * 2 + [0] * 6)) + make_ticks(
        "A", (3600, exp(2)), (3720, exp(3))
    )
    actual = answer(
        "lead_spread_zscore", archive=spreads + make_minute_ticks("LEAD", [1] * 63)
    )
    assert actual[9:] == [
        ("A", 600, "LEAD", 0, None),
        ("A", 3660, "LEAD", 2, 2),
        ("A", 3780, "LEAD", 3, None),
    ]


def test_trailing_baseline_includes_start_and_excludes_current_timestamp(answer):
    assert answer(
        "trailing_zscore",
        archive=make_ticks("A", (0, 1), (0, 3), (300, 5), (300.000001, 7)),
    ) == [
        (0, "A", 0, None, 0, 0),
        (1, "A", 0, None, 0, 0),
        (2, "A", 2, 2, 1.414214, 2.12132),
        (3, "A", 1, 5, 0, 0),
    ]


def test_half_life_is_one_when_deviation_halves_each_minute(answer):
    decaying_prices = [exp(2 + 8 / 2**minute) for minute in range(31)]
    archive = (
        make_minute_ticks("A", decaying_prices)
        + make_minute_ticks("B", [1, exp(1)] * 16)
        + make_minute_ticks("FEW", decaying_prices[:30])
    )
    assert answer("mean_reversion_fit", archive=archive) == [
        ("A", 30, -0.5, 1, 1),
        ("B", 31, -2, 1, None),
    ]


def test_alert_backtest_uses_inclusive_threshold_and_latest_non_null_verdict(answer):
    archive = make_ticks("A", (-3, 9), (-2, 10), (-1, 11), (0, 13), (1, 12), (2, 10))
    verdicts = [(3, True), (4, True), (4, False), (4, None), (5, True)]
    actual = answer(
        "alert_backtest",
        archive=archive,
        tick_reviews=[(n, *v, timestamp_at(n)) for n, v in enumerate(verdicts)],
    )
    assert [row[1:] for row in actual if row[0] == "1h"][:3] == [
        (2, 3, 2, 2, 1, 0.5, 0.5),
        (3, 3, 2, 1, 1, 1, 0.5),
        (5, 3, 2, 0, 0, None, 0),
    ]


def test_quality_issues_are_counted_per_utc_day(answer):
    archive = (
        make_ticks("A", (-1, 1), (0, 1), (0, 1), (0, 2), (0, NAN), (5, None), (6, 0))
        + [(None, None, 1)] * 2
    )
    assert answer("archive_quality", archive=archive) == [
        (None, None, 2, 0, 0, 0, 0),
        ("A", date(2025, 3, 8), 1, 0, 0, 0, 0),
        ("A", date(2025, 3, 9), 6, 1, 2, 1, 1),
    ]


def test_canonical_spelling_is_chosen_by_frequency_then_sort_order(answer):
    archive = [
        (symbol, time, 1)
        for time, symbol in enumerate(["AB", "AB", " ab", "ＡB", "c", "C", None])
    ]
    assert answer("symbol_spellings", archive=archive) == [
        (" ab", "AB", 1, 0.25, 2, 2),
        ("c", "C", 1, 0.5, 4, 4),
        ("ＡB", "AB", 1, 0.25, 3, 3),
    ]


def test_cleanup_assigns_first_matching_rejection_reason(answer):
    archive = [
        ("ａb ", 0, 1),
        ("AB", 0, 1),
        ("ab", 0, 2),
        ("AB", 0, 2),
        ("AB", 0, 3),
        (" ", None, 1),
        ("é", None, 0),
    ]
    archive += [("AB", 0, NAN), ("AB", 0, None), ("AB", 1, 1)]
    verdicts = [
        (0, 1, True, timestamp_at(0)),
        (1, 1, None, timestamp_at(1)),
        (2, 2, True, timestamp_at(0)),
        (3, 2, False, timestamp_at(0)),
    ]
    actual = answer("tick_archive_cleanup", archive=archive, tick_reviews=verdicts)
    assert [(symbol, *decision) for _, symbol, _, _, *decision in actual] == [
        *[("AB", "judged_bad", None)] * 2,
        ("AB", "kept", 2),
        ("AB", "repeat", 2),
        ("AB", "conflict", 2),
        (None, "no_symbol", None),
        ("é", "no_time", None),
        *[("AB", "bad_price", None)] * 2,
        ("AB", "kept", 9),
    ]


def test_trade_signal_is_filled_at_next_close(answer):
    archive = make_ticks("A", (-3, 9), (-2, 10), (-1, 11)) + make_minute_ticks(
        "A", [8.1, 8, 5, 9.9, 10, 12, 20, 10.1]
    )
    assert [
        row[2:]
        for row in answer("zscore_trade_backtest", archive=archive)
        if row[1] == "1h"
    ] == [
        (180, "long", 5, 360, 12, 1.398),
        (420, "short", 20, None, None, None),
    ]


def test_asof_join_uses_latest_stats_at_or_before_tick(answer):
    stats = [
        make_stats_payload("A", end, ("30s", *mean_and_std))
        for end, *mean_and_std in [(30, 1, 1), (30, 2, 2), (60, 0, 0)]
    ]
    ticks = [tick("A", second, 6) for second in (29.999, 30, 9000)] + [tick("a", 30, 6)]
    actual = answer(
        "zscore_asof_published",
        "timestamp",
        "stats_timestamp",
        "zscore_price",
        ticks=ticks,
        stats=stats,
    )
    assert actual == [(30, 30, 2), (9000, 60, 0)]


def test_zscore_join_requires_exact_timestamp_and_symbol(answer):
    flat_payload = {
        "timestamp": timestamp_at(60).isoformat(),
        "symbol": "A",
        "window": "30s",
        "avg_price": 2,
        "std_price": "NaN",
    }
    stats = [make_stats_payload("A", 60, ("1m", 2, 2), ("2h", 2, 2)), flat_payload]
    ticks = [tick("A", 60, 6), tick("A", 60.000001, 6), tick("a", 60, 6)]
    assert answer(
        "zscore_rows", "window", "zscore_price", ticks=ticks, stats=stats
    ) == [("1m", 2), ("30s", "NaN")]


def test_means_reconcile_within_one_basis_point(answer):
    ticks = [
        tick("A", 0, 10_000),
        tick("B", 29.999, 10_000),
        tick("C", 0, "NaN"),
        tick("D", 30, 1),
    ]
    stats = [
        make_stats_payload(symbol, 30, ("30s", mean, 0))
        for symbol, mean in zip("ABCD", [10_001, 10_001.01, "NaN", 1])
    ]
    actual = answer(
        "stats_reconciliation",
        "window",
        "symbol",
        "timestamp",
        "status",
        ticks=ticks,
        stats=stats,
    )
    assert [row[3] for row in actual if row[0] == "30s"] == [
        "agrees",
        "differs",
        "differs",
        "unexpected",
        "unpublished",
    ]


def test_outage_requires_three_unpublished_windows(answer):
    ticks = [tick("A", second, 1) for second in (-30, 0, 30, 31, 60, 90, 120)]
    stats = [
        make_stats_payload("A", 90, ("30s", 1, 0)),
        make_stats_payload("A", 0, ("1m", 1, 0)),
    ]
    assert answer("stats_outages", ticks=ticks, stats=stats) == [("A", -30, 60, 3, 4)]


def test_match_rate_counts_each_tick_once_per_join_rule(answer):
    ticks = [tick("A", second, 1) for second in (59.999, 60, 60, 89.999, 90)] + [
        tick(None, 60, 1)
    ]
    actual = answer(
        "join_match_rate",
        ticks=ticks,
        stats=[make_stats_payload("A", 60, ("30s", 1, 0), ("1m", 1, 0))] * 2,
    )
    match_counts = {"30s": (2, 3), "1m": (2, 4)}
    assert actual == [
        ("A", label, 5, *match_counts.get(label, (0, 0)))
        for label in sorted(feeds.WINDOWS)
    ]


def test_documents_reconcile_one_to_one_including_null_and_nan(answer):
    zscores = [
        make_scores_payload("A", -1, ("30s", 1), ("30s", 1), ("2h", 1)),
        make_scores_payload(None, 0, ("30s", "NaN")),
    ]
    store = [
        (-1, "A", "30s", 1),
        (0, None, "30s", NAN),
        (0, "A", "30s", 2),
        (None, "A", "1m", 1),
    ]
    assert answer("load_reconciliation", zscores=zscores, store=store) == [
        (None, "1m", 0, 1, 0, 1),
        (-3600, "30s", 2, 1, 1, 0),
        (0, "30s", 1, 2, 0, 1),
    ]


def test_tick_is_dropped_once_watermark_reaches_window_end(answer):
    ticks = [tick("B", 40, 1), tick("A", 29, 1), tick(None, 0, 1), tick("A", 30, 1)]
    actual = answer("lateness_allowance_sweep", ticks=ticks)
    assert [row for row in actual if row[3]] == [
        ("30s", 0, 4, 2, 2),
        ("30s", 10, 4, 2, 2),
    ]


def test_offset_gaps_are_detected_per_partition(answer):
    def make_messages(*partition_offsets):
        return [
            (partition, offset, timestamp_at(offset), None, None)
            for partition, offset in partition_offsets
        ]

    topics = {
        "tick_messages": make_messages((0, 5), (0, 6), (0, 9), (1, 7)),
        "stats_messages": make_messages((0, 1), (0, 3)),
    }
    actual = answer("offset_gap_audit", **topics)
    assert actual == [
        ("stats_messages", 0, 2, 2, 1, 1, 3),
        ("tick_messages", 0, 7, 8, 2, 6, 9),
    ]


def test_partition_skew_reports_message_share_and_top_key(answer):
    keys = [(0, "B"), (0, "B"), (0, None), (1, "D"), (1, "C")]
    messages = [
        (partition, n, timestamp_at(0), key, None)
        for n, (partition, key) in enumerate(keys)
    ]
    assert answer("partition_load", tick_messages=messages) == [
        ("tick_messages", 0, 3, 2, "B", 0.666667, 0.6),
        ("tick_messages", 1, 2, 2, "C", 0.5, 0.4),
    ]


def test_redeliveries_are_counted_in_hour_of_first_arrival(answer):
    arrivals = [
        (-1, b"x"),
        (0, b"x"),
        (9, b"x"),
        (0, b"y"),
        (0, b""),
        (1, b""),
        (2, None),
    ]
    messages = [
        (0, n, timestamp_at(second), None, payload)
        for n, (second, payload) in enumerate(arrivals)
    ]
    actual = answer("redelivery_audit", tick_messages=messages)
    assert actual == [
        ("tick_messages", -3600, 1, 1, 2, 10),
        ("tick_messages", 0, 1, 0, 0, 0),
    ]


def test_message_is_late_only_when_latency_exceeds_ten_seconds(answer):
    payloads = feeds.messages([tick("A", -10, 1), tick("A", -11, 1), tick("A", 3, 1)])[
        "msg_value"
    ].to_pylist()
    actual = answer(
        "stage_latency",
        tick_messages=[
            (0, n, timestamp_at(0), None, payload) for n, payload in enumerate(payloads)
        ],
    )
    assert actual == [("tick_messages", 0, 3, 1, 1, 0, 0, 0, -3, 11)]


def test_poll_interval_spans_hour_boundary(answer):
    polls = [
        (1, 7, -5, 200, quote(1)),
        (2, 7, 20, 400, quote(1)),
        (3, 7, 21, None, None),
        (4, 7, 22, 399, "[]"),
    ]
    assert answer("poller_health", polls=[*polls, polls[1]]) == [
        (7, -3600, 1, 1, 0, 0, None),
        (7, 0, 3, 1, 1, 1, 25),
    ]


def test_poller_prices_are_compared_within_30_second_windows(answer):
    observations = [(1, 0, 1.0), (2, 1, 1.0), (3, 29.999, exp(0.008)), (4, 30, 5.0)]
    polls = [
        (poller_id, poller_id, second, 200, quote(price))
        for poller_id, second, price in observations
    ]
    actual = answer("poller_agreement", polls=polls)
    assert actual == [
        (1, 1, -0.004, 0.004, 0),
        (2, 1, -0.004, 0.004, 0),
        (3, 1, 0.008, 0.008, 1),
    ]


def test_multi_window_alert_requires_two_latest_same_sign_scores_reaching_three(answer):
    scores = {0: [3, 3], 1: [3, 2.999], 2: [3, -3], 3: [-3, -4], 4: [5, 5]}
    store = [
        (time, "A", *entry)
        for time, pair in scores.items()
        for entry in zip(["30s", "1h"], pair)
    ]
    assert answer("multi_window_alerts", store=[*store, (4, "A", "1h", NAN)]) == [
        (0, "A", 2, 0, 3, None, None, None, None, 3),
        (3, "A", 0, 2, -3, None, None, None, None, -4),
    ]


def test_episode_ends_on_normal_score_sign_change_or_gap_over_60_seconds(answer):
    scores = [
        (-60, 2),
        (0, 4),
        (30, NAN),
        (60, 4),
        (120.001, 2),
        (121, -2),
        (122, 1.999),
        (123, -5),
    ]
    assert [
        row[2:]
        for row in answer(
            "anomaly_episodes", store=[(time, "A", "1m", z) for time, z in scores]
        )
    ] == [
        (-60, 60, "high", 3, 4, 0),
        (120.001, 120.001, "high", 1, 2, 120.001),
        (121, 121, "low", 1, -2, 121),
        (123, 123, "low", 1, -5, 123),
    ]


def test_incident_spans_window_sizes_signs_and_gaps_up_to_two_minutes(answer):
    store = [
        (-60, "A", "30s", 3),
        (0, "A", "1h", 2.999),
        (60, "A", "5m", -4),
        (60, "A", "1m", 3),
    ]
    store += [(180.001, "A", "1m", 3)]
    assert answer("alert_incidents", store=store) == [
        ("A", -60, 60, 3, 4, "5m"),
        ("A", 180.001, 180.001, 1, 3, "1m"),
    ]


def test_top_anomalies_rank_each_symbol_once_per_day_by_earliest_peak(answer):
    store = [(-1, "Z", "1m", 9), (0, "Z", "1m", -5), (1, "Z", "1m", 5)]
    store += [(2, symbol, "1m", 1) for symbol in "abcdefghij"]
    assert answer("top_anomalies", store=store) == [
        (date(2025, 3, 8), "1m", 1, "Z", -1, 9),
        (date(2025, 3, 9), "1m", 1, "Z", 0, -5),
        *(
            (date(2025, 3, 9), "1m", rank, symbol, 2, 1)
            for rank, symbol in enumerate("abcdefghi", 2)
        ),
    ]


def test_calibration_weights_scores_equally_at_every_rollup_level(answer):
    store = [
        (0, "A", "1m", 0),
        (1, "A", "1m", 2),
        (2, "A", "1m", NAN),
        (0, "B", "1m", -3),
        (0, None, "1m", 9),
    ]
    overall = (3, -0.333333, 2.516611, 0.333333, 0.666667, 0.333333)
    assert answer("zscore_calibration", store=store) == [
        ("all", None, None, *overall),
        ("symbol", "1m", "A", 2, 1, 1.414214, 0.5, 0.5, 0),
        ("symbol", "1m", "B", 1, -3, 0, 0, 1, 1),
        ("window", "1m", None, *overall),
    ]


def test_drift_is_total_variation_distance_of_hourly_distribution(answer):
    store = [
        (-2, "A", "1m", 0),
        (-1, "A", "1m", 4),
        (0, "A", "1m", 0.999),
        (1, "A", "1m", 1),
        (2, "A", "1m", 50),
    ]
    assert answer("zscore_drift", store=store) == [
        ("1m", -3600, 2, 0.2),
        ("1m", 0, 3, 0.133333),
    ]


def test_tick_belongs_to_ten_sliding_windows(answer):
    ticks = [tick(None, -1, 1), tick(None, 0, 3), tick("B", 310, 1)]
    shared_windows = [(end, None, 2, 1.414214, 2) for end in range(30, 271, 30)]
    assert answer("stream_sliding_stats", ticks=ticks) == [
        (0, None, 1, 0, 1),
        *shared_windows,
        (300, None, 3, 0, 1),
    ]


def test_bar_is_emitted_ten_seconds_after_end_and_breaks_ties_by_arrival(answer):
    ticks = [
        tick("A", second, price)
        for second, price in [(59.999, 9), (0, 2), (0, 1), (59.999, 3), (5, 0), (70, 5)]
    ]
    columns = (
        "timestamp",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "ticks",
    )
    assert answer("stream_ohlc_bars", *columns, ticks=ticks) == [(60, 2, 9, 1, 3, 4)]


def test_tick_is_scored_once_both_watermarks_pass_its_30_second_window(answer):
    prices = {10: 1, 20: 3, 30: 5, 89: 7, 90: 1, 200: 1}
    polls = [(second, 1, second, 200, quote(price)) for second, price in prices.items()]
    actual = answer("end_to_end_last_closed", polls=polls)
    assert actual == [
        (30, "A", "30s", 2.12132),
        (89, "A", "1m", 2),
        (89, "A", "30s", 0),
    ]
