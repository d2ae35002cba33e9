"""Multi-batch tests for the four streaming stages: late data, restarts, replays and starting offsets."""

import json
import logging
from dataclasses import dataclass, replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import feeds
from tests.comparison import to_sorted_tuples, sql_frame
from tests.crashes import crash_after
from tests.feeds import write_topic_file, make_scores_payload, make_stats_payload, tick
from tickgauge.operators.anomalies import get_latest_documents
from tickgauge.operators.codec import decode_stats, decode_zscores, stats_entries
from tickgauge.plans.stages import extract_ticks_job
from tickgauge.sources.stores import FolderStore
from tickgauge.sources.topics import FolderTopic, ResponseLog
from tickgauge.streaming import runner, stages
from tickgauge.streaming.runner import await_all


@pytest.fixture
def ticks(tmp_path):
    return FolderTopic(str(tmp_path / "ticks"))


@pytest.fixture
def stats(tmp_path):
    return FolderTopic(str(tmp_path / "stats"))


@pytest.fixture
def zscores(tmp_path):
    return FolderTopic(str(tmp_path / "zscores"))


@dataclass(frozen=True)
class CrashAfterWriteStore(FolderStore):
    def append(self, documents, load_id):
        super().append(documents, load_id)
        raise RuntimeError("power cut")


def get_published_stats(spark, stats, *labels):
    entries = stats_entries(stats.read(spark)).filter(F.col("window").isin(*labels))
    return to_sorted_tuples(entries, "window", "timestamp", "avg_price", "std_price")


def make_poll_responses(*seconds):
    bodies = (
        (second, json.dumps({"symbol": "A", "price": str(second)}))
        for second in seconds
    )
    return feeds.make_table(
        "ticker_responses",
        [
            (second, 1, "A", feeds.timestamp_at(second), 200, body)
            for second, body in bodies
        ],
    )


def test_extract_publishes_each_quote_once_with_poll_timestamp(spark, feed):
    quotes = sql_frame(
        "SELECT * FROM {{polls}} WHERE quote IS NOT NULL ORDER BY poll_id", feed
    )
    rows = extract_ticks_job(spark, feed).orderBy("poll_id").collect()
    for row, poll in zip(rows, quotes.itertuples(), strict=True):
        timestamp_field = {
            "timestamp": f"{poll.fetched_at.to_pydatetime().isoformat()}+00:00"
        }
        expected = (
            json.loads(poll.quote, parse_float=str, parse_int=str) | timestamp_field
        )
        assert row[:5] == (
            poll.poll_id,
            expected["symbol"],
            expected["price"],
            expected["timestamp"],
            len(expected),
        )
        assert json.loads(row.value) == json.loads(poll.quote) | timestamp_field


def test_extract_deduplicates_polls_across_restarts(spark, tmp_path, ticks, run):
    log = ResponseLog(str(tmp_path / "responses"))
    for batch in (
        make_poll_responses(5, 10, 10),
        make_poll_responses(10, 900),
        make_poll_responses(5, 7),
    ):
        write_topic_file(log, batch)
        stages.start_extract(spark, log, ticks, run)
    assert sorted(int(row.msg_key) for row in ticks.read(spark).collect()) == [
        5,
        7,
        10,
        900,
    ]


def test_extract_keeps_late_polls_in_out_of_order_backlog(spark, tmp_path, ticks, run):
    log = ResponseLog(str(tmp_path / "responses"), options={"maxFilesPerTrigger": "1"})
    for batch in (
        make_poll_responses(90_000, 5),
        make_poll_responses(-90_000, 7, 90_000),
        make_poll_responses(5, 6, -90_000),
    ):
        write_topic_file(log, batch)
    crash_after(
        FolderTopic, "publish", lambda: stages.start_extract(spark, log, ticks, run)
    )
    stages.start_extract(spark, log, ticks, run)
    assert sorted(int(row.msg_key) for row in ticks.read(spark).collect()) == [
        -90_000,
        5,
        6,
        7,
        90_000,
    ]


def test_extract_preserves_raw_json_and_rejects_trailing_text(spark, tmp_path):
    # All response bodies are synthetic, including the malformed ones.
    quote = '{"symbol":"A","price":"1"}'
    bodies = [
        '{"symbol":"A","price":"1","more":{"x":1,"x":2}}',
        '{"timestamp":{"a":[1,"},"]}, "symbol":"A\\",", "price" : 12.50000000 ,'
        '"more":{"price":1e3},"time\\u0073tamp":1}',
        *(
            quote + suffix
            for suffix in (
                '],"x":[1',
                "]}}",
                f",{quote}",
                f']}},"wrapper":{{"x":[{quote}',
            )
        ),
    ]
    responses = [
        (n, 1, "A", feeds.timestamp_at(0), 200, body) for n, body in enumerate(bodies)
    ]
    published = extract_ticks_job(
        spark, feeds.write_feed(tmp_path, {"ticker_responses": responses})
    )
    timestamp_suffix = ',"timestamp":"2025-03-09T00:00:00+00:00"}'
    assert to_sorted_tuples(published.drop("timestamp")) == [
        (0, "A", "1", 4, bodies[0][:-1] + timestamp_suffix),
        (
            1,
            'A",',
            "12.50000000",
            4,
            '{ "symbol":"A\\",", "price" : 12.50000000 ,"more":{"price":1e3}'
            + timestamp_suffix,
        ),
    ]


def test_late_tick_updates_only_open_windows(spark, ticks, stats, run):
    write_topic_file(ticks, [tick("A", 5 * i, i) for i in range(14)])
    stages.start_moving_stats(spark, ticks, stats, run)
    assert get_published_stats(spark, stats, "30s", "1m") == [
        ("30s", 30, 2.5, 1.870829)
    ]

    write_topic_file(ticks, [tick("A", 3, -1), "{broken", tick("A", 100, 100)])
    query = stages.start_moving_stats(spark, ticks, stats, run)
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert get_published_stats(spark, stats, "30s", "1m") == [
        ("1m", 60, 5.0, 3.89444),
        ("30s", 30, 2.5, 1.870829),
        ("30s", 60, 8.5, 1.870829),
        ("30s", 90, 12.5, 0.707107),
    ]


def test_closed_windows_are_evicted_from_state(spark, ticks, stats, run):
    write_topic_file(ticks, [tick("A", second, 1) for second in range(15, 7230, 30)])
    (state,) = stages.start_moving_stats(
        spark, ticks, stats, run
    ).lastProgress.stateOperators
    assert state.numRowsTotal == len(feeds.WINDOWS)


def test_packed_message_is_emitted_after_all_its_windows_close(
    spark, ticks, stats, run
):
    batches = [
        [tick("A", 10, 1), tick("A", 45, 3)],
        [tick("A", 50, 5), tick("B", 69.999, 1)],
        [tick("B", 70, 1)],
    ]
    for payloads in batches:
        write_topic_file(ticks, payloads)
        stages.start_moving_stats(spark, ticks, stats, run, packed=True)
    assert to_sorted_tuples(
        decode_stats(stats.read(spark)), "timestamp", "symbol", "windows"
    ) == [
        (30, "A", [("30s", 1.0, 0.0)]),
        (60, "A", [("30s", 4.0, 1.414214), ("1m", 3.0, 2.0)]),
    ]


def test_starting_at_latest_skips_backlog_only_on_first_run(spark, ticks, stats, run):
    ticks = replace(ticks, start="latest")
    batches = [
        [tick("A", 5, 1000), tick("A", 9000, 1)],
        [tick("A", 10, 2)],
        [tick("A", 20, 4), tick("A", 40, 1)],
    ]
    for payloads in batches:
        write_topic_file(ticks, payloads)
        stages.start_moving_stats(spark, ticks, stats, run)
    assert get_published_stats(spark, stats, *feeds.WINDOWS) == [
        ("30s", 30, 3.0, 1.414214)
    ]


def test_ticks_and_stats_join_across_restarts(spark, ticks, stats, zscores, run):
    entries = ("30s", 2.0, 2.0), ("1m", 1.0, 0.0)
    write_topic_file(
        ticks,
        [tick("A", 30, 6), tick("A", 30, 6), tick("A", 60, 12), tick("A", 500, 1)],
    )
    write_topic_file(
        stats,
        [make_stats_payload("A", 30, *entries), make_stats_payload("B", 45, *entries)],
    )
    stages.start_zscores(spark, ticks, stats, zscores, run)
    first_row = (30, "A", [("1m", 0.0), ("1m", 0.0), ("30s", 2.0), ("30s", 2.0)])
    assert to_sorted_tuples(
        decode_zscores(zscores.read(spark)), "timestamp", "symbol", "windows"
    ) == [first_row]

    write_topic_file(ticks, [tick("A", 30, 99), tick("B", 45, None), tick("A", 501, 1)])
    write_topic_file(
        stats,
        [make_stats_payload("A", 60, *entries), make_stats_payload("A", 90, *entries)],
    )
    query = stages.start_zscores(spark, ticks, stats, zscores, run)
    assert to_sorted_tuples(
        decode_zscores(zscores.read(spark)), "timestamp", "symbol", "windows"
    ) == [
        first_row,
        (45, "B", [("1m", 0.0), ("30s", None)]),
        (60, "A", [("1m", 0.0), ("30s", 5.0)]),
    ]
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 3


def test_pending_join_key_uses_one_row_in_one_state_store(
    spark, ticks, stats, zscores, run
):
    write_topic_file(ticks, [tick("A", 30, price) for price in (1, 2, 2, 3)])
    write_topic_file(
        stats, [make_stats_payload("A", 30, ("30s", mean, 1.0)) for mean in (1.0, 2.0)]
    )
    query = stages.start_zscores(spark, ticks, stats, zscores, run)
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1]


def test_zscore_plan_uses_one_shuffle_and_sort_based_aggregation(
    spark, ticks, stats, zscores, run, capsys
):
    write_topic_file(ticks, [tick("A", 30, 1)])
    write_topic_file(stats, [make_stats_payload("A", 30, ("30s", 1.0, 1.0))])
    stages.start_zscores(spark, ticks, stats, zscores, run).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "ObjectHashAggregate" not in plan
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"


def test_state_key_contains_timestamp_only_once(spark, ticks, stats, zscores, run):
    write_topic_file(ticks, [tick("A", 30.000001, 1)])
    write_topic_file(stats, [make_stats_payload("A", 30.000001, ("30s", 1.0, 1.0))])
    stages.start_zscores(spark, ticks, stats, zscores, run)
    (key,) = to_sorted_tuples(
        spark.read.format("statestore").load(run.checkpoint), "key.*"
    )
    assert key.count(30.000001) == 1


def test_timestamps_near_epoch_stay_distinct_and_unchanged(
    spark, ticks, stats, zscores, run
):
    epoch = (feeds.EPOCH - feeds.ORIGIN).total_seconds()
    seconds = [epoch - 30, epoch, epoch + 0.001, epoch + 30, 30, 40]
    write_topic_file(
        ticks, [tick("A", second, price) for price, second in enumerate(seconds)]
    )
    write_topic_file(
        stats,
        [make_stats_payload("A", second, ("30s", 0.0, 1.0)) for second in seconds],
    )
    stages.start_zscores(spark, ticks, stats, zscores, run)
    assert to_sorted_tuples(
        decode_zscores(zscores.read(spark)), "timestamp", "windows"
    ) == [(second, [("30s", price)]) for price, second in enumerate(seconds[:-1])]


def test_many_duplicates_use_little_state_and_are_all_scored(
    spark, ticks, stats, zscores, run
):
    num_copies, entry = 20_000, ("30s", 2.0, 2.0)
    write_topic_file(ticks, [tick("A", 30, 6)] * num_copies)
    write_topic_file(stats, [make_stats_payload("B", 30, entry)] * num_copies)
    states = stages.start_zscores(
        spark, ticks, stats, zscores, run
    ).lastProgress.stateOperators
    assert (
        sum(state.customMetrics["stateOnCurrentVersionSizeBytes"] for state in states)
        < 2 * num_copies
    )

    write_topic_file(ticks, [tick("A", 30, 6), tick("B", 30, 4), tick("C", 40, 1)])
    write_topic_file(
        stats, [make_stats_payload("A", 30, entry), make_stats_payload("D", 40, entry)]
    )
    stages.start_zscores(spark, ticks, stats, zscores, run)
    assert to_sorted_tuples(
        decode_zscores(zscores.read(spark)), "symbol", "windows"
    ) == [
        ("A", [("30s", 2.0)] * (num_copies + 1)),
        ("B", [("30s", 1.0)] * num_copies),
    ]


def test_duplicate_edge_case_messages_are_scored_and_reported_individually(
    spark, ticks, stats, zscores, run
):
    # Synthetic malformed payloads and invalid prices, each sent twice.
    malformed = [None, "", '{"symbol":']
    entry = (None, 0.0, 1.0)
    write_topic_file(
        ticks,
        [
            *malformed,
            tick(None, 30, 1),
            tick("A", 30, None),
            tick("A", 30, "NaN"),
            tick("", 30, -0.0),
        ]
        * 2,
    )
    write_topic_file(ticks, [tick("B", 30, 1), tick("B", 40, 1)])
    write_topic_file(
        stats,
        [
            *malformed,
            make_stats_payload(None, 30, entry),
            make_stats_payload("A", 30, entry),
            make_stats_payload("B", 30),
        ]
        * 2,
    )
    write_topic_file(
        stats, [make_stats_payload("", 30, entry), make_stats_payload("C", 40, entry)]
    )
    query = stages.start_zscores(spark, ticks, stats, zscores, run)
    empty_symbol_row, symbol_a_row = to_sorted_tuples(
        decode_zscores(zscores.read(spark)), "symbol", "windows"
    )
    assert repr(empty_symbol_row) == repr(("", [(None, 0.0)] * 2))
    assert symbol_a_row == ("A", [(None, None)] * 4 + [(None, "NaN")] * 4)
    error_counts = query.recentProgress[0].observedMetrics["ticks"]
    assert error_counts.asDict() == {
        "malformed": 6,
        "without_time": 6,
        "without_price": 8,
    }


def test_load_is_idempotent_after_post_write_crash(spark, tmp_path, zscores, run):
    store = FolderStore(str(tmp_path / "store"))
    write_topic_file(
        zscores, [make_scores_payload("A", 0, ("30s", 1.0), ("30s", 1.0), ("2h", 9.0))]
    )
    stages.start_load(spark, zscores, store, run)
    write_topic_file(zscores, [make_scores_payload(None, -9000, ("1h", "NaN"))])
    with pytest.raises(StreamingQueryException, match="power cut"):
        stages.start_load(spark, zscores, CrashAfterWriteStore(store.path), run)
    write_topic_file(zscores, [make_scores_payload("A", 5, ("1h", 3.0))])
    stages.start_load(spark, zscores, store, run)
    assert to_sorted_tuples(store.read(spark)) == [
        (-9000, None, "1h", "NaN"),
        (0, "A", "30s", 1.0),
        (0, "A", "30s", 1.0),
        (5, "A", "1h", 3.0),
    ]
    assert sorted(folder.name for folder in (tmp_path / "store").glob("window=*")) == [
        "window=1h",
        "window=30s",
    ]


def test_load_from_new_checkpoint_does_not_overwrite_earlier_loads(
    spark, tmp_path, zscores, run
):
    store = FolderStore(str(tmp_path / "store"))
    write_topic_file(zscores, [make_scores_payload("A", 0, ("30s", 1.0))])
    for name in ("first", "second"):
        stages.start_load(spark, zscores, store, run.stage(name))
    assert store.read(spark).count() == 2


def test_all_stages_run_concurrently_on_live_feed(
    spark, tmp_path, ticks, stats, zscores, run
):
    log = ResponseLog(str(tmp_path / "responses"))
    store = FolderStore(str(tmp_path / "store"))
    write_topic_file(log, make_poll_responses(10, 20))
    queries = stages.start_all_stages(
        spark, log, ticks, stats, zscores, store, replace(run, drain=False)
    )
    try:
        write_topic_file(log, make_poll_responses(30, 75))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert to_sorted_tuples(store.read(spark)) == [(30, "A", "30s", 2.12132)]


@pytest.mark.parametrize(
    ("rule", "drain"),
    [("exact_time", True), ("last_closed", True), ("last_closed", False)],
)
def test_stages_starting_at_latest_skip_backlog_but_not_upstream_output(
    spark, tmp_path, run, rule, drain
):
    log = ResponseLog(str(tmp_path / "responses"))
    store = FolderStore(str(tmp_path / "store"))
    topics = [
        FolderTopic(str(tmp_path / name), start="latest")
        for name in ("ticks", "stats", "zscores")
    ]
    write_topic_file(topics[0], [tick("A", 15, 999)])
    write_topic_file(log, make_poll_responses(10, 20, 30, 75, 130))
    queries = stages.start_all_stages(
        spark, log, *topics, store, replace(run, drain=drain), rule
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    mid_window_scores = (
        [(75, "A", "1m", 5.5), (75, "A", "30s", 0.0)] if rule == "last_closed" else []
    )
    assert to_sorted_tuples(store.read(spark)) == [
        (30, "A", "30s", 2.12132),
        *mid_window_scores,
    ]


def test_tail_prints_every_message(spark, ticks, run, capsys):
    write_topic_file(ticks, [tick("SYMBOL", second, 1) for second in range(50)])
    stages.start_tail(spark, ticks, run)
    assert capsys.readouterr().out.count("|SYMBOL|") == 50


def test_one_failing_query_stops_the_others(spark, tmp_path, zscores, run):
    live_run = replace(run, drain=False)
    write_topic_file(zscores, [make_scores_payload("A", 0, ("30s", 1.0))])
    healthy_query = stages.start_load(
        spark, zscores, FolderStore(str(tmp_path / "one")), live_run.stage("one")
    )
    failing_query = stages.start_load(
        spark,
        zscores,
        CrashAfterWriteStore(str(tmp_path / "two")),
        live_run.stage("two"),
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_console_output_and_tail_do_not_truncate_values(
    spark, ticks, stats, run, capsys
):
    symbol = "A-VERY-LONG-SYMBOL-THAT-A-TABLE-WOULD-CUT"
    write_topic_file(ticks, [tick(symbol, 0, " 1.50"), tick(symbol, 40, 2)])
    stages.start_moving_stats(spark, ticks, stats, replace(run, console=True))
    output = capsys.readouterr().out
    assert (
        f'"symbol":"{symbol}","window":"30s","avg_price":1.5,"std_price":0.0}}'
        in output
    )
    assert f"|{symbol}|30s|1.5|0.0|" in output
    stages.start_tail(spark, ticks, run.stage("tail"))
    assert f"|{symbol}| 1.50|2025-03-09T00:00:00+00:00|" in capsys.readouterr().out


def test_batch_log_reports_late_and_invalid_row_counts(
    spark, ticks, stats, run, caplog
):
    write_topic_file(ticks, [tick("A", 100, 1)])
    stages.start_moving_stats(spark, ticks, stats, run)
    write_topic_file(ticks, [tick("A", 70, 1), tick("A", 100, "n/a"), "{made-up junk"])
    with caplog.at_level(logging.INFO, "tickgauge"):
        await_all([stages.start_moving_stats(spark, ticks, stats, run)])
    (report,) = (
        json.loads(record.message)
        for record in caplog.records
        if record.name.startswith("tickgauge")
    )
    expected_counts = {
        "input_rows": 3,
        "dropped_as_late": 1,
        "ticks_malformed": 1,
        "ticks_without_price": 2,
    }
    assert expected_counts.items() <= report.items()


def test_reports_use_latest_version_of_reloaded_document(spark, tmp_path, zscores, run):
    store = FolderStore(str(tmp_path / "store"))
    for score in (5.0, 1.0):
        write_topic_file(zscores, [make_scores_payload("A", 0, ("30s", score))])
        stages.start_load(spark, zscores, store, run)
    assert to_sorted_tuples(get_latest_documents(store.history(spark))) == [
        (0, "A", "30s", 1.0)
    ]


def test_all_stages_resume_from_cluster_state_store(
    spark, tmp_path, ticks, stats, zscores, run
):
    log = ResponseLog(str(tmp_path / "responses"))
    store = FolderStore(str(tmp_path / "store"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "is_local", lambda _: False)
        for batch in (make_poll_responses(10, 20), make_poll_responses(20, 30, 75)):
            write_topic_file(log, batch)
            stages.start_all_stages(spark, log, ticks, stats, zscores, store, run)
    assert to_sorted_tuples(store.read(spark)) == [(30, "A", "30s", 2.12132)]
    assert any(tmp_path.glob("checkpoint/zscores/state/**/*.changelog"))


def test_jobs_leave_session_config_unchanged(spark, ticks, stats, run):
    original_conf = spark.conf.getAll
    write_topic_file(ticks, [tick("A", 0, 1)])
    stages.start_moving_stats(spark, ticks, stats, run)
    assert spark.conf.getAll == original_conf
