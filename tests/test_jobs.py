"""Tests for the persisted output and rerun behavior of batch jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import feeds
from tests.comparison import assert_same_rows, to_sorted_tuples, run_sql
from tickgauge.jobs import cleanup, scores, stats, ticks
from tickgauge.operators.codec import decode_stats, decode_ticks
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.operators.moving import moving_stats
from tickgauge.sources.dataset import STATS, TICKS, Dataset
from tickgauge.sources.stores import FolderStore
from tickgauge.sources.topics import FolderTopic
from tickgauge.streaming.stages import start_load


@pytest.fixture
def data(spark, awkward_feed):
    return Dataset(spark, awkward_feed)


def list_data_files(folder, pattern="**"):
    return set(Path(folder).glob(f"{pattern}/*.parquet"))


def test_landed_ticks_are_partitioned_by_utc_date(spark, data, tmp_path):
    for _ in range(2):
        landed = ticks.land_ticks(spark, data.topic(TICKS), str(tmp_path))
    assert landed.count() == data.envelopes(TICKS).count()
    dates = {folder.name.partition("=")[2] for folder in tmp_path.glob("event_date=*")}
    assert dates == {
        "1969-12-31",
        "1970-01-01",
        "2025-03-08",
        "2025-03-09",
        "__HIVE_DEFAULT_PARTITION__",
    }


def test_landing_rerun_preserves_messages_expired_from_topic(spark, tmp_path):
    messages = feeds.messages(
        [
            feeds.tick("A", 1, 1),
            "{made-up junk",
            feeds.tick("A", 2, 2),
            feeds.tick("A", 3, 3),
        ]
    )
    for name, retained in (("before", messages[:3]), ("after", messages[1:])):
        topic = FolderTopic(str(tmp_path / name))
        feeds.write_topic_file(topic, retained)
        landed = ticks.land_ticks(spark, topic, str(tmp_path / "landed"))
        accepted, quarantine = ticks.validate_ticks(
            spark, topic, str(tmp_path / "validated")
        )
    assert to_sorted_tuples(landed, "price") == [(None,), (1.0,), (2.0,), (3.0,)]
    assert (accepted.count(), quarantine.count()) == (3, 1)


def test_every_message_is_accepted_or_quarantined_with_raw_payload(
    spark, data, tmp_path
):
    accepted, quarantine = ticks.validate_ticks(spark, data.topic(TICKS), str(tmp_path))
    valid_df = filter_valid_ticks(decode_ticks(data.messages(TICKS))).filter(
        F.col("symbol") != ""
    )
    assert_same_rows(accepted, valid_df.select(accepted.columns))
    rejected_df = data.envelopes(TICKS).join(
        accepted, ["msg_partition", "msg_offset"], "left_anti"
    )
    assert_same_rows(
        quarantine.drop("reason"),
        rejected_df.select("msg_partition", "msg_offset", "msg_value"),
    )


def test_archive_merge_is_append_only_and_idempotent(spark, data, tmp_path):
    table = str(tmp_path / "archive")
    ticks.import_archive(data.archive(), table)
    imported_files = list_data_files(table)
    row_count = ticks.merge_into_archive(spark, data.topic(TICKS), table).count()
    assert (
        ticks.merge_into_archive(spark, data.topic(TICKS), table).count() == row_count
    )
    assert imported_files <= list_data_files(table)


def test_backfill_overwrites_previous_output(data, tmp_path):
    stats.backfill_stats(
        data.archive().withColumn("symbol", F.lit("OLD")), str(tmp_path)
    )
    assert_same_rows(
        stats.backfill_stats(data.archive(), str(tmp_path)),
        moving_stats(archive_to_ticks(data.archive())),
    )
    assert list_data_files(tmp_path, "*/window=15m/event_date=2025-03-08")


@pytest.mark.parametrize("backfill", [stats.backfill_stats, scores.backfill_scores])
def test_backfill_with_fewer_partitions_leaves_no_stale_rows(spark, tmp_path, backfill):
    rows = [
        (n, "A", 1.0, feeds.timestamp_at(second))
        for n, second in enumerate([-1, 0, 30])
    ]
    archive = spark.createDataFrame(feeds.make_table("tick_history", rows))
    subset_df = archive.filter("tick_id > 0")
    backfill(archive, f"{tmp_path}/again")
    assert_same_rows(
        backfill(subset_df, f"{tmp_path}/again"),
        backfill(subset_df, f"{tmp_path}/once"),
    )


def test_incremental_refresh_processes_only_new_messages(spark, tmp_path):
    archive = spark.createDataFrame(
        feeds.make_table("tick_history", [(0, "A", 1.0, feeds.timestamp_at(0))])
    )
    topic = FolderTopic(f"{tmp_path}/ticks")
    table = f"{tmp_path}/stats"

    def publish_and_refresh(*payloads):
        feeds.write_topic_file(topic, payloads)
        changed = stats.refresh_stats(spark, topic, table).filter("window = '1h'")
        return to_sorted_tuples(changed, "symbol", "price_count", "avg_price", "change")

    stats.backfill_stats(archive, table)
    assert publish_and_refresh(feeds.tick("A", 1, 10)) == [("A", 2, 5.5, "updated")]
    assert publish_and_refresh(feeds.tick("A", 2, 100)) == [("A", 3, 37.0, "updated")]
    stats.compact_stats(spark, table)
    assert publish_and_refresh(feeds.tick(None, 3, 7)) == [(None, 1, 7.0, "inserted")]
    stats.backfill_stats(archive, table)
    assert publish_and_refresh() == [
        (None, 1, 7.0, "inserted"),
        ("A", 3, 37.0, "updated"),
    ]


def test_clean_archive_is_idempotent(data, tmp_path):
    cleaned = cleanup.clean_archive(
        data.archive(), data.verdicts(), str(tmp_path)
    ).filter("section = 'archive'")
    assert_same_rows(
        cleanup.clean_archive(
            cleaned.select(data.archive().columns), data.verdicts(), str(tmp_path)
        ),
        cleaned,
    )
    assert list_data_files(tmp_path, "*/section=archive/event_date=2025-03-08")


def test_repeated_refresh_matches_full_recompute(spark, data, tmp_path):
    table = str(tmp_path)
    future_partition_glob = "*/window=*/event_date=2025-04-18"
    stats.backfill_stats(data.archive(), table)
    unaffected_files = list_data_files(table, future_partition_glob)
    for _ in range(2):
        stats.refresh_stats(spark, data.topic(TICKS), table)
    archived_ticks = archive_to_ticks(data.archive())
    new_ticks = decode_ticks(data.messages(TICKS))
    expected = moving_stats(
        archived_ticks.unionByName(new_ticks, allowMissingColumns=True)
    )
    assert_same_rows(
        stats.stats_table(table).read(spark).select(expected.columns), expected
    )
    assert (
        unaffected_files
        and list_data_files(table, future_partition_glob) == unaffected_files
    )


def test_repack_stats_is_idempotent(spark, data, tmp_path):
    first_output = FolderTopic(str(tmp_path / "once"))
    second_output = FolderTopic(str(tmp_path / "twice"))
    stats.repack_stats(spark, data.topic(STATS), first_output)
    stats.repack_stats(spark, first_output, second_output)
    assert_same_rows(
        *(
            decode_stats(t.read(spark)).select("timestamp", "symbol", "windows")
            for t in (second_output, first_output)
        )
    )


def test_republished_scores_round_trip_to_same_documents(spark, feed, tmp_path, run):
    topic = FolderTopic(str(tmp_path / "zscores"))
    store = FolderStore(str(tmp_path / "store"))
    messages = scores.republish_scores(Dataset(spark, feed).score_store(), topic)
    expected_messages_sql = """
        SELECT event_time AS timestamp, symbol,
            list({'window': "window", 'zscore_price': zscore_price} ORDER BY "window", zscore_price NULLS FIRST)
                AS windows
        FROM {{documents}} GROUP BY ALL"""
    assert_same_rows(messages.drop("value"), run_sql(expected_messages_sql, feed))
    null_timestamp_row = messages.filter(
        F.col("timestamp").isNull() & F.col("symbol").isNotNull()
    ).first()
    assert list(json.loads(null_timestamp_row.value)) == ["symbol", "windows"]

    start_load(spark, topic, store, run)
    expected_documents_sql = """
        SELECT date_trunc('millisecond', event_time) AS timestamp, symbol, "window", zscore_price
        FROM {{documents}} JOIN {{window_sizes}} USING ("window")"""
    assert_same_rows(store.read(spark), run_sql(expected_documents_sql, feed))


def test_retention_accounts_for_all_documents_and_fails_if_output_exists(
    spark, data, tmp_path
):
    output_paths = str(tmp_path / "summaries"), str(tmp_path / "store")
    summarized_count = (
        scores.expire_scores(data.score_store(), *output_paths)
        .agg(F.sum("documents"))
        .first()[0]
    )
    retained_df = spark.read.parquet(output_paths[1])
    assert summarized_count > 0
    assert retained_df.count() + summarized_count == data.score_store().count()
    assert not retained_df.filter(F.col("event_time").isNull()).isEmpty()
    assert list_data_files(output_paths[1], "window_label=30s")
    with pytest.raises(AnalysisException, match="already exists"):
        scores.expire_scores(data.score_store(), *output_paths)
