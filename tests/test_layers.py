"""Tests for layered tables: atomic commits, compaction and write amplification of small upserts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.feeds import WINDOWS, write_topic_file, make_scores_payload, tick
from tickgauge.jobs import compaction
from tickgauge.sources import files
from tickgauge.sources.dataset import Dataset
from tickgauge.sources.layers import LayeredTable
from tickgauge.sources.topics import FolderTopic
from tickgauge.streaming import live_tables


def scores(symbol, second, value):
    return make_scores_payload(symbol, second, *((label, value) for label in WINDOWS))


def count_written_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def power_cut(*_):
    raise RuntimeError("power cut")


@pytest.mark.parametrize(
    ("job", "layout", "message", "column", "changed"),
    [
        ("latest_prices", live_tables.latest_price_table, tick, "price", 1),
        ("open_windows", live_tables.open_window_table, tick, "avg_price", 6),
        ("score_upserts", live_tables.current_score_table, scores, "zscore_price", 6),
    ],
)
def test_upsert_writes_only_changed_rows_and_recovers_from_crash(
    spark, tmp_path, run, job, layout, message, column, changed
):
    start_job = getattr(live_tables, f"start_{job}")
    topic = FolderTopic(f"{tmp_path}/topic")
    table = layout(f"{tmp_path}/table")
    write_topic_file(topic, [message(f"S{n}", 0, 1.0) for n in range(50)])
    start_job(spark, topic, table.path, run)
    write_topic_file(topic, [message("S7", 0, 3.0)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "claim", power_cut)
        start_job(spark, topic, table.path, run)
    assert to_sorted_tuples(table.read(spark), column) == [(1.0,)] * 50 * changed

    row_count_before = count_written_rows(table.path)
    start_job(spark, topic, table.path, run)
    assert count_written_rows(table.path) - row_count_before == changed
    current_rows = to_sorted_tuples(table.read(spark), "symbol", column)
    assert [symbol for symbol, value in current_rows if value > 1] == [
        "S7"
    ] * changed and len(current_rows) == 50 * changed

    live_tables.compact_live_table(spark, job, table.path)
    assert to_sorted_tuples(table.read(spark), "symbol", column) == current_rows
    assert (
        len({folder.partition("/")[0] for folder in table.version(spark).folders}) == 1
    )


def test_compaction_handles_crash_and_concurrent_load_and_is_idempotent(
    spark, awkward_feed, tmp_path
):
    edge_case_labels = F.when(F.col("doc_id") % 97 == 0, "").when(
        F.col("doc_id") % 89 == 0, "1/2 [h]*%"
    )
    store = Dataset(spark, awkward_feed).score_store()
    store = store.withColumn(
        "window_label", F.coalesce(edge_case_labels, "window_label")
    )
    table = compaction.document_table(str(tmp_path))
    original_commit = LayeredTable._commit
    for part in (0, 1):
        compaction.load_documents(store.filter(F.col("doc_id") % 3 == part), table.path)

    with pytest.MonkeyPatch.context() as patch:

        def load_then_commit(*args):
            patch.undo()
            compaction.load_documents(
                store.filter(F.col("doc_id") % 3 == 2), table.path
            )
            original_commit(*args)

        patch.setattr(LayeredTable, "_commit", power_cut)
        with pytest.raises(RuntimeError, match="power cut"):
            table.compact(spark)
        patch.setattr(LayeredTable, "_commit", load_then_commit)
        table.compact(spark)
    report = compaction.compact_documents(spark, table.path).collect()
    assert_same_rows(table.read(spark).select(store.columns), store)
    assert max(row.files_before for row in report) == 2 and {
        row.files_after for row in report
    } == {1}
    assert {"", "1/2 [h]*%"} <= {row.window for row in report}

    compacted_version = table.version(spark)
    table.compact(spark)
    assert table.version(spark) == compacted_version


def test_compaction_approaches_target_file_size_and_skips_large_files(spark, tmp_path):
    table = LayeredTable(str(tmp_path), "name string")
    for batch in range(12):
        table.append(
            spark.range(300 * batch, 300 * (batch + 1)).selectExpr(
                "sha2(string(id), 512) AS name"
            )
        )
    table.compact(spark, target_bytes=200_000)
    ((file_count, total_bytes),) = to_sorted_tuples(table.inventory(spark))
    assert 1 < file_count <= 3 and total_bytes > 400_000
    (compacted_folder,) = table.version(spark).folders
    for _ in range(9):
        table.append(spark.range(1).select(F.lit("tiny").alias("name")))
    table.compact(spark, target_bytes=200_000)
    assert (
        compacted_folder in table.version(spark).folders
        and len(table.version(spark).folders) == 2
    )
    assert table.read(spark).count() == 3609
