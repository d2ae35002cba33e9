"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tickgauge import scratch
from tickgauge.operators import components
from tickgauge.operators.codec import decode_ticks
from tickgauge.operators.ingest import filter_valid_ticks
from tickgauge.operators.quality import count_archive_issues
from tickgauge.operators.zscores import score_in_own_windows
from tickgauge.plans import feed, prices, scores, upkeep
from tickgauge.plans.catalog import QUERIES
from tickgauge.session import overridden
from tickgauge.sources import files
from tickgauge.sources.dataset import TICKS, Dataset
from tickgauge.sources.tables import ParquetTable

BATCH_MODULES = {module.__name__ for module in (feed, prices, scores)}
BATCH_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ in BATCH_MODULES
]
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cross_joins_or_row_at_a_time_python_udfs(
    spark, awkward_feed, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_feed))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_payload_is_parsed_once_despite_filters(spark, awkward_feed, plan_of):
    assert (
        plan_of(
            filter_valid_ticks(
                decode_ticks(Dataset(spark, awkward_feed).messages(TICKS))
            )
        ).count("from_json")
        == 1
    )


def test_six_window_sizes_share_one_pruned_scan(spark, awkward_feed, plan_of):
    plan = plan_of(prices.moving_stats(spark, awkward_feed))
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "tick_id" not in plan


def test_rankings_are_limited_before_the_shuffle(spark, awkward_feed, plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        plan_of(prices.top_movers(spark, awkward_feed)),
    )


def test_scoring_join_splits_skewed_partition(spark, plan_of):
    ticks = spark.range(30_000, numPartitions=8).select(
        F.col("id").alias("tick_id"),
        F.when(F.col("id") % 3 > 0, "HOT")
        .otherwise((F.col("id") % 50).cast("string"))
        .alias("symbol"),
        (2 + F.sin("id")).alias("price"),
        F.timestamp_millis("id").alias("timestamp"),
    )
    with overridden(spark, LARGE_DATA_CONF):
        scored = score_in_own_windows(ticks)
        assert scored.toArrow().num_rows == 180_000
        assert "skew=true" in plan_of(scored)


def test_large_star_uses_skew_join_for_high_degree_node(spark, plan_of):
    edges = spark.range(1, 60_000, numPartitions=8).selectExpr(
        "id AS node", "if(id % 9 > 0, 0, id - 1) AS other"
    )
    with overridden(spark, LARGE_DATA_CONF):
        updated_edges = components._large_star(edges)
        updated_edges.toArrow()
        assert "skew=true" in plan_of(updated_edges)


def test_scratch_space_drops_tables_on_exit_unless_retained(spark):
    with scratch.Scratch() as scratch_space:
        (dropped_path,) = scratch_space.materialize(
            spark.range(3, numPartitions=1), "numbers"
        ).inputFiles()
        retained_df = scratch_space.keep(
            scratch_space.materialize(spark.range(3), "numbers")
        )
    assert not files.exists(spark, dropped_path) and retained_df.count() == 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "a.setting.that.is.not.set")
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.new_scratch_path(spark, "numbers")


@pytest.mark.parametrize(
    "query", [prices.ohlc_bars, prices.realized_volatility, scores.zscore_calibration]
)
def test_first_and_last_values_avoid_sort_aggregate(
    spark, awkward_feed, plan_of, query
):
    assert "SortAggregate" not in plan_of(query(spark, awkward_feed))


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = ParquetTable(
        str(tmp_path / "table"), "timestamp timestamp, symbol string, day int", ("day",)
    )
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "timestamp_millis(id) timestamp", "'HOT' symbol", "1 day"
    )
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        table.create(table.clustered(df))
    rows_per_file = table.read(spark).groupBy(F.input_file_name()).count()
    assert rows_per_file.agg(F.sum("count"), F.max("count") < 15_000).first() == (
        40_000,
        True,
    )


def test_scores_are_partitioned_by_window_label_without_sorting(
    spark, awkward_feed, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, path):
        original_write(writer, path)
        spark.read.parquet(path).createOrReplaceTempView("divided")
        plans.append(
            spark.sql("EXPLAIN INSERT INTO divided SELECT * FROM divided").first()[0]
        )
        spark.catalog.dropTempView("divided")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    assert (
        upkeep.zscore_last_closed(spark, awkward_feed)
        .select("window")
        .distinct()
        .count()
        == 6
    )
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan


def test_issue_count_parallelism_scales_with_tick_count(spark, plan_of):
    ticks = spark.range(2000).selectExpr(
        "timestamp_seconds(id DIV 1000) timestamp", "'A' symbol", "id % 100D price"
    )
    issues = count_archive_issues(ticks, ticks_per_task=50)
    num_tasks = str(max(40, spark.sparkContext.defaultParallelism))
    assert (
        re.findall(
            r"hashpartitioning\(timestamp.*, (\d+)\), REPARTITION_BY_NUM",
            plan_of(issues),
        )
        == [num_tasks] * 2
    )
    assert issues.drop("event_date").collect() == [("A", 2000, 0, 20, 1800, 2)]
