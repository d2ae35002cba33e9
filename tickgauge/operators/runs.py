"""Run detection (gaps and islands): maximal sequences of consecutive rows with the same value and bounded time gaps."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickgauge.functions.timebins import add_seconds
from tickgauge.operators.series import Series
from tickgauge.operators.slicing import SLICE_COLUMN

Reducer = Callable[[str], Column]


def find_runs(
    series: Series,
    value_col: str,
    max_gap: int,
    measures: Mapping[str, Reducer],
    keep: Column,
) -> DataFrame:
    """Return one row per run: the series keys, ``value_col``, ``start_time``, ``end_time``, ``length`` and measures.

    Runs are first detected within each slice. Only a slice's first and last run can cross a slice boundary,
    so only those two are brought together per series and merged; a run may span any number of slices.

    Args:
        series: The input series. Its first order column must be the event time.
        value_col: The column that is constant within a run; a row where it is null forms its own run.
        max_gap: The maximum gap, in seconds, between consecutive rows of a run.
        measures: Columns to aggregate per run, each with a function that can also merge its own
            partial results, such as ``min``, ``max`` or ``sum``.
        keep: The filter condition applied to complete runs.
    """
    reducers = {"start_time": F.min, "end_time": F.max, "length": F.sum, **measures}
    agg_exprs = [
        reducer(name).alias(name)
        for name, reducer in {**reducers, "_at_edge": F.bool_or}.items()
    ]

    def continues_run(window: WindowSpec) -> Column:
        within_gap = F.col("start_time") <= add_seconds(
            F.lag("end_time").over(window), max_gap
        )
        return (F.col(value_col) == F.lag(value_col).over(window)) & within_gap

    def merge_runs(df: DataFrame, partition_col: str, window: WindowSpec) -> DataFrame:
        start_flag = F.when(F.col("_continues"), 0).otherwise(1)
        with_run_id = df.withColumn(
            "_run",
            F.sum(start_flag).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        return with_run_id.groupBy(*series.keys, partition_col, "_run", value_col).agg(
            *agg_exprs
        )

    event_time = F.col(series.order[0])
    slice_window = Window.partitionBy(*series.keys, SLICE_COLUMN).orderBy(*series.order)
    flagged = series.sliced.withColumns(
        {"start_time": event_time, "end_time": event_time, "length": F.lit(1)}
    ).withColumns(
        {
            "_continues": continues_run(slice_window),
            "_may_go_on": F.col(value_col) == F.lead(value_col).over(slice_window),
            "_at_edge": F.lag("end_time").over(slice_window).isNull()
            | F.lead("end_time").over(slice_window).isNull(),
        }
    )
    # Most rows are single-row runs that fail the filter, so drop them before numbering and aggregating.
    candidates = flagged.filter(
        F.col("_continues") | F.col("_may_go_on") | F.col("_at_edge") | keep
    )
    slice_runs = merge_runs(candidates, SLICE_COLUMN, slice_window).filter(
        F.col("_at_edge") | keep
    )

    # Boundary runs share their series' null ``_lane`` partition; each complete run gets its own partition.
    with_merge_key = slice_runs.withColumn(
        "_lane", F.when(~F.col("_at_edge"), F.struct(SLICE_COLUMN, "_run"))
    )
    merge_window = Window.partitionBy(*series.keys, "_lane").orderBy(
        SLICE_COLUMN, "_run"
    )
    is_new_slice = F.col(SLICE_COLUMN) != F.lag(SLICE_COLUMN).over(merge_window)
    runs = merge_runs(
        with_merge_key.withColumn(
            "_continues", is_new_slice & continues_run(merge_window)
        ),
        "_lane",
        merge_window,
    )
    return runs.filter(keep).select(*series.keys, value_col, *reducers)
