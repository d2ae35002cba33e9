"""Skew-resistant running aggregates over ordered series.

``Window.partitionBy("symbol").orderBy(...)`` sends all rows of a symbol to a single task, however many
there are. This module splits a skewed series into slices (see ``slicing``). The window is evaluated per
slice and then combined with a single carry-over value aggregated from the other slices::

    Series(ticks, ["symbol"], ["timestamp", "tick_id"]).scan(before={"peak": max_fold(F.col("price"))})
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickgauge.functions.statistics import add_summaries, merge_summaries, summarize
from tickgauge.operators.slicing import SLICE_COLUMN, SLICES_PER_TASK, SliceBoundaries
from tickgauge.session import task_count


class Fold(NamedTuple):
    """A running aggregate that can be computed per slice and merged across slices.

    Attributes:
        running: Aggregates over a window frame within one slice.
        total: Aggregates a whole slice. Receives an aggregate function that selects a column's last
            non-null value in the scan direction.
        carried: Aggregates slice totals over a window frame to produce the carry-over value.
        combine: Merges the carry-over value with the running value.
    """

    running: Callable[[WindowSpec], Column]
    total: Callable[[Callable[[Column], Column]], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def nearest(value: Column) -> Fold:
    """Build a fold for the nearest non-null ``value``, or null if there is none."""
    return Fold(
        running=lambda frame: F.last(value, ignorenulls=True).over(frame),
        total=lambda last_non_null: last_non_null(value),
        carried=lambda totals, frame: F.last(totals, ignorenulls=True).over(frame),
        combine=lambda carried, running: F.coalesce(running, carried),
    )


def max_fold(value: Column) -> Fold:
    """Build a fold for the running maximum of ``value``, or null if there are no values."""
    return Fold(
        running=lambda frame: F.max(value).over(frame),
        total=lambda _: F.max(value),
        carried=lambda totals, frame: F.max(totals).over(frame),
        combine=F.greatest,
    )


def total(value: Column) -> Fold:
    """Build a fold for the running sum of ``value``, or 0 if there are no values."""
    return Fold(
        running=lambda frame: F.zeroifnull(F.sum(value).over(frame)),
        total=lambda _: F.sum(value),
        carried=lambda totals, frame: F.sum(totals).over(frame),
        combine=lambda carried, running: F.zeroifnull(carried) + running,
    )


def summary_fold(price: Column) -> Fold:
    """Build a fold for the count, mean and standard deviation of the non-null prices."""
    return Fold(
        running=lambda frame: summarize(price, frame),
        total=lambda _: summarize(price),
        carried=merge_summaries,
        combine=add_summaries,
    )


class Series:
    """A DataFrame treated as one ordered series per key.

    The constructor scans the input to choose slice boundaries, so materialize an expensive input first or
    pass a ``guide``.

    Args:
        df: The input rows. Key and order columns must not be null.
        keys: The columns that identify a series; empty for a single series over all rows.
        order: Numeric or timestamp columns that order a series. Together they must be unique within it,
            unless ``ties`` is set.
        ties: Allow ties on ``order``, which must then be a single integer or timestamp column. Tied rows
            neither precede nor follow each other, and are salted across tasks using their other columns.
        guide: A cheaper DataFrame with roughly the same keys and order values, to sample boundaries from.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        ties: bool = False,
        guide: DataFrame | None = None,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._columns = df.columns
        self._ties = ties
        self._ranks = [
            (
                F.unix_micros(name)
                if isinstance(df.schema[name].dataType, TimestampType)
                else F.col(name)
            )
            for name in order
        ]
        series_hash = F.xxhash64(*keys) if keys else F.lit(0)
        sort_key = F.struct(
            *(
                value.alias(f"c{i}")
                for i, value in enumerate([series_hash, *self._ranks])
            )
        )
        boundaries = SliceBoundaries.choose(df if guide is None else guide, sort_key)
        self._has_cuts = bool(boundaries)
        self._is_split = boundaries.is_split(series_hash)
        self.sliced = boundaries.assign(df, sort_key)

    def scan(
        self,
        before: Mapping[str, Fold] | None = None,
        after: Mapping[str, Fold] | None = None,
    ) -> DataFrame:
        """Add one column per fold, aggregated over the rows strictly before or after each row."""
        passes = [
            (folds, forward)
            for folds, forward in ((before, True), (after, False))
            if folds
        ]
        df = self.sliced
        partition_cols = [*self.keys, SLICE_COLUMN]
        if self._ties and self._has_cuts:
            # Rows tied on a boundary are outside each other's frames, so they can safely be salted across tasks.
            salt = F.pmod(
                F.xxhash64(*self._columns),
                F.lit(SLICES_PER_TASK * task_count(df.sparkSession)),
            )
            df = df.withColumn(
                "_salt", F.when(F.col(SLICE_COLUMN).bitwiseAND(1) == 1, salt)
            )
            partition_cols = [*partition_cols, "_salt"]
        for folds, forward in passes:
            frame = _exclusive_frame(
                Window.partitionBy(*partition_cols),
                self._ranks,
                forward,
                by_value=self._ties,
            )
            df = df.withColumns(
                {name: fold.running(frame) for name, fold in folds.items()}
            )
        all_folds = {name: fold for folds, _ in passes for name, fold in folds.items()}
        if self._has_cuts:
            df = df.join(
                F.broadcast(self._carried(passes)), [*self.keys, SLICE_COLUMN], "left"
            ).withColumns(
                {
                    name: fold.combine(F.col(f"_carried_{name}"), F.col(name))
                    for name, fold in all_folds.items()
                }
            )
        return df.select(*self._columns, *all_folds)

    def split_rows(self) -> DataFrame | None:
        """Return the sliced rows of the series that were split, or None if no series was split."""
        return self.sliced.filter(self._is_split) if self._has_cuts else None

    def _carried(self, passes: Sequence[tuple[Mapping[str, Fold], bool]]) -> DataFrame:
        """Compute each slice's carry-over from earlier slices in scan order: at most three rows per boundary."""
        total_exprs, carry_exprs = [], {}
        for folds, forward in passes:
            frame = _exclusive_frame(
                Window.partitionBy(*self.keys or [F.lit(0)]),
                [F.col(SLICE_COLUMN)],
                forward,
            )
            for name, fold in folds.items():
                total_exprs.append(
                    fold.total(self._closest(forward)).alias(f"_total_{name}")
                )
                carry_exprs[f"_carried_{name}"] = fold.carried(
                    F.col(f"_total_{name}"), frame
                )
        slice_totals = (
            self.split_rows().groupBy(*self.keys, SLICE_COLUMN).agg(*total_exprs)
        )
        return slice_totals.withColumns(carry_exprs).select(
            *self.keys, SLICE_COLUMN, *carry_exprs
        )

    def _closest(self, forward: bool) -> Callable[[Column], Column]:
        agg_func = F.max_by if forward else F.min_by
        return lambda value: agg_func(
            value, F.when(value.isNotNull(), F.struct(*self._ranks))
        )


def _exclusive_frame(
    window: WindowSpec, order: Sequence[Column], forward: bool, by_value: bool = False
) -> WindowSpec:
    ordered = window.orderBy(
        *(column.asc() if forward else column.desc() for column in order)
    )
    between = ordered.rangeBetween if by_value else ordered.rowsBetween
    return between(Window.unboundedPreceding, -1)
