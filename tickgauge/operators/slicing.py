"""Range partitioning of skewed series into slices of consecutive rows.

Slices are sized by row count rather than time, so a burst within one minute or at one timestamp is split too.
Boundaries come from a small random sample. They affect only load balancing, never the results.

A row's *sort key* is a struct containing the hash of its series keys followed by its order values.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.scratch import cached
from tickgauge.session import get_min_slice_rows, task_count

SLICE_COLUMN = "_slice"
SLICES_PER_TASK = 16
SAMPLES_PER_SLICE = 16
# Caps the collected sample, the boundary list and any per-slice state, regardless of input size.
MAX_SLICES = 20_000


@dataclass(frozen=True)
class SliceBoundaries:
    """The sort keys, in ascending order, at which series are split."""

    places: pa.Table

    @classmethod
    def choose(cls, df: DataFrame, sort_key: Column) -> Self:
        """Scan ``df`` once and choose evenly spaced boundaries within each series that fills at least two slices."""
        spark = df.sparkSession
        sort_keys = df.select(sort_key.alias("place")).select("place.*")
        target_samples = SAMPLES_PER_SLICE * min(
            SLICES_PER_TASK * task_count(spark), MAX_SLICES
        )
        # Sample densely enough for the minimum slice size, then downsample if the input is large.
        initial_fraction = min(1.0, SAMPLES_PER_SLICE / get_min_slice_rows(spark))
        with cached(sort_keys.sample(fraction=initial_fraction, seed=0)) as sample:
            downsampled = sample.sample(
                fraction=target_samples / max(sample.count(), target_samples),
                seed=MAX_SLICES,
            )
            sampled_keys = downsampled.toArrow().sort_by(
                [(name, "ascending") for name in sort_keys.columns]
            )
        _, start_indices, counts = np.unique(
            sampled_keys[0].to_numpy(), return_index=True, return_counts=True
        )
        rank_in_series = np.arange(1, len(sampled_keys) + 1) - np.repeat(
            start_indices, counts
        )
        is_boundary = (rank_in_series % SAMPLES_PER_SLICE == 0) & np.repeat(
            counts >= 2 * SAMPLES_PER_SLICE, counts
        )
        return cls(sampled_keys.filter(is_boundary))

    def __len__(self) -> int:
        return len(self.places)

    def is_split(self, series_hash: Column) -> Column:
        """Return whether the series with this hash has any slice boundary."""
        return series_hash.isin(self.places[0].unique().to_pylist())

    def assign(self, df: DataFrame, sort_key: Column) -> DataFrame:
        """Add ``SLICE_COLUMN``: ``2i`` above ``i`` boundaries, ``2i + 1`` exactly on the next, and 0 in an unsplit series.

        The binary search is unrolled into one projection per step, which keeps it in generated code. The boundaries
        are a scalar subquery, since a literal would be copied into the plan and into every task once per step.
        """
        if not self:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        boundary_array = pa.ListArray.from_arrays(
            [0, len(self)], self.places.to_struct_array().combine_chunks()
        )
        boundaries = df.sparkSession.createDataFrame(
            pa.table({"cuts": boundary_array})
        ).scalar()
        row_key = F.col("_place")
        num_below = F.col("_below")
        is_split = self.is_split(sort_key[self.places.column_names[0]])
        search_state = df.withColumns(
            {"_place": F.when(is_split, sort_key), "_below": F.lit(0)}
        )
        for bit in reversed(range(len(self).bit_length())):
            candidate = num_below + (1 << bit)
            is_above = row_key.isNotNull() & (
                F.get(boundaries, candidate - 1) < row_key
            )
            search_state = search_state.withColumn(
                "_below", F.when(is_above, candidate).otherwise(num_below)
            )
        on_boundary = F.when(F.get(boundaries, num_below) == row_key, 1).otherwise(0)
        return search_state.withColumn(SLICE_COLUMN, 2 * num_below + on_boundary).drop(
            "_place", "_below"
        )
