"""Grouped operations with bounded task memory, regardless of group size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.scratch import materialize

# Maximum number of rows from one group that a task may hold in memory.
MAX_GROUP_ROWS = 200_000
# Sending a frame back to Spark costs about as much as computing a small one, so output frames are batched.
_FRAMES_PER_BATCH = 16
# Number of bytes a task buffers before bundling rows by key.
_BUNDLING_BYTES = 16 << 20

GroupProcessor = Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Rows are reduced map-side before the shuffle."""
    return top_n_per_key(
        rows, keys, [F.col(name).desc() for name in order], 1, "_rank"
    ).drop("_rank")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Rows are reduced map-side before the shuffle."""
    return top_n_per_key(
        rows, keys, [F.col(name).asc() for name in order], 1, "_rank"
    ).drop("_rank")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked in ``rank_col``. Spark also applies the limit before the shuffle."""
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= n)


def count_batch_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate identical rows within each Arrow batch, recording their count in ``copies``.

    A streaming join shuffles all duplicates of a row to the same task. Running this stateless, shuffle-free
    step before the join reduces a burst of redeliveries to one row per batch.
    """

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "copies"}
            ).to_batches()

    return rows.mapInArrow(count_duplicates, f"{rows.schema.toDDL()}, copies bigint")


def bundle_rows(
    rows: DataFrame, keys: Sequence[str], output_col: str, max_size: int = 128
) -> DataFrame:
    """Pack each key's rows into ``output_col`` arrays of at most ``max_size`` structs of the non-key columns.

    A streaming join has a fixed cost per row stored or looked up, so run this before the join. It is stateless and
    never waits for a later micro-batch. Every row appears in exactly one array, but arrays may not be full.
    """
    keys, value_cols = list(keys), rows.drop(*keys).columns

    def build_bundles(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        indexed = table.select(keys).append_column(
            "_row", pa.array(np.arange(len(table)))
        )
        row_ids = (
            indexed.group_by(keys, use_threads=False)
            .aggregate([("_row", "list")])["_row_list"]
            .combine_chunks()
        )
        order = row_ids.flatten().to_numpy()
        offsets = row_ids.offsets.to_numpy()
        starts = np.flatnonzero(
            (np.arange(len(table)) - np.repeat(offsets[:-1], np.diff(offsets)))
            % max_size
            == 0
        )
        structs = (
            table.select(value_cols).take(order).to_struct_array().combine_chunks()
        )
        arrays = pa.ListArray.from_arrays(
            np.append(starts, len(table)).astype(np.int32), structs
        )
        yield from table.select(keys).take(order[starts]).append_column(
            output_col, arrays
        ).to_batches()

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUNDLING_BYTES:
                yield from build_bundles(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from build_bundles(buffer)

    schema = rows.select(
        *keys, F.array(F.struct(*value_cols)).alias(output_col)
    ).schema.toNullable()
    return rows.repartition(*keys).mapInArrow(bundle_partition, schema)


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most ``max_rows`` rows, and those of larger groups (None if there are none)."""
    skewed_keys = (
        rows.groupBy(*keys).count().where(F.col("count") > max_rows).select(*keys)
    )
    if skewed_keys.isEmpty():
        return rows, None
    skewed_keys = materialize(skewed_keys, "crowded-groups")
    return rows.join(skewed_keys, list(keys), "left_anti"), rows.join(
        skewed_keys, list(keys), "left_semi"
    )


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: GroupProcessor,
    schema: str,
) -> DataFrame:
    """Pass each group to ``func`` as an iterator of small frames sorted by ``order``, without buffering the group."""
    keys = list(keys)

    def process_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices = (
            group_slice
            for batch in batches
            for group_slice in batch.groupby(keys, sort=False)
        )
        for key, group_slices in groupby(slices, key=itemgetter(0)):
            yield from filter(len, func(key, map(itemgetter(1), group_slices)))

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = process_groups(batches)
        while output_frames := list(islice(frames, _FRAMES_PER_BATCH)):
            yield pd.concat(output_frames, ignore_index=True)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInPandas(process_partition, schema)
    )


def map_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``func`` on batches of complete groups, along with each row's zero-based group ID.

    For many small groups this is much cheaper than one call per group. Group sizes must be bounded.
    """
    keys = list(keys)

    def get_group_ids(frame: pd.DataFrame) -> np.ndarray:
        return frame.groupby(keys, sort=False).ngroup().to_numpy()

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_group = None
        for batch in batches:
            frame = pd.concat([pending_group, batch], ignore_index=True)
            group_ids = get_group_ids(frame)
            last_group_start = np.searchsorted(group_ids, group_ids[-1])
            if last_group_start:
                yield func(frame.iloc[:last_group_start], group_ids[:last_group_start])
            pending_group = frame.iloc[last_group_start:]
        if pending_group is not None:
            yield func(pending_group, get_group_ids(pending_group))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(process_partition, schema)
    )
