"""Approximate nearest neighbour search over z-scored price shapes, using a forest of random Voronoi trees.

Each tree assigns shapes to the nearest of a few random pivots and splits the resulting cells recursively, until no
leaf exceeds a fixed size. Shapes are compared only within a leaf. Neighbours separated in one tree can share a leaf in
another, so the work per shape grows only with tree depth, and no task holds more than one cell of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.timebins import MINUTE, bin_end, add_seconds
from tickgauge.operators.bars import minute_closes
from tickgauge.operators.groups import MAX_GROUP_ROWS, top_n_per_key
from tickgauge.scratch import Scratch, materialize

DEFAULT_NUM_TREES = 16
DEFAULT_LEAF_SIZE = 1024

# Maximum number of child cells per split.
_MAX_FAN_OUT = 64
_SHAPE_KEY = ["symbol", "end"]
_INDEXED_SHAPE_SCHEMA = "symbol string, end bigint, shape array<double>, cell bigint"
_MATCH_SCHEMA = (
    "symbol string, end bigint, peer_symbol string, peer_end bigint, distance double"
)


def extract_price_shapes(ticks: DataFrame, minutes: int = 15) -> DataFrame:
    """Return the standardized minute closes (``shape``) per tumbling window, skipping incomplete or constant windows."""
    window_end = bin_end(add_seconds("timestamp", -MINUTE), minutes * MINUTE).alias(
        "window_end"
    )
    windows = (
        minute_closes(ticks)
        .groupBy("symbol", window_end)
        .agg(
            F.sort_array(F.collect_list(F.struct("timestamp", "close_price")))[
                "close_price"
            ].alias("closes"),
            F.min("close_price").alias("low"),
            F.max("close_price").alias("high"),
        )
    )
    valid_windows = windows.filter(
        (F.size("closes") == minutes) & (F.col("low") < F.col("high"))
    )
    # Shapes are scale-invariant, so min-max normalize first to avoid overflow or underflow when squaring.
    normalized = F.transform(
        "closes", lambda close: (close - F.col("low")) / (F.col("high") - F.col("low"))
    )
    centred = F.transform("levels", lambda x: x - F.col("mean"))
    stddev = F.sqrt(_array_sum(F.transform("centred", lambda x: x * x)) / (minutes - 1))
    scaled = valid_windows.withColumn("levels", normalized).withColumn(
        "mean", _array_sum(F.col("levels")) / minutes
    )
    scaled = scaled.withColumn("centred", centred).withColumn("deviation", stddev)
    shape = F.transform("centred", lambda x: x / F.col("deviation"))
    return scaled.select("symbol", "window_end", shape.alias("shape"))


def find_nearest_shapes(
    shapes: DataFrame,
    k: int = 3,
    trees: int = DEFAULT_NUM_TREES,
    leaf_shapes: int = DEFAULT_LEAF_SIZE,
    task_shapes: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find each shape's ``k`` approximate nearest neighbours by Euclidean distance.

    More ``trees`` or larger leaves improve recall. The search is exact for up to ``leaf_shapes`` shapes.
    """
    df = shapes.select("symbol", F.unix_seconds("window_end").alias("end"), "shape")
    quantized_shape = F.transform("shape", lambda x: F.rint(x * 1e8).cast("long"))
    df = materialize(df, "shapes").withColumn("outline", quantized_shape)
    # Pegged prices produce many duplicates of one shape. At most ``k + 1`` of them are needed as neighbours,
    # so index only those and match the rest against them, which keeps duplicates from skewing a cell.
    indexed = materialize(
        top_n_per_key(
            df, ["outline"], [F.col(name) for name in _SHAPE_KEY], k + 1, "copy"
        ),
        "filed",
    )
    representatives = indexed.filter(F.col("copy") <= k).select(
        "outline",
        *(F.col(name).alias(f"peer_{name}") for name in (*_SHAPE_KEY, "shape")),
    )
    duplicate_keys = indexed.filter(F.col("copy") > k).select("outline")
    duplicate_pairs = (
        df.join(duplicate_keys, "outline", "left_semi")
        .join(indexed, _SHAPE_KEY, "left_anti")
        .join(representatives, "outline")
    )
    distance = F.sqrt(
        _array_sum(F.zip_with("shape", "peer_shape", lambda a, b: (a - b) * (a - b)))
    ).alias("distance")
    duplicate_matches = duplicate_pairs.select(
        *_SHAPE_KEY, "peer_symbol", "peer_end", distance
    )

    candidates = _search_leaves(
        indexed.select(*_SHAPE_KEY, "shape"), k, trees, leaf_shapes, task_shapes
    ).unionByName(duplicate_matches)
    top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "peer_symbol", "peer_end"))),
        1,
        k,
    )
    ranked = (
        candidates.groupBy(*_SHAPE_KEY)
        .agg(top_k.alias("best"))
        .select(*_SHAPE_KEY, F.posexplode("best").alias("at", "match"))
    )
    return ranked.select(
        "symbol",
        F.timestamp_seconds("end").alias("window_end"),
        (F.col("at") + 1).alias("rank"),
        "match.peer_symbol",
        F.timestamp_seconds("match.peer_end").alias("peer_end"),
        "match.distance",
    )


def iter_tree_leaves(
    points: np.ndarray, leaf_shapes: int, seed: int
) -> Iterator[np.ndarray]:
    """Build one random tree over the rows of ``points`` and yield the row indices of each leaf."""
    rng = np.random.default_rng(seed)
    cells = [np.arange(len(points))]
    while cells:
        if len(cell := cells.pop()) <= leaf_shapes:
            yield cell
        else:
            pivots = rng.choice(cell, _fan_out(len(cell), leaf_shapes), replace=False)
            nearest = _similarity_matrix(points[cell], points[pivots]).argmax(axis=1)
            cells += [cell[nearest == pivot] for pivot in np.unique(nearest)]


def _search_leaves(
    shapes: DataFrame, k: int, trees: int, leaf_shapes: int, task_shapes: int
) -> DataFrame:
    """Find each shape's nearest neighbours in each of its leaves, padding undersized leaves with fallback shapes."""
    if min(leaf_shapes, task_shapes) <= k:
        raise ValueError("a leaf must hold more shapes than are wanted as matches")
    fallbacks = shapes.orderBy(*_SHAPE_KEY).limit(k + 1).toArrow()

    def search_cell(key: tuple[pa.Scalar], cell: pa.Table) -> pa.Table:
        candidates = pa.concat_tables(
            [cell.select(fallbacks.column_names), fallbacks],
            promote_options="permissive",
        )
        points, query_indices, peer_indices = _to_matrix(candidates), [], []
        for leaf in iter_tree_leaves(
            points[: len(cell)], leaf_shapes, abs(key[0].as_py())
        ):
            if len(leaf) <= k:
                query_indices.append(np.repeat(leaf, len(leaf) + len(fallbacks)))
                peer_indices.append(
                    np.tile(np.r_[leaf, len(cell) : len(candidates)], len(leaf))
                )
                continue
            similarity = _similarity_matrix(points[leaf], points[leaf])
            np.fill_diagonal(similarity, -np.inf)
            for _ in range(k):
                nearest = similarity.argmax(axis=1)
                similarity[np.arange(len(leaf)), nearest] = -np.inf
                query_indices.append(leaf)
                peer_indices.append(leaf[nearest])
        query_indices, peer_indices = np.concatenate(query_indices), np.concatenate(
            peer_indices
        )
        key_arrays = [
            candidates[name].take(indices)
            for indices in (query_indices, peer_indices)
            for name in _SHAPE_KEY
        ]
        distances = np.sqrt(
            sum(np.square(points[query_indices] - points[peer_indices]).T)
        )
        return pa.table(
            [*key_arrays, distances],
            [*_SHAPE_KEY, "peer_symbol", "peer_end", "distance"],
        )

    cells = _partition_into_cells(shapes, trees, task_shapes)
    return (
        cells.groupBy("cell")
        .applyInArrow(search_cell, _MATCH_SCHEMA)
        .filter("(symbol, end) != (peer_symbol, peer_end)")
    )


def _partition_into_cells(shapes: DataFrame, trees: int, task_shapes: int) -> DataFrame:
    """Assign each shape to one ``cell`` per tree, splitting cells larger than ``task_shapes`` across tasks."""

    def assign_to_pivots(members: pa.Table, pivots: pa.Table) -> pa.Table:
        nearest = (
            _similarity_matrix(
                _to_matrix(members), _to_matrix(pivots.sort_by("rank"))
            ).argmax(axis=1)
            if len(members)
            else []
        )
        return members.select([*_SHAPE_KEY, "shape", "cell"]).append_column(
            "child", pa.array(nearest, pa.int64())
        )

    cells = shapes.withColumn(
        "cell", F.explode(F.sequence(F.lit(1), F.lit(trees).cast("long")))
    )
    if shapes.count() <= task_shapes:
        return cells
    final_cells = cells.limit(0)
    row_hash = F.xxhash64(*_SHAPE_KEY, "cell")
    with Scratch() as scratch:
        while True:
            salt_counts = cells.groupBy("cell").agg(
                F.ceil(F.count("*") / task_shapes).alias("lanes")
            )
            if (
                oversized := materialize(salt_counts.filter("lanes > 1"), "large-cells")
            ).isEmpty():
                return final_cells.unionByName(scratch.keep(cells))
            final_cells = final_cells.unionByName(
                materialize(cells.join(oversized, "cell", "left_anti"), "cells")
            )
            members = cells.join(oversized, "cell")
            pivots = top_n_per_key(members, ["cell"], [row_hash], _MAX_FAN_OUT).filter(
                "rank <= 2 * lanes"
            )
            replicated_pivots = pivots.withColumn(
                "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
            )
            salted_members = members.withColumn(
                "lane", F.pmod(row_hash, "lanes")
            ).groupBy("cell", "lane")
            replicated_pivots = scratch.materialize(
                replicated_pivots, "pivots"
            ).groupBy("cell", "lane")
            assignments = salted_members.cogroup(replicated_pivots).applyInArrow(
                assign_to_pivots, f"{_INDEXED_SHAPE_SCHEMA}, child bigint"
            )
            child_cells = assignments.select(
                *_SHAPE_KEY, "shape", F.xxhash64("cell", "child").alias("cell")
            )
            cells = scratch.materialize(child_cells, "cells")
            scratch.drop_all_but(cells)


def _fan_out(cell_size: int, max_size: int) -> int:
    return min(_MAX_FAN_OUT, cell_size, math.ceil(2 * cell_size / max_size))


def _similarity_matrix(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Score the targets for each point; higher is nearer. Centring on a target preserves precision for tiny distances."""
    points = points - targets[0]
    targets = targets - targets[0]
    return points @ targets.T - np.square(targets).sum(axis=1) / 2


def _to_matrix(shapes: pa.Table) -> np.ndarray:
    return (
        shapes["shape"].combine_chunks().flatten().to_numpy().reshape(len(shapes), -1)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
