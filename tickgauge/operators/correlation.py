"""Exact correlations of minute returns between symbols, without materializing a row per pair.

Symbols are hash-partitioned into blocks, and the correlation matrix is split into one tile per pair of blocks. A task
streams a tile's returns a few hours at a time, accumulates pairwise sums by matrix multiplication, and reduces the
finished tile locally to a few rows per symbol. No task holds more than one tile, so memory is bounded.

When there are fewer tiles than tasks, each tile is sharded by time across several tasks. Only then are partial sums
shuffled, once per task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickgauge.functions.timebins import HOUR, MINUTE, bin_offset, seconds_to_micros
from tickgauge.operators.components import connected_components
from tickgauge.operators.groups import top_n_per_key, map_sorted_groups
from tickgauge.operators.market import (
    MIN_RETURNS,
    summarize_returns,
    materialize_returns,
)
from tickgauge.scratch import materialize
from tickgauge.session import task_count

# Memory budget for one tile, and the cost per symbol pair: six sums plus temporary arrays.
TILE_BYTES_SETTING = "spark.tickgauge.correlationTileBytes"
_DEFAULT_TILE_BYTES = 1 << 30
_BYTES_PER_PAIR = 200
_MIN_BLOCK_SYMBOLS = 256

# Sums are computed one time chunk at a time, and a tile is split across at most _MAX_SHARDS tasks.
_TIME_CHUNK_SECONDS = 4 * HOUR
_MAX_SHARDS = 256
# A centered sum of squares below this fraction of the raw one is rounding error on constant returns.
_VARIANCE_TOLERANCE = 1e-12
_TILE_KEY = ["row_block", "column_block"]
_SHARD_SCHEMA = "row_block int, column_block int, share int, symbols map<int, string>, peers map<int, string>, sums binary"


class _TileSums(NamedTuple):
    """A tile's symbols by slot and, per pair over its common minutes, the count and sums of x, y, x^2, y^2 and xy."""

    symbols: dict[int, str]
    peers: dict[int, str]
    sums: np.ndarray


class Tile(NamedTuple):
    """Correlations between two blocks of symbols, each sorted by code point; NaN where undefined."""

    symbols: np.ndarray
    peers: np.ndarray
    correlations: np.ndarray
    common_minutes: np.ndarray

    def transposed(self) -> "Tile":
        """Return the tile with symbols and peers swapped."""
        return Tile(
            self.peers, self.symbols, self.correlations.T, self.common_minutes.T
        )


def find_correlated_peers(
    ticks: DataFrame,
    top_n: int = 3,
    min_minutes: int = MIN_RETURNS,
    block_size: int | None = None,
) -> DataFrame:
    """Return each symbol's ``top_n`` peers, ranked by correlation of returns over their common minutes."""

    def select_top_peers(tile: Tile) -> pd.DataFrame:
        top_indices = np.argsort(
            -np.round(tile.correlations, 9), axis=1, kind="stable"
        )[:, :top_n]
        rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
        columns = top_indices.ravel()
        top_peers = {
            "symbol": tile.symbols[rows],
            "peer": tile.peers[columns],
            "correlation": tile.correlations[rows, columns],
            "common_minutes": tile.common_minutes[rows, columns],
        }
        return pd.DataFrame(top_peers).dropna()

    schema = "symbol string, peer string, correlation double, common_minutes bigint"
    candidates = _reduce_tiles(ticks, select_top_peers, schema, min_minutes, block_size)
    ranked = top_n_per_key(
        candidates, ["symbol"], [F.round("correlation", 9).desc(), F.col("peer")], top_n
    )
    return ranked.select("symbol", "rank", "peer", "correlation", "common_minutes")


def find_comoving_groups(
    ticks: DataFrame,
    threshold: float = 0.6,
    min_minutes: int = MIN_RETURNS,
    block_size: int | None = None,
) -> DataFrame:
    """Group symbols into connected components, linking pairs whose correlation is at least ``threshold``."""

    def summarize_links(tile: Tile) -> pd.DataFrame:
        """Return each linked symbol's link count and a single edge to its component root within the tile."""
        adjacency = np.round(tile.correlations, 9) >= threshold
        nodes = np.union1d(tile.symbols, tile.peers)
        rows, columns = np.nonzero(adjacency)
        symbol_ids = np.searchsorted(nodes, tile.symbols)
        roots = _find_component_roots(
            len(nodes), symbol_ids[rows], np.searchsorted(nodes, tile.peers)[columns]
        )
        edges = pd.DataFrame(
            {
                "symbol": tile.symbols,
                "other": nodes[roots[symbol_ids]],
                "links": adjacency.sum(axis=1),
            }
        )
        return edges[edges["links"] > 0]

    schema = "symbol string, other string, links bigint"
    links = materialize(
        _reduce_tiles(ticks, summarize_links, schema, min_minutes, block_size), "links"
    )
    roots = connected_components(links.select(F.col("symbol").alias("node"), "other"))
    combined = ticks.select("symbol").distinct()
    for df in (
        links.select("symbol", "links"),
        roots.withColumnRenamed("node", "symbol"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    members = combined.groupBy("symbol").agg(
        F.coalesce(F.min("root"), "symbol").alias("group_symbol"),
        F.zeroifnull(F.sum("links")).alias("links"),
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).count()
    group_size = (F.zeroifnull("count") + 1).alias("group_size")
    return members.join(non_root_counts, "group_symbol", "left").select(
        "symbol", "group_symbol", group_size, "links"
    )


def choose_block_count(spark: SparkSession, num_symbols: int) -> int:
    """Return the fewest blocks that fit in memory and keep tasks busy, as each return is shuffled once per block."""
    max_block_size = math.sqrt(
        int(spark.conf.get(TILE_BYTES_SETTING, str(_DEFAULT_TILE_BYTES)))
        / _BYTES_PER_PAIR
    )
    blocks_for_parallelism = min(
        math.sqrt(2 * task_count(spark)), num_symbols / _MIN_BLOCK_SYMBOLS
    )
    return math.ceil(max(num_symbols / max_block_size, blocks_for_parallelism))


def _reduce_tiles(
    ticks: DataFrame,
    reducer: Callable[[Tile], pd.DataFrame],
    schema: str,
    min_minutes: int,
    block_size: int | None,
) -> DataFrame:
    """Apply ``reducer`` to every tile of the correlation matrix."""
    returns = materialize_returns(ticks)
    symbols = summarize_returns(returns, min_minutes).select("symbol")
    num_symbols = max(1, symbols.count())
    num_blocks = (
        math.ceil(num_symbols / block_size)
        if block_size
        else choose_block_count(ticks.sparkSession, num_symbols)
    )
    tiled = _replicate_to_tiles(returns, symbols, num_blocks)

    def apply_reducer(key: tuple, total: _TileSums) -> Iterator[pd.DataFrame]:
        if total.symbols:
            on_diagonal = key[0] == key[1]
            tile = _correlate(total, min_minutes, on_diagonal)
            yield from map(
                reducer, [tile] if on_diagonal else [tile, tile.transposed()]
            )

    def reduce_unsharded_tile(
        key: tuple, frames: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        return apply_reducer(key, _added(_compute_chunk_sums(key, frames)))

    def reduce_sharded_tile(
        key: tuple, frames: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        return apply_reducer(key, _added(_deserialize_shard_sums(frames)))

    num_shards = min(
        task_count(ticks.sparkSession) // math.comb(num_blocks + 1, 2), _MAX_SHARDS
    )
    if num_shards < 2:
        return map_sorted_groups(
            tiled, _TILE_KEY, ["stretch"], reduce_unsharded_tile, schema
        )
    sharded = tiled.withColumn("share", F.pmod("stretch", F.lit(num_shards)))
    shard_sums = map_sorted_groups(
        sharded,
        [*_TILE_KEY, "share"],
        ["stretch"],
        _serialize_shard_sums,
        _SHARD_SCHEMA,
    )
    return map_sorted_groups(
        shard_sums, _TILE_KEY, ["share"], reduce_sharded_tile, schema
    )


def _replicate_to_tiles(
    returns: DataFrame, symbols: DataFrame, num_blocks: int
) -> DataFrame:
    """Collect returns into arrays per symbol and time chunk, and replicate them to every tile using their block."""
    assignments = symbols.withColumn(
        "block", F.pmod(F.xxhash64("symbol"), F.lit(num_blocks)).cast("int")
    ).withColumn(
        "slot", F.row_number().over(Window.partitionBy("block").orderBy("symbol")) - 1
    )
    minute = (
        bin_offset("timestamp", _TIME_CHUNK_SECONDS) / seconds_to_micros(MINUTE)
    ).cast("int")
    chunks = (
        returns.groupBy(
            "symbol",
            F.floor(F.unix_seconds("timestamp") / _TIME_CHUNK_SECONDS).alias("stretch"),
        )
        .agg(
            F.collect_list(F.struct(minute.alias("minute"), "log_return")).alias(
                "series"
            )
        )
        .select("symbol", "stretch", "series.minute", "series.log_return")
    )
    return (
        chunks.join(assignments, "symbol")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "row_block": F.least("block", "other"),
                "column_block": F.greatest("block", "other"),
            }
        )
    )


def _compute_chunk_sums(
    key: tuple, frames: Iterator[pd.DataFrame]
) -> Iterator[_TileSums]:
    """Yield partial sums for each time chunk in which both of the tile's blocks have returns."""
    slices = (
        chunk_slice
        for frame in frames
        for chunk_slice in frame.groupby("stretch", sort=False)
    )
    for _, chunk_slices in groupby(slices, key=itemgetter(0)):
        chunk = pd.concat(map(itemgetter(1), chunk_slices))
        sides = [chunk[chunk["block"] == block] for block in key[:2]]
        if not any(side.empty for side in sides):
            (has_x, x), (has_y, y) = map(_as_matrix, sides)
            sums = np.stack(
                [
                    has_x @ has_y.T,
                    x @ has_y.T,
                    has_x @ y.T,
                    x**2 @ has_y.T,
                    has_x @ y.T**2,
                    x @ y.T,
                ]
            )
            yield _TileSums(
                *(
                    dict(zip(side["slot"].tolist(), side["symbol"], strict=True))
                    for side in sides
                ),
                sums,
            )


def _as_matrix(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build a presence mask and a matrix of returns, with one row per slot and one column per minute of the chunk."""
    mask, values = np.zeros((2, side["slot"].max() + 1, _TIME_CHUNK_SECONDS // MINUTE))
    indices = np.repeat(
        side["slot"].to_numpy(), side["minute"].map(len)
    ), np.concatenate(side["minute"].tolist())
    mask[indices], values[indices] = 1.0, np.concatenate(side["log_return"].tolist())
    return mask, values


def _added(partials: Iterable[_TileSums]) -> _TileSums:
    """Merge a tile's partial sums, zero-padding the total when a partial introduces higher slots."""
    symbols = {}
    peers = {}
    total = np.zeros((6, 0, 0))
    for partial in partials:
        symbols |= partial.symbols
        peers |= partial.peers
        if (
            padding := np.maximum(np.subtract(partial.sums.shape, total.shape), 0)
        ).any():
            total = np.pad(total, [(0, width) for width in padding])
        total[:, : partial.sums.shape[1], : partial.sums.shape[2]] += partial.sums
    return _TileSums(symbols, peers, total)


def _serialize_shard_sums(
    key: tuple, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    symbols, peers, sums = _added(_compute_chunk_sums(key, frames))
    if symbols:
        yield pd.DataFrame([(*key, symbols, peers, sums.tobytes())])


def _deserialize_shard_sums(frames: Iterator[pd.DataFrame]) -> Iterator[_TileSums]:
    for shard in (shard for frame in frames for shard in frame.itertuples()):
        shape = 6, max(shard.symbols) + 1, max(shard.peers) + 1
        yield _TileSums(
            shard.symbols, shard.peers, np.frombuffer(shard.sums).reshape(shape)
        )


def _correlate(total: _TileSums, min_minutes: int, on_diagonal: bool) -> Tile:
    symbols = pd.Series(total.symbols).sort_index()
    peers = pd.Series(total.peers).sort_index()
    count, x, y, xx, yy, xy = total.sums[:, symbols.index][:, :, peers.index]
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_xx = xx - x * x / count
        centered_yy = yy - y * y / count
        pearson = np.clip(
            (xy - x * y / count) / np.sqrt(centered_xx * centered_yy), -1.0, 1.0
        )
    is_defined = (
        (count >= min_minutes)
        & (centered_xx > _VARIANCE_TOLERANCE * xx)
        & (centered_yy > _VARIANCE_TOLERANCE * yy)
    )
    correlations = np.where(is_defined, pearson, np.nan)
    if on_diagonal:
        correlations = (correlations + correlations.T) / 2
        np.fill_diagonal(correlations, np.nan)
    return Tile(
        symbols.to_numpy(), peers.to_numpy(), correlations, count.astype(np.int64)
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given edges ``left[i]``-``right[i]``."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, min_roots)
        np.minimum.at(roots, right, min_roots)
        roots = roots[roots]
    return roots
