"""Test approximate and block-partitioned queries against exact results."""

import random

import numpy as np
import pytest

from tests.comparison import to_pandas, to_sorted_tuples, sql_frame
from tests.feeds import make_ticks_df
from tickgauge.operators import correlation, shapes
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.plans import live, prices, scores
from tickgauge.plans.definitions import load_sql_definitions
from tickgauge.sources.dataset import Dataset

SHAPES_SQL = """
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, timestamp - INTERVAL 1 MINUTE) + INTERVAL 15 MINUTE AS window_end,
    list(close_price ORDER BY timestamp) AS closes
FROM {{closes}}
GROUP BY ALL
HAVING count(*) = 15 AND min(close_price) < max(close_price)
"""


def assert_near_rank(value, sorted_values, quantile, slack):
    min_rank = np.searchsorted(sorted_values, value, "left") + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    assert min_rank <= max_rank, "the estimate is not one of the values"
    rank_tolerance = slack * len(sorted_values) + 1
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def compute_recall(matches_df, data_dir):
    """Validate the matches' structure and distances, and return recall against the exact three nearest neighbours."""
    windows = sql_frame(SHAPES_SQL, data_dir).set_index(["symbol", "window_end"])
    closes = np.stack(windows["closes"])
    points = (closes - closes.mean(axis=1, keepdims=True)) / closes.std(
        axis=1, ddof=1, keepdims=True
    )
    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    np.fill_diagonal(distances, np.inf)

    matches_pdf = to_pandas(matches_df).sort_values(["symbol", "window_end", "rank"])
    query_indices = windows.index.get_indexer(
        matches_pdf.set_index(["symbol", "window_end"]).index
    )
    peer_indices = windows.index.get_indexer(
        matches_pdf.set_index(["peer_symbol", "peer_end"]).index
    )
    assert matches_pdf["rank"].tolist() == [1, 2, 3] * len(windows)
    assert len(set(zip(query_indices, peer_indices, strict=True))) == len(matches_pdf)
    assert (np.diff(matches_pdf["distance"].to_numpy().reshape(-1, 3)) >= 0).all()
    np.testing.assert_allclose(
        matches_pdf["distance"], distances[query_indices, peer_indices], atol=1e-7
    )
    return (
        distances[query_indices, peer_indices]
        <= np.sort(distances)[query_indices, 2] + 1e-9
    ).mean()


def test_price_quantiles_are_within_rank_tolerance(spark, feed):
    sql = """
        SELECT symbol, period, time_bucket(size, timestamp) + size AS timestamp, list(price ORDER BY price) AS prices
        FROM {{usable_ticks}}, (VALUES ('1h', INTERVAL 1 HOUR), ('1d', INTERVAL 1 DAY)) AS periods(period, size)
        GROUP BY ALL"""
    merged_pdf = to_pandas(prices.approx_price_quantiles(spark, feed)).merge(
        sql_frame(sql, feed), "outer", validate="1:1"
    )
    for group in merged_pdf.itertuples():
        assert group.ticks == len(group.prices)
        for estimate, quantile in (
            (group.p05, 0.05),
            (group.p50, 0.5),
            (group.p95, 0.95),
        ):
            assert_near_rank(estimate, group.prices, quantile, slack=0.005)


def test_alert_thresholds_are_within_rank_tolerance_and_counts_are_exact(spark, feed):
    sql = 'SELECT "window", list_sort(list(abs(zscore_price))) AS sizes FROM {{current_scores}} GROUP BY ALL'
    merged_pdf = to_pandas(scores.approx_alert_thresholds(spark, feed)).merge(
        sql_frame(sql, feed), "outer"
    )
    assert all(
        sorted(rates) == [1, 10, 50]
        for _, rates in merged_pdf.groupby("window")["per_mille"]
    )
    for row in merged_pdf.itertuples():
        assert (row.scores, row.alerts) == (
            len(row.sizes),
            (row.sizes > row.threshold).sum(),
        )
        assert_near_rank(
            row.threshold, row.sizes, 1 - row.per_mille / 1000, slack=0.0002
        )


def test_cardinalities_are_within_five_percent(spark, feed):
    sql = """
        SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS true_ticks,
            count(DISTINCT symbol) AS true_symbols, count(DISTINCT (symbol, timestamp)) AS true_quotes
        FROM {{live_ticks}}
        WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY ALL"""
    merged_pdf = to_pandas(live.approx_feed_cardinality(spark, feed)).merge(
        sql_frame(sql, feed), "outer", validate="1:1"
    )
    for hour in merged_pdf.itertuples():
        assert hour.ticks == hour.true_ticks
        assert (hour.symbols, hour.quotes) == pytest.approx(
            (hour.true_symbols, hour.true_quotes), rel=0.05, abs=2
        )


def test_similar_price_shapes_meets_recall_target(spark, feed):
    assert compute_recall(prices.similar_price_shapes(spark, feed), feed) >= 0.95


@pytest.mark.parametrize(
    ("index", "least_recall"),
    [
        ({"trees": 1, "leaf_shapes": 10_000}, 1.0),
        ({"leaf_shapes": 50, "task_shapes": 150}, 0.95),
        ({"trees": 1, "leaf_shapes": 4}, 0.0),
    ],
)
def test_returns_three_matches_per_shape_for_each_index_config(
    spark, sample_feed, index, least_recall
):
    ticks_df = filter_valid_ticks(
        archive_to_ticks(Dataset(spark, sample_feed).archive())
    )
    assert (
        compute_recall(
            shapes.find_nearest_shapes(shapes.extract_price_shapes(ticks_df), **index),
            sample_feed,
        )
        >= least_recall
    )


def test_bounded_leaf_size_preserves_recall_on_large_input():
    walks = np.random.default_rng(0).normal(size=(100_000, 15)).cumsum(axis=1)
    points = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
        axis=1, keepdims=True
    )
    neighbour_indices = np.argsort(-points[:100] @ points.T)[:, 1:4]
    shares_leaf = np.zeros(neighbour_indices.shape, bool)
    leaf_ids = np.empty(len(points), int)
    for tree in range(shapes.DEFAULT_NUM_TREES):
        for leaf_id, leaf in enumerate(
            shapes.iter_tree_leaves(points, shapes.DEFAULT_LEAF_SIZE, tree)
        ):
            assert len(leaf) <= shapes.DEFAULT_LEAF_SIZE
            leaf_ids[leaf] = leaf_id
        shares_leaf |= leaf_ids[:100, None] == leaf_ids[neighbour_indices]
    assert shares_leaf.mean() >= 0.95


def test_uses_largest_symbol_blocks_that_fit_in_memory(spark):
    assert [
        correlation.choose_block_count(spark, num_symbols)
        for num_symbols in (1, 256, 300_000)
    ] == [1, 1, 130]


@pytest.mark.parametrize("copies", [1, 2, 4, 300])
def test_identical_shapes_match_each_other(spark, copies):
    pegged_ticks = [
        ("PEG", 60 * minute, 1.0001 if minute % 15 == 4 else 1.0)
        for minute in range(15 * copies)
    ]
    ticks_df = make_ticks_df(spark, pegged_ticks)
    matches = to_sorted_tuples(
        shapes.find_nearest_shapes(shapes.extract_price_shapes(ticks_df)),
        "window_end",
        "peer_end",
        "distance",
    )
    assert len(set(matches)) == len(matches) == copies * min(3, copies - 1)
    assert all(
        window_end != peer_end and distance == 0
        for window_end, peer_end, distance in matches
    )


def test_correlation_excludes_pairs_with_constant_returns_in_overlapping_minutes(spark):
    rng = random.Random(5)
    doubling_ticks = [
        ("STEADY", 60 * minute, 2.0**minute if minute <= 40 else rng.uniform(1, 2))
        for minute in range(80)
    ]
    noisy_ticks = [
        (symbol, 60 * minute, rng.uniform(1, 2))
        for symbol in "AB"
        for minute in range(40)
    ]
    peers_df = correlation.find_correlated_peers(
        make_ticks_df(spark, doubling_ticks + noisy_ticks)
    )
    assert to_sorted_tuples(peers_df, "symbol", "peer", "common_minutes") == [
        ("A", "B", 39),
        ("B", "A", 39),
    ]
