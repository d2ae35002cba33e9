"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    fetch_sql_rows,
    read_stored_rows,
    generate_words,
)
from tickgauge.llm import definitions, jaccard_join, linking, queries, waves
from tickgauge.llm.jaccard_join import Partitioning, jaccard_components
from tickgauge.llm.similarity import Similarity
from tickgauge.session import overridden


@pytest.fixture
def seats(monkeypatch):
    """Record how many texts each pass sends to its comparison tiles."""
    counts, original = [], linking._forests
    monkeypatch.setattr(
        linking,
        "_forests",
        lambda tiles, similarity: counts.append(tiles.count())
        or original(tiles, similarity),
    )
    return counts


def test_query_matches_brute_force(spark, sample_feed):
    expected = brute_force.find_near_duplicates(
        read_stored_rows(sample_feed, "documents", "doc_id", "text"), 4, "0.85"
    )
    assert (
        to_sorted_tuples(queries.near_duplicate_components(spark, sample_feed))
        == expected
    )
    assert (
        fetch_sql_rows(definitions.NEAR_DUPLICATE_COMPONENTS, sample_feed) == expected
    )


def test_small_blocks_preserve_clusters_near_threshold(spark, as_if_large):
    rng, texts = random.Random(1), []
    for cluster, (n_words, n_copies, max_edits) in enumerate(
        [(30, 60, 2), (90, 120, 4), (140, 60, 1), (400, 50, 12)]
    ):
        texts += [
            apply_random_edits(
                generate_words(cluster, n_words),
                f"{cluster}z{n}",
                rng.randint(1, max_edits),
            )
            for n in range(n_copies)
        ]
    chain_words = generate_words("chain", 200)
    boilerplate = generate_words("shared", 60)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [" ".join(boilerplate + generate_words(n, n)) for n in range(40)]
    docs = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    with overridden(spark, {linking.BLOCK_BYTES_SETTING: "15000"}):
        actual = to_sorted_tuples(jaccard_components(make_documents_df(spark, docs)))
    assert actual == brute_force.find_near_duplicates(docs, 5, "0.8")
    assert 20 < len({root for *_, root in actual}) < len(docs) - 100


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    long_words = generate_words("long", 150_000)
    short_words = generate_words("short", 14)
    boundary_texts = [
        " ".join(short_words),
        " ".join(short_words[:12]),
        " ".join(short_words[::-1]),
        " ".join(short_words[::-1][:11]),
    ]
    docs = list(
        enumerate(
            [
                *boundary_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                " ".join(long_words),
                apply_random_edits(long_words, 0, 50),
            ]
        )
    )
    actual = to_sorted_tuples(
        jaccard_components(
            make_documents_df(
                spark, [*docs, docs[0], docs[7], (None, boundary_texts[0])]
            )
        )
    )
    assert actual == brute_force.find_near_duplicates(docs, 5, "0.8")
    assert actual[:4] == [(0, 10, 0), (1, 8, 0), (2, 10, 2), (3, 7, 3)]


def test_large_near_duplicate_cluster_has_linear_comparison_cost(spark, seats):
    docs = [
        (n, " ".join([*generate_words("flood", 100), f"tail{n}"])) for n in range(1000)
    ]
    with overridden(spark, {linking.BLOCK_BYTES_SETTING: "20000"}):
        assert {
            root
            for *_, root in to_sorted_tuples(
                jaccard_components(make_documents_df(spark, docs))
            )
        } == {0}
    assert sum(seats) <= 3 * len(docs)


def test_identical_rows_are_deduplicated_before_comparison(spark, seats):
    words = generate_words("flood", 100)
    docs = [(5, " ".join(words))] * 1000 + [(7, " ".join([*words, "tail"]))]
    assert to_sorted_tuples(jaccard_components(make_documents_df(spark, docs))) == [
        (5, 96, 5),
        (7, 97, 5),
    ]
    assert seats[0] == 2


def test_texts_sharing_only_boilerplate_skip_grid_comparison(spark, seats):
    docs_df = make_documents_df(
        spark,
        [
            (n, " ".join(generate_words("shared", 60) + generate_words(n // 2, 40)))
            for n in range(300)
        ],
    )
    postings_df = docs_df.select(
        F.lit(0).alias("bucket"),
        F.col("doc_id").alias("node"),
        F.lit(True).alias("probes"),
    )
    node_texts_df = docs_df.select(F.col("doc_id").alias("node"), "text")
    known_edges_df = node_texts_df.selectExpr("node", "node - node % 2")
    with overridden(spark, {linking.BLOCK_BYTES_SETTING: "20000"}):
        roots_df = linking.compute_connected_components(
            postings_df,
            lambda nodes: nodes.join(node_texts_df, "node"),
            Similarity(),
            known_edges_df,
        )
    assert (
        to_sorted_tuples(roots_df) == [(n, n - 1) for n in range(1, 300, 2)]
        and seats[1] == 0
    )


def test_large_index_is_shuffled_in_batches(spark, monkeypatch):
    batch_sizes = []

    def spy_index_waves(*args):
        batches = list(waves.index_waves(*args))
        batch_sizes.append([batch_df.count() for batch_df in batches])
        return batches

    monkeypatch.setattr(jaccard_join, "index_waves", spy_index_waves)
    docs = [
        (n, " ".join([*generate_words(n // 2, 100), f"tail{n}"])) for n in range(60)
    ]
    with overridden(spark, {waves.MIN_WAVE_BYTES_SETTING: "1"}):
        assert to_sorted_tuples(
            jaccard_components(make_documents_df(spark, docs))
        ) == brute_force.find_near_duplicates(docs, 5, "0.8")
    assert 0 < 3 * max(batch_sizes[0]) < sum(batch_sizes[0])


def get_max_exploded_rows(df):
    """Collect ``df`` and return the largest ``numOutputRows`` metric of any explode in the executed plan."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    max_rows = 0
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    while plan_nodes:
        node = plan_nodes.pop()
        plan_nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Generate":
            max_rows = max(max_rows, node.longMetric("numOutputRows").value())
    return max_rows


@pytest.mark.parametrize(
    "module", [jaccard_join, linking], ids=["signatures", "shingles"]
)
def test_each_batch_explodes_only_its_own_entries(spark, monkeypatch, module):
    exploded_counts, batch_sizes = [], []

    def spy_index_waves(*args):
        for batch_df in waves.index_waves(*args):
            exploded_counts.append(get_max_exploded_rows(batch_df))
            batch_sizes.append(batch_df.count())
            yield batch_df

    monkeypatch.setattr(module, "index_waves", spy_index_waves)
    docs = [
        (n, apply_random_edits(generate_words("family", 90), n, 2)) for n in range(30)
    ]
    with overridden(
        spark, {linking.BLOCK_BYTES_SETTING: "15000", waves.MIN_WAVE_BYTES_SETTING: "1"}
    ):
        assert to_sorted_tuples(
            jaccard_components(make_documents_df(spark, docs))
        ) == brute_force.find_near_duplicates(docs, 5, "0.8")
    assert 0 < 2 * max(batch_sizes) < sum(batch_sizes)
    assert exploded_counts == batch_sizes


@pytest.mark.parametrize(
    ("min_wave_bytes", "count"), [(1, 4), (120, 2), (180, 2), (240, 1)]
)
def test_batches_contain_each_entry_once_and_do_not_split_keys(
    spark, min_wave_bytes, count
):
    keys = [
        np.array(row, np.int64)
        for row in ([], [-(2**63), -3, -2, -1, 7, 7], [], [7], [2, 1, 0, -1, -2], [])
    ]
    columns = waves.build_index_columns(
        "key", place=[np.arange(len(row)) for row in keys], key=keys
    )
    schema = StructType.fromDDL(
        f"owner long, {waves.index_schema('place long, key long')}"
    )
    index_df = spark.createDataFrame(
        pa.table([np.arange(len(keys)), *columns], schema.names), schema
    )
    with overridden(spark, {waves.MIN_WAVE_BYTES_SETTING: str(min_wave_bytes)}):
        batches = [
            to_sorted_tuples(batch_df)
            for batch_df in waves.index_waves(index_df, "owner")
        ]
    expected = [
        (owner, *entry)
        for owner, row in enumerate(keys)
        for entry in enumerate(row.tolist())
    ]
    assert (
        len(batches) == count
        and sorted(entry for batch in batches for entry in batch) == expected
    )
    assert sum(len({key for *_, key in batch}) for batch in batches) == len(
        {key for *_, key in expected}
    )


def test_large_grid_is_processed_in_batches_and_preserves_components(spark, seats):
    chain_words = generate_words("chain", 300)
    docs = [(n, " ".join(chain_words[5 * n : 5 * n + 60])) for n in range(40) if n % 5]
    node_texts_df = make_documents_df(spark, docs).select(
        F.col("doc_id").alias("node"), "text"
    )
    postings_df = node_texts_df.select(
        F.lit(0).alias("bucket"), "node", F.lit(True).alias("probes")
    )
    with overridden(
        spark, {linking.BLOCK_BYTES_SETTING: "20000", waves.MIN_WAVE_BYTES_SETTING: "1"}
    ):
        roots_df = linking.compute_connected_components(
            postings_df, lambda nodes: nodes.join(node_texts_df, "node"), Similarity()
        )
    assert to_sorted_tuples(roots_df) == [
        (n, root)
        for n, _, root in brute_force.find_near_duplicates(docs, 5, "0.8")
        if n != root
    ]
    assert max(seats[1:]) < 3 * len(docs) < sum(seats[1:])


@given(
    st.integers(1, 10**6), st.floats(0, 1), st.sampled_from(["0.3", "0.8", "0.85", "1"])
)
def test_compatible_set_sizes_share_band_with_enough_steps(
    smaller_size, range_fraction, threshold
):
    ratio = Fraction(threshold)
    larger_size = smaller_size + int(
        range_fraction * (smaller_size // ratio - smaller_size)
    )
    max_symmetric_diff = (smaller_size + larger_size) * (1 - ratio) // (1 + ratio)
    partitioning = Partitioning(Similarity(5, float(threshold)))
    band, segments, steps = list(partitioning.bands(smaller_size))[-1]
    (other_steps,) = (
        n_steps
        for *band_key, n_steps in partitioning.bands(larger_size)
        if band_key == [band, segments]
    )
    assert (
        max_symmetric_diff < min(steps, other_steps)
        and max(steps, other_steps) <= segments
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abA \n", max_size=25), min_size=1, max_size=8), st.integers(1, 3)
)
def test_verification_is_exact(texts, width):
    expected = brute_force.find_connected_components(
        {n: brute_force.get_shingles(text, width) for n, text in enumerate(texts)},
        "0.5",
    )
    assert Similarity(width, 0.5).roots(pa.array(texts)).tolist() == list(
        expected.values()
    )


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(width, threshold):
    with pytest.raises(ValueError, match="threshold"):
        Similarity(width, threshold)
