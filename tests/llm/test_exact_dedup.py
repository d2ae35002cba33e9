"""Tests for exact deduplication and its perfect hash table."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    fetch_sql_rows,
    read_stored_rows,
)
from tickgauge.llm import definitions, perfect_hash, queries
from tickgauge.llm.exact_dedup import build_index, deduplicate, deduplicate_corpus


def test_query_matches_brute_force(spark, sample_feed):
    expected = brute_force.find_exact_duplicates(
        read_stored_rows(sample_feed, "documents", "doc_id", "text")
    )
    assert to_sorted_tuples(queries.exact_duplicates(spark, sample_feed)) == expected
    assert fetch_sql_rows(definitions.EXACT_DUPLICATES, sample_feed) == expected


def test_handles_edge_cases_and_large_duplicate_group(spark, as_if_large):
    long_text = generate_prose("long", 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a \t\r\n b",
        " a b",
        "A b",
        long_text,
        *["hot"] * 500,
        *EDGE_CASE_TEXTS,
        long_text,
        "new",
        "new",
    ]
    docs = list(enumerate(texts, -3))
    result_df = deduplicate_corpus(
        make_documents_df(spark, [*docs, docs[3], docs[3], docs[-1], (None, "hot")])
    )
    hex_digest_df = result_df.withColumn("digest", F.lower(F.hex("digest")))
    assert to_sorted_tuples(
        hex_digest_df.drop("n_rows")
    ) == brute_force.find_exact_duplicates(docs)
    assert to_sorted_tuples(result_df.filter("n_rows > 1"), "doc_id", "n_rows") == [
        (0, 3),
        (docs[-1][0], 2),
    ]


def test_incremental_dedup_uses_stored_index_and_ignores_stale_entries(spark, tmp_path):
    index_df = build_index(
        make_documents_df(
            spark, [(50, "old"), (51, "old"), (52, "edited"), (53, "gone")]
        )
    )
    index_df.write.parquet(f"{tmp_path}/index")
    history_df = make_documents_df(
        spark, [(50, "old"), (51, "old"), (52, "edited since")]
    )
    batch_df = make_documents_df(
        spark, enumerate(["old", "old", "edited", "edited", "gone", "new", "new"], 1)
    )
    result_df = deduplicate(
        batch_df, spark.read.parquet(f"{tmp_path}/index"), history_df
    )
    assert to_sorted_tuples(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 50, 2, False),
        (2, 50, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 1000, 100_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[:, 3] = np.arange(count)
    level_sizes, bits = perfect_hash.build_hash_function(keys)
    assert sorted(perfect_hash.get_slots(keys, level_sizes, bits)) == list(range(count))
    assert len(bits) <= 3.6 * count + 50


def test_lookup_matches_only_indexed_keys_when_shards_span_tasks(spark):
    entries = [(hashlib.sha256(bytes(n)).digest(), n) for n in range(600)]
    probe_df = spark.createDataFrame(entries, "digest binary, number long")
    hash_table = perfect_hash.build_table(
        probe_df.filter("number < 200").toDF("digest", "winner"), keys_per_shard=20
    )
    result_df = perfect_hash.lookup_digests(probe_df, hash_table, keys_per_task=25)
    assert to_sorted_tuples(result_df, "number", "winner") == [
        (n, n if n < 200 else None) for n in range(600)
    ]
