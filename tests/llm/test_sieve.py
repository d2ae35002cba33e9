"""Test that Bloom filter joins return the same results as regular joins."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_sorted_tuples
from tickgauge.llm import sieve
from tickgauge.session import overridden

JOIN_KEYS = ["doc_id", "version"]


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of corpus rows passed to each exact join."""
    row_counts, original_join = [], sieve._joined
    monkeypatch.setattr(
        sieve,
        "_joined",
        lambda df, *args: row_counts.append(df.count()) or original_join(df, *args),
    )
    return row_counts


def ids(spark, count, step=1):
    return spark.range(0, count * step, step).select(F.col("id").alias("doc_id"))


@pytest.mark.parametrize("join", [sieve.join_listed, sieve.sifted_join])
def test_join_handles_nulls_duplicates_and_composite_keys(spark, join):
    matched = [
        (None, 0, "no id", "a"),
        (-(2**63), 0, None, "b"),
        (1, 0, "twice", "c"),
        (1, 0, "twice", "c"),
    ]
    unmatched = [(None, 1, "no id"), (1, 1, "other version"), (2, 0, "")]
    docs_df = spark.createDataFrame(
        [row[:3] for row in matched + unmatched],
        "doc_id long, version int, text string",
    )
    lookup_rows = [(None, 0, "a"), (-(2**63), 0, "b"), (1, 0, "c"), (3, 0, "d")]
    lookup_df = spark.createDataFrame(
        lookup_rows, "doc_id long, version int, note string"
    )
    assert to_sorted_tuples(join(docs_df, lookup_df, JOIN_KEYS)) == matched
    assert to_sorted_tuples(join(docs_df, lookup_df, JOIN_KEYS, "left_semi")) == [
        row[:3] for row in matched
    ]
    assert (
        to_sorted_tuples(join(docs_df, lookup_df, JOIN_KEYS, "left_anti")) == unmatched
    )
    null_padded = [(*row, None) for row in unmatched]
    assert sorted(
        to_sorted_tuples(join(docs_df, lookup_df, JOIN_KEYS, "left")), key=str
    ) == sorted(matched + null_padded, key=str)
    assert to_sorted_tuples(
        join(docs_df, lookup_df.limit(0), JOIN_KEYS, "left_anti")
    ) == to_sorted_tuples(docs_df)


def test_false_positive_rate_is_low_for_large_lookup_table(
    spark, as_if_large, shuffled
):
    assert (
        sieve.join_listed(
            ids(spark, 300_000), ids(spark, 30_000, 10), ["doc_id"], "left_anti"
        ).count()
        == 270_000
    )
    assert 30_000 <= shuffled[0] < 30_000 + 0.02 * 270_000


@pytest.mark.parametrize(
    ("listed", "most_shuffled"), [(10_000, 35_000), (20_000, 100_000)]
)
def test_saturated_bloom_filter_increases_shuffle_without_dropping_rows(
    spark, shuffled, listed, most_shuffled
):
    with overridden(spark, {sieve.MAX_BLOOM_FILTER_BYTES_SETTING: "4096"}):
        assert (
            sieve.sifted_join(
                ids(spark, 100_000), ids(spark, listed, 3), ["doc_id"]
            ).count()
            == listed
        )
    assert 0.75 * most_shuffled < shuffled[0] <= most_shuffled
