"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses the universe partitioning of Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set
Similarity Joins" (2015). Shingles are hashed into segments, whose number depends on the set's size band. Similar sets
differ in at most ``h`` shingles. Each segment can be probed twice: an exact probe finds the sets with an identical
subset in that segment, and a deletion probe then finds those whose subset is one deletion away. A set missed by ``k``
probes differs in at least ``k`` shingles, so any ``h + 1`` probes find every match, and each set chooses those with
the shortest posting lists.

Deletion neighbourhoods need one index entry per shingle, so they are built only where they can reduce cost: for sets
whose exact probes cost more than those entries in total, while the cheaper half of the probes does not. All other sets
find every match with exact probes, so the sets with neighbourhoods only need to be matched against each other.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.llm.arrays import mix64
from tickgauge.llm.linking import compute_connected_components
from tickgauge.llm.sieve import join_listed
from tickgauge.llm.similarity import Similarity
from tickgauge.llm.texts import select_texts_with_id, map_batches, join_texts
from tickgauge.llm.waves import build_index_columns, index_schema, index_waves
from tickgauge.llm.words import Words
from tickgauge.scratch import Scratch, materialize

# Wider bands need more segments for their small sets; narrower bands put more sets in two bands.
_BAND_GROWTH = 1.5
# Index entry roles: a subset for exact probes, or a subset or one of its 1-deletion variants for deletion probes.
_ROLES = _SUBSET, _NEAR_SUBSET, _DELETION = range(3)
_ENTRY_SCHEMA = "slot int, bucket long"
_SIGNATURE_SCHEMA = f"doc_id long, n_shingles long, digest binary, band int, segments int, steps int, {index_schema(_ENTRY_SCHEMA)}"


def jaccard_components(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width has one
    shingle; a text that is null or has no words has none and matches nothing. The threshold is inclusive. Rows
    that share a ``doc_id`` are treated as one document, with the edges of all its texts and their maximum shingle
    count. Rows with a null ``doc_id`` are excluded.
    """
    texts_df = select_texts_with_id(docs_df)

    def add_texts(nodes_df: DataFrame) -> DataFrame:
        return join_texts(nodes_df.withColumn("doc_id", F.col("node")), texts_df)

    with Scratch() as scratch:
        signatures_df = scratch.materialize(
            _compute_signatures(texts_df, similarity, deletions=False), "segments"
        )
        is_duplicated = (F.count("*") > F.max("band") - F.min("band") + 1).alias(
            "repeated"
        )
        sets_df = scratch.materialize(
            signatures_df.groupBy("doc_id", "n_shingles", "digest").agg(is_duplicated),
            "sets",
        )
        has_duplicates = not sets_df.filter("repeated").isEmpty()

        def deduplicate_rows(df: DataFrame) -> DataFrame:
            """Drop duplicate rows, which would otherwise skew the task that allocates probes for their set."""
            return (
                scratch.materialize(df.distinct(), "unrepeated")
                if has_duplicates
                else df
            )

        canonical_df = (
            sets_df.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        duplicates_df = sets_df.join(
            scratch.materialize(canonical_df, "distinct-sets"), "digest"
        ).filter("doc_id != first")
        duplicates_df = scratch.materialize(
            duplicates_df.select("doc_id", "digest", "first"), "copies"
        )

        distinct_df = join_listed(
            signatures_df, duplicates_df, ["doc_id", "digest"], "left_anti"
        )
        exact_postings_df = _allocate_probes(
            deduplicate_rows(distinct_df), scratch, deletions=False
        )
        scratch.drop(signatures_df)
        costly_df = scratch.materialize(
            exact_postings_df.filter("costly").select("node").distinct(), "costly-sets"
        )
        signatures_df = scratch.materialize(
            _compute_signatures(
                deduplicate_rows(add_texts(costly_df)), similarity, deletions=True
            ),
            "neighbourhoods",
        )
        postings_df = exact_postings_df.withColumn(
            "probes", F.col("probes") & ~F.col("costly")
        )
        postings_df = postings_df.union(
            _allocate_probes(signatures_df, scratch, deletions=True)
        ).drop("costly")

        roots_df = compute_connected_components(
            postings_df,
            add_texts,
            similarity,
            known_links=duplicates_df.select("doc_id", "first"),
        )
        sizes_df = sets_df.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        components_df = sizes_df.join(
            roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return materialize(
            components_df.select("doc_id", "n_shingles", component_id), "components"
        )


class Partitioning:
    """Size bands and segment counts for a similarity threshold. A pair is matched in its smaller set's band."""

    def __init__(self, similarity: Similarity) -> None:
        self._part, self._whole = similarity.ratio.as_integer_ratio()
        self._tops = [math.ceil(8 * _BAND_GROWTH**band) for band in range(50)]

    def bands(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield (band, segment count, required probe count) for each band where a set of this size can have matches."""
        numerator, denominator = self._part, self._whole
        min_match_size = -(-size * numerator // denominator)
        for band in range(
            bisect_left(self._tops, min_match_size), bisect_left(self._tops, size) + 1
        ):
            upper_bound = self._tops[band]
            max_match_size = (
                size * denominator // numerator if size <= upper_bound else upper_bound
            )
            max_distance = (
                (size + max_match_size)
                * (denominator - numerator)
                // (denominator + numerator)
            )
            band_max_distance = upper_bound * (denominator - numerator) // numerator
            # Leave spare segments even for the band's largest set, since empty segments have long posting lists.
            yield band, band_max_distance + band_max_distance // 16 + 3, max_distance + 1


def _build_index_entries(
    shingles: np.ndarray, band: int, n_segments: int, deletions: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's slot (segment and role) and bucket. Subset hashes are sums, so deletion is a subtraction."""
    segment_ids = (((shingles >> 32) * np.uint64(n_segments)) >> 32).astype(np.int32)
    subset_hashes = np.zeros(n_segments, np.uint64)
    np.add.at(subset_hashes, segment_ids, shingles)
    slots = np.arange(n_segments, dtype=np.int32) * len(_ROLES)
    salts = slots.astype(np.uint64) + np.uint64((band + 1) << 32)
    buckets = subset_hashes + mix64(salts)
    if deletions:
        near_buckets = subset_hashes + mix64(salts + np.uint64(_NEAR_SUBSET))
        buckets = np.concatenate(
            [buckets, near_buckets, near_buckets[segment_ids] - shingles]
        )
        slots = np.concatenate(
            [slots, slots + _NEAR_SUBSET, slots[segment_ids] + _DELETION]
        )
    return slots, buckets.view(np.int64)


def _compute_signatures(
    texts_df: DataFrame, similarity: Similarity, deletions: bool
) -> DataFrame:
    """Return one row per text and band, with its index entries and required probe count (``steps``)."""
    partitioning = Partitioning(similarity)

    def generate_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        shingle_sets = Words.of(batch["text"]).shingle_sets(similarity.width)
        for doc_id, shingles in zip(batch["doc_id"].to_pylist(), shingle_sets):
            digest = xxhash.xxh3_128_digest(shingles)
            for band, n_segments, n_probes in partitioning.bands(len(shingles)):
                entries = _build_index_entries(
                    shingles, band, n_segments if len(shingles) else 0, deletions
                )
                yield doc_id, len(
                    shingles
                ), digest, band, n_segments, n_probes, *entries

    def build_columns(batch: pa.RecordBatch) -> list:
        *metadata_columns, slots, buckets = zip(*generate_rows(batch))
        return [
            *metadata_columns,
            *build_index_columns("bucket", slot=slots, bucket=buckets),
        ]

    return map_batches(
        texts_df.select("doc_id", "text"), build_columns, _SIGNATURE_SCHEMA
    )


def _find_shared_entries(signatures_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the few index entries that share a posting list, each with its candidate count as ``cost``."""
    role = F.col("slot") % len(_ROLES)
    count_columns = F.count("*").alias("members"), F.count_if(role != _DELETION).alias(
        "subsets"
    )
    n_candidates = F.when(role == _SUBSET, F.col("members") - 1).when(
        role == _DELETION, F.col("subsets")
    )
    cost = n_candidates.otherwise(F.col("members") - F.col("subsets")).alias("cost")
    shared_dfs = []
    for entries_df in index_waves(
        signatures_df.withColumnRenamed("doc_id", "node"), "node", "band"
    ):
        bucket_sizes_df = scratch.materialize(
            entries_df.groupBy("bucket")
            .agg(*count_columns)
            .filter("members > 1 and subsets > 0"),
            "lists",
        )
        shared_df = entries_df.join(bucket_sizes_df, "bucket").select(
            "bucket", "node", "band", "slot", cost
        )
        shared_dfs.append(scratch.materialize(shared_df, "shared-entries"))
        scratch.drop(bucket_sizes_df)
    return reduce(DataFrame.union, shared_dfs)


def _allocate_probes(
    signatures_df: DataFrame, scratch: Scratch, deletions: bool
) -> DataFrame:
    """Return the postings of sets that may have matches. ``probes`` is false for a set's costliest surplus probes.

    ``costly`` flags sets whose probes hit more entries than the set has shingles, where deletion probes might help.
    """
    role = F.col("slot") % len(_ROLES)
    budgets = signatures_df.groupBy(F.col("doc_id").alias("node"), "band")
    budgets = budgets.agg(
        *(F.max(name).alias(name) for name in ("segments", "steps", "n_shingles"))
    )
    probes_df = _find_shared_entries(signatures_df, scratch).join(
        budgets, ["node", "band"]
    )
    probes_df = probes_df.withColumns(
        {"segment": F.col("slot") - role, "second": role != _SUBSET}
    )
    effective_cost = F.col("cost")
    if deletions:
        # A deletion probe requires the segment's exact probe. If it is the cheaper of the two, both use the mean cost.
        segment_window = Window.partitionBy("node", "band", "segment")
        segment_cost = F.sum("cost").over(segment_window)
        deletion_cost = F.sum(F.col("cost") * F.col("second").cast("int")).over(
            segment_window
        )
        effective_cost = F.when(
            F.col("second"), F.greatest(deletion_cost, segment_cost / 2)
        ).otherwise(F.least(segment_cost - deletion_cost, segment_cost / 2))
    set_window = Window.partitionBy("node", "band")
    cost_rank = F.dense_rank().over(
        set_window.orderBy(F.desc("price"), "segment", F.desc("second"))
    )
    n_surplus = F.col("segments") * (1 + deletions) - F.col("steps")

    def sum_cost_excluding_top(n_skipped: Column) -> Column:
        return F.sum(
            F.when(F.col("dearness") > n_skipped, F.col("cost")).otherwise(0)
        ).over(set_window)

    ranked_df = probes_df.withColumn("price", effective_cost).withColumn(
        "dearness", cost_rank
    )
    totals = {
        "total": sum_cost_excluding_top(n_surplus),
        "cheaper_half": sum_cost_excluding_top(n_surplus + F.col("steps") / 2),
    }
    postings_df = ranked_df.withColumns(
        {"probes": F.col("dearness") > n_surplus, **totals}
    ).filter("total > 0 and cost > 0")
    is_costly = F.expr("total > n_shingles and cheaper_half <= n_shingles").alias(
        "costly"
    )
    return scratch.materialize(
        postings_df.select("bucket", "node", "probes", is_costly), "allocation"
    )
