"""Exact connected components of verified links within candidate buckets, computed without enumerating pairs.

Texts are compared in tiles of at most two blocks, and each tile returns only a spanning forest. There are two passes:

1. Each text is assigned to the group of its largest bucket. The group's blocks are compared along a binary tree, at
   linear cost. This fully resolves small groups and collapses a large cluster of near-duplicates into one component.
2. Candidates are compared only if they are still in different components and share enough shingles with other
   components to form a link. They are regrouped, and each group (the ``host``) gets one grid of tiles that compares
   its members with all their candidates (``is_guest``). A heavy component is always a host, so its texts are never
   compared with each other. A grid replicates a text across many tiles, so the tiles are processed in waves, each
   limited to about twice the total weight of all candidates.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.llm.similarity import Similarity
from tickgauge.llm.texts import map_batches
from tickgauge.llm.waves import (
    build_index_columns,
    index_schema,
    index_waves,
    total,
    split_into_waves,
)
from tickgauge.llm.words import Words
from tickgauge.operators.components import connected_components
from tickgauge.scratch import Scratch
from tickgauge.session import task_count

# Target block weight. A text's weight is its size in bytes plus a fixed overhead that limits the texts per block.
BLOCK_BYTES_SETTING = "spark.tickgauge.llm.blockBytes"
_DEFAULT_BLOCK_BYTES = 1 << 20
_BYTES_PER_TEXT = 1500


def compute_connected_components(
    postings: DataFrame,
    add_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    known_links: DataFrame | None = None,
) -> DataFrame:
    """Return each linked ``node`` with the smallest node in its component as ``root``. Roots have no row of their own.

    Two nodes are candidates if they share a bucket in ``postings`` (``bucket``, ``node``, ``probes``) and at least one
    of them probes it. ``add_texts`` adds the ``text`` column to a materialized table of nodes. ``known_links`` holds
    node pairs that need no verification.
    """
    block_bytes = int(
        postings.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES))
    )
    with Scratch() as scratch:
        postings = _filter_candidate_buckets(postings, scratch)
        anchor_col = F.max(F.struct("probes", "members", "least"))["least"].alias(
            "anchor"
        )
        anchors = scratch.materialize(
            postings.groupBy("node").agg(anchor_col), "anchors"
        )
        weighted = add_texts(anchors).withColumn(
            "weight", F.octet_length("text").cast("long") + _BYTES_PER_TEXT
        )
        texts = scratch.materialize(
            weighted.select("node", "anchor", "weight", "text"), "candidates"
        )
        if texts.count() > anchors.count():
            # Blocks are partitioned by node, so all duplicates of a row would end up in the same tile.
            texts = scratch.materialize(texts.distinct(), "candidates")
        group_sizes = texts.groupBy("anchor").agg(
            F.ceil(F.sum("weight") / block_bytes).alias("blocks")
        )
        grouped = texts.join(scratch.materialize(group_sizes, "group-sizes"), "anchor")

        links = _forests(_build_tree_tiles(grouped), similarity)
        components = connected_components(
            links if known_links is None else links.union(known_links)
        )
        nodes = _label_components(grouped, components, block_bytes, scratch)
        if (buckets := _find_unresolved_buckets(postings, nodes, scratch)).isEmpty():
            return components
        pending = postings.join(buckets, "bucket")
        candidates = nodes.join(pending.select("node").distinct(), "node").join(
            texts.select("node", "text"), "node"
        )
        with Scratch() as prune_scratch:
            pending = _reassign_groups(
                pending,
                _prune_by_similarity_bound(candidates, similarity, prune_scratch),
                scratch,
            )
        tiles = _build_grid_tiles(
            _assign_candidate_groups(pending, scratch), block_bytes, scratch
        )
        grid_links = [
            scratch.materialize(
                _forests(wave.join(texts.select("node", "text"), "node"), similarity),
                "links",
            )
            for wave in split_into_waves(
                tiles.drop("weight"),
                "tile",
                total(tiles, "weight"),
                2 * total(texts, "weight"),
            )
        ]
        return connected_components(reduce(DataFrame.union, [*grid_links, components]))


def _filter_candidate_buckets(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep postings of buckets with candidates, adding the bucket's size (``members``) and minimum node (``least``)."""
    buckets = postings.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("node").alias("least"),
        F.max("probes").alias("probed"),
    )
    buckets = scratch.materialize(
        buckets.filter(F.col("probed") & (F.col("members") > 1)).drop("probed"),
        "buckets",
    )
    return scratch.materialize(postings.join(buckets, "bucket"), "postings")


def _block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks_col)


def _build_tree_tiles(texts: DataFrame) -> DataFrame:
    """Assign texts to tiles so that tile ``i`` of a group holds block ``i`` and its parent in the binary tree."""
    block_id = _block("blocks")
    tiles = F.filter(
        F.array(block_id, 2 * block_id + 1, 2 * block_id + 2),
        lambda tile: tile < F.col("blocks"),
    )
    return texts.withColumn("tile", F.explode(tiles)).select(
        F.xxhash64("anchor", "tile").alias("tile"), "node", "text"
    )


def _label_components(
    texts: DataFrame, components: DataFrame, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Label nodes with their current ``component``, flagging ``heavy`` components and groups ``split`` across tiles."""
    nodes = (
        texts.drop("text")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("root", "node"))
    )
    weights = nodes.groupBy("component").agg(
        (F.sum("weight") > block_bytes).alias("heavy")
    )
    labeled = nodes.join(
        scratch.materialize(weights.filter("heavy"), "heavy-components"),
        "component",
        "left",
    )
    flags = F.col("heavy").isNotNull().alias("heavy"), (F.col("blocks") > 2).alias(
        "split"
    )
    return scratch.materialize(
        labeled.select("node", "weight", "anchor", "component", *flags), "nodes"
    )


def _find_unresolved_buckets(
    postings: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return multi-component buckets that no single tile covered, with their smallest component as ``low``."""
    is_split = ((F.min("anchor") != F.max("anchor")) | F.max("split")).alias(
        "scattered"
    )
    bounds = F.min("component").alias("low"), F.max("component").alias("high")
    buckets = (
        postings.join(nodes, "node")
        .groupBy("bucket")
        .agg(*bounds, is_split)
        .filter("scattered and low != high")
    )
    return scratch.materialize(buckets.select("bucket", "low"), "open-buckets")


def _prune_by_similarity_bound(
    candidates: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Keep the nodes whose similarity upper bound reaches the threshold.

    The bound assumes that a single text contains all the shingles a node shares with other components. Texts that
    share only boilerplate produce large buckets, and this prunes them at linear cost.
    """

    def hash_shingles(batch: pa.RecordBatch) -> list:
        shingles = [
            hashes.view(np.int64)
            for hashes in Words.of(batch["text"]).shingle_sets(similarity.width)
        ]
        return [*batch.columns[:-1], *build_index_columns("shingle", shingle=shingles)]

    cols = ["node", "component", "weight", "heavy"]
    schema = "node long, component long, weight long, heavy boolean"
    index = map_batches(
        candidates.select(*cols, "text"),
        hash_shingles,
        f"{schema}, {index_schema('shingle long')}",
    )
    index = scratch.materialize(index, "suspects")
    partial_counts = []
    for wave in index_waves(index, "node", "component"):
        shingle_flags = wave.groupBy("shingle").agg(
            (F.min("component") != F.max("component")).alias("shared")
        )
        shared = wave.join(
            scratch.materialize(shingle_flags.filter("shared"), "shared-shingles"),
            "shingle",
        )
        partial_counts.append(
            scratch.materialize(shared.groupBy("node").count(), "shared-counts")
        )
    shared_counts = (
        reduce(DataFrame.union, partial_counts)
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    meets_threshold = F.col("count") * denominator >= F.col("n_entries") * numerator
    return index.join(shared_counts, "node").filter(meets_threshold).select(*cols)


def _reassign_groups(
    postings: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Give each heavy component its own ``group``, and group other nodes by the ``low`` of their largest bucket."""
    largest_bucket_low = F.max(F.struct("members", "low")).over(
        Window.partitionBy("node")
    )["low"]
    group_id = F.when(F.col("heavy"), F.col("component")).otherwise(largest_bucket_low)
    group = F.struct((~F.col("heavy")).alias("loose"), group_id.alias("name")).alias(
        "group"
    )
    grouped = postings.join(nodes, "node").select(
        "bucket", "probes", "node", "weight", "component", group
    )
    return scratch.materialize(grouped, "unsettled")


def _assign_candidate_groups(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each node to its own group and, with ``is_guest``, to each ``host <= group`` holding a candidate for it.

    Near-duplicates see the same hosts in most buckets, so buckets are first merged by host signature (``company``).
    """
    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("sole")
    hosts = postings.groupBy("bucket", F.col("group").alias("host")).agg(
        sole_component, F.max("probes").alias("probes")
    )
    signatures = hosts.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("host", "sole", "probes")).alias("company")
    )
    signatures = scratch.materialize(signatures, "companies")
    merged_postings, hosts = (
        df.join(signatures, "bucket").drop("bucket").distinct()
        for df in (postings, hosts)
    )
    # A probing node joins to every group in its bucket; other nodes join only to the groups that probe.
    hosts = hosts.withColumn(
        "probes", F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("probes"))))
    )
    joined = merged_postings.join(hosts, ["company", "probes"]).filter(
        "host <= group and sole is distinct from component"
    )
    candidates = joined.withColumn("is_guest", F.lit(True))
    members = postings.select(
        "node", "weight", F.col("group").alias("host"), F.lit(False).alias("is_guest")
    )
    return scratch.materialize(
        members.union(candidates.select(*members.columns)).distinct(), "seats"
    )


def _build_grid_tiles(
    assignments: DataFrame, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Partition each host's members and candidates into blocks. Each tile pairs one block from each side."""
    is_guest = F.col("is_guest")
    sides = {"member_blocks": ~is_guest, "guest_blocks": is_guest}
    counts = (
        F.ceil(F.sum(F.when(side, F.col("weight"))) / block_bytes).alias(name)
        for name, side in sides.items()
    )
    grids = scratch.materialize(
        assignments.groupBy("host").agg(*counts).filter("guest_blocks > 0"), "grids"
    )
    tiled = assignments.join(grids, "host")
    for name, side in sides.items():
        all_blocks = F.sequence(F.lit(0).cast("long"), F.col(name) - 1)
        tiled = tiled.withColumn(
            name, F.explode(F.when(side, F.array(_block(name))).otherwise(all_blocks))
        )
    return scratch.materialize(
        tiled.select(F.xxhash64("host", *sides).alias("tile"), "node", "weight"),
        "tiles",
    )


def _forests(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, other)`` edges with exactly the same connectivity as the verified links within each tile."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, roots = [], []
            for tile in batch["members"]:
                nodes = tile.values.field("node").to_numpy()
                tile_roots = nodes[similarity.roots(tile.values.field("text"))]
                members += nodes[nodes != tile_roots].tolist()
                roots += tile_roots[nodes != tile_roots].tolist()
            yield pa.record_batch(
                {
                    "node": pa.array(members, pa.int64()),
                    "other": pa.array(roots, pa.int64()),
                }
            )

    grouped = tiles.repartition(task_count(tiles.sparkSession), "tile").groupBy("tile")
    members = F.sort_array(F.collect_set(F.struct("node", "text"))).alias("members")
    return (
        grouped.agg(members)
        .select("members")
        .mapInArrow(verify_tiles, "node long, other long")
    )
