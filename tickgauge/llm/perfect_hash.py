"""A sharded minimal perfect hash table that maps SHA-256 digests to document ids.

Each shard is one row, built as in Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets"
(2017): keys are hashed into a bit array, colliding keys are rehashed into a smaller one, and a key's slot is the rank
of its bit. ``n`` digests fill exactly ``n`` slots, and the hash function takes about 3.3 bits per key. Unknown keys
also map to a slot, so each slot stores the full digest and lookups compare all of its bytes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.arrays import get_bytes_and_offsets, mix64, lengths_to_offsets
from tickgauge.session import task_count

KEYS_PER_SHARD = 250_000

_DIGEST_WORDS = 4
_CELLS_PER_KEY = 2
_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, digests binary, winners array<long>"


def build_table(entries: DataFrame, keys_per_shard: int = KEYS_PER_SHARD) -> DataFrame:
    """Build Parquet-compatible shards from a materialized table of distinct ``digest`` values and their ``winner``."""
    num_shards = max(
        math.ceil(entries.count() / keys_per_shard), task_count(entries.sparkSession)
    )

    def build_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        keys = _digests_to_uint64(shard["digest"])
        level_sizes, bits = build_hash_function(keys)
        slot_order = np.argsort(get_slots(keys, level_sizes, bits))
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "level_sizes": [level_sizes],
                "bits": [np.packbits(bits).tobytes()],
                "digests": [keys[slot_order].tobytes()],
                "winners": [shard["winner"].to_numpy()[slot_order]],
            }
        )

    table = (
        entries.withColumn("shard", _hash_partition_id(num_shards))
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    return table.withColumn("shards", F.lit(num_shards))


def lookup_digests(
    digests: DataFrame, table: DataFrame, keys_per_task: int = KEYS_PER_SHARD
) -> DataFrame:
    """Add ``winner`` to a materialized table with a unique ``digest`` per row. It is null for digests not found.

    If there are far more digests to look up than the hash table holds, each shard is replicated across several tasks.
    """
    num_shards = table.agg(F.max("shards")).first()[0] or task_count(
        digests.sparkSession
    )
    num_partitions = num_shards * max(
        1, math.ceil(digests.count() / num_shards / keys_per_task)
    )
    replicas = table.withColumn(
        "place",
        F.explode(F.sequence("shard", F.lit(num_partitions - 1), F.lit(num_shards))),
    )

    def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        doc_ids = pa.nulls(queries.num_rows, pa.int64())
        if queries.num_rows and shard.num_rows:
            keys = _digests_to_uint64(queries["digest"])
            bits = np.unpackbits(
                np.frombuffer(shard["bits"][0].as_py(), np.uint8)
            ).view(bool)
            slots = get_slots(keys, shard["level_sizes"][0].as_py(), bits)
            is_missing = (_digests_to_uint64(shard["digests"])[slots] != keys).any(
                axis=1
            )
            doc_ids = pa.array(
                shard["winners"][0].values.to_numpy()[slots], mask=is_missing
            )
        return queries.drop_columns("place").append_column("winner", doc_ids)

    cogrouped = (
        digests.withColumn("place", _hash_partition_id(num_partitions))
        .groupBy("place")
        .cogroup(replicas.groupBy("place"))
    )
    return cogrouped.applyInArrow(
        probe_shard, f"{digests.schema.toNullable().toDDL()}, winner long"
    )


def build_hash_function(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the level sizes and concatenated bit arrays for distinct keys, given as rows of 64-bit words."""
    levels = []
    while len(keys):
        size = _CELLS_PER_KEY * len(keys)
        cells = _hash_to_cells(keys, len(levels), size)
        levels.append(np.bincount(cells, minlength=size) == 1)
        keys = keys[~levels[-1][cells]]
    return [len(level) for level in levels], np.concatenate(levels)


def get_slots(keys: np.ndarray, level_sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Return each key's slot: unique for keys the hash function was built from, and arbitrary for any other key."""
    ranks = lengths_to_offsets(bits)
    slots = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    for level, (size, offset) in enumerate(
        zip(level_sizes, lengths_to_offsets(level_sizes))
    ):
        cells = offset + _hash_to_cells(keys[pending], level, size)
        is_resolved = bits[cells]
        slots[pending[is_resolved]] = ranks[cells[is_resolved]]
        pending = pending[~is_resolved]
    return slots


def _hash_to_cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1, np.uint64))
    for word in keys.T:
        hashes = mix64(hashes ^ word)
    return (hashes % np.uint64(size)).astype(np.int64)


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return (
        get_bytes_and_offsets(digests.combine_chunks())[0]
        .view("<u8")
        .reshape(-1, _DIGEST_WORDS)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_partitions))
