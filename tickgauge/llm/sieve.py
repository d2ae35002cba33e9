"""Join a corpus with a lookup table that matches a subset of its rows, without shuffling the rest of the corpus.

A small lookup table is broadcast. For a larger one, a size-limited Bloom filter of its keys pre-filters the corpus
before the shuffle, so only candidate rows enter the exact join. The filter affects shuffle volume, never the result.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.scratch import is_broadcastable, materialize

MAX_BLOOM_FILTER_BYTES_SETTING = "spark.tickgauge.llm.maxSieveBytes"
_DEFAULT_MAX_BLOOM_FILTER_BYTES = 64 << 20

# Each key sets three bits in one Spark bitmap. At ten bits per key the false positive rate is under 2%; at two it is
# nearly 50%, and the filter is no longer worth its cost.
_BITMAP_BITS = 1 << 15
_NUM_HASHES = 3
_BITS_PER_KEY = 10
_MIN_BITS_PER_KEY = 2

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def join_listed(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join with the narrow table ``listed``, by broadcast if its row count is small and otherwise by ``sifted_join``."""
    return (
        _joined(rows, F.broadcast(listed), keys, how)
        if is_broadcastable(listed)
        else sifted_join(rows, listed, keys, how)
    )


def sifted_join(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join ``rows`` with the materialized table ``listed``, pre-filtering with a Bloom filter on the first join key.

    The join is null-safe, and key types must match on both sides. Joins that keep unmatched rows scan ``rows`` twice.
    """
    max_bytes = int(
        rows.sparkSession.conf.get(
            MAX_BLOOM_FILTER_BYTES_SETTING, str(_DEFAULT_MAX_BLOOM_FILTER_BYTES)
        )
    )
    num_keys = listed.count()
    num_bitmaps = max(
        1,
        min(
            math.ceil(num_keys * _BITS_PER_KEY / _BITMAP_BITS),
            max_bytes * 8 // _BITMAP_BITS,
        ),
    )
    if num_bitmaps * _BITMAP_BITS < num_keys * _MIN_BITS_PER_KEY:
        return _joined(rows, listed, keys, how)

    key_hash = F.xxhash64(keys[0])
    bitmap_id = F.pmod(F.xxhash64(key_hash), F.lit(num_bitmaps)).alias("_bitmap")
    bit_positions = [
        F.pmod(F.shiftright(key_hash, 16 * i), F.lit(_BITMAP_BITS))
        for i in range(_NUM_HASHES)
    ]
    key_bits = (
        listed.select(keys[0])
        .distinct()
        .select(bitmap_id, F.explode(F.array(*bit_positions)).alias("bit"))
    )
    bloom_filter = (
        key_bits.repartition("_bitmap")
        .groupBy("_bitmap")
        .agg(F.bitmap_construct_agg("bit").alias("_bits"))
    )
    probed = rows.select("*", bitmap_id).join(
        F.broadcast(materialize(bloom_filter, "sieve")), "_bitmap", "left"
    )
    might_match = F.coalesce(
        reduce(and_, map(_is_bit_set, bit_positions)), F.lit(False)
    )

    joined = _joined(
        probed.filter(might_match).select(*rows.columns), listed, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~might_match).select(*rows.columns), allowMissingColumns=True
    )


def _is_bit_set(bit: Column) -> Column:
    byte = F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def _joined(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], how: JoinType
) -> DataFrame:
    key_aliases = {key: f"_listed_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(left).eqNullSafe(F.col(right)) for left, right in key_aliases.items()),
    )
    return rows.join(listed.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
