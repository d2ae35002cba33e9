"""Split a large shuffle into waves. Each wave's result is written and its shuffle files deleted before the next runs."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.arrays import lengths_to_offsets

# Shuffles up to this size are not split, because every wave rescans the source.
MIN_WAVE_BYTES_SETTING = "spark.tickgauge.llm.minWaveBytes"
_DEFAULT_MIN_WAVE_BYTES = 128 << 20

_BYTES_PER_ENTRY = 20
_INDEX_PART_COLUMNS = [f"part_{part}" for part in range(4)]


def split_into_waves(
    df: DataFrame, hash_column: str, total_bytes: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Hash-partition ``df`` into one or more waves of about ``wave_bytes``. Rows with the same key share a wave."""
    num_waves = max(
        1, math.ceil(total_bytes / max(wave_bytes, _get_min_wave_bytes(df), 1))
    )
    return (
        df.filter(F.pmod(hash_column, F.lit(num_waves)) == wave)
        for wave in range(num_waves)
    )


def index_schema(entry_schema: str) -> str:
    """Return the output schema of ``build_index_columns`` for entries with ``entry_schema``."""
    return ", ".join(
        [
            "n_entries long",
            *(
                f"{column} array<struct<{entry_schema}>>"
                for column in _INDEX_PART_COLUMNS
            ),
        ]
    )


def build_index_columns(
    hash_field: str, **fields: Sequence[np.ndarray]
) -> list[pa.Array]:
    """Return each row's ``n_entries`` and its entries, hash-partitioned into columns. Each field has one array per row.

    Parquet stores columns separately, so a wave reads and explodes only its own entries.
    """
    offsets = lengths_to_offsets([len(keys) for keys in fields[hash_field]])
    flat_fields = {name: np.concatenate(arrays) for name, arrays in fields.items()}
    entries = pa.StructArray.from_arrays(list(flat_fields.values()), list(flat_fields))
    part_ids = flat_fields[hash_field] % len(_INDEX_PART_COLUMNS)
    indices_by_part = (
        np.flatnonzero(part_ids == part) for part in range(len(_INDEX_PART_COLUMNS))
    )
    part_columns = (
        pa.LargeListArray.from_arrays(
            np.searchsorted(indices, offsets), entries.take(indices)
        )
        for indices in indices_by_part
    )
    return [pa.array(np.diff(offsets)), *part_columns]


def index_waves(index: DataFrame, *passthrough_columns: str) -> Iterator[DataFrame]:
    """Explode a materialized table of ``build_index_columns`` output into waves with one row per entry.

    Each row has the ``passthrough_columns`` followed by the entry's fields. Entries with the same key share a wave.
    For a large index, each wave uses less disk space than the table.
    """
    part_bytes = (
        total(index, "n_entries") * _BYTES_PER_ENTRY // len(_INDEX_PART_COLUMNS)
    )
    parts_per_wave = max(1, _get_min_wave_bytes(index) // max(part_bytes, 1))
    for start in range(0, len(_INDEX_PART_COLUMNS), parts_per_wave):
        entries = reduce(
            F.concat, map(F.col, _INDEX_PART_COLUMNS[start : start + parts_per_wave])
        ).alias("entries")
        yield index.select(*passthrough_columns, entries).select(
            *passthrough_columns, F.inline("entries")
        )


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def _get_min_wave_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_WAVE_BYTES_SETTING, str(_DEFAULT_MIN_WAVE_BYTES))
    )
