"""Helpers for selecting document texts and passing them to NumPy in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickgauge.llm.arrays import lengths_to_offsets
from tickgauge.llm.sieve import join_listed

# Vectorised text processing needs tens of bytes of working memory per input byte in a batch.
BATCH_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text`` of every row."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but drop rows with a null ``doc_id``, for results that reference documents by ID."""
    return select_texts(docs).where(F.col("doc_id").isNotNull())


def join_texts(lookup_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto a narrow, materialized table by ``doc_id``. Most unmatched texts are never shuffled."""
    return join_listed(texts, lookup_df, ["doc_id"])


def iter_batch_slices(
    values: pa.Array, portion_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split non-null string or binary values into slices of at most ``portion_bytes`` plus one final value each."""
    start_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    _, batch_starts = np.unique(start_offsets // portion_bytes, return_index=True)
    return starmap(slice, pairwise([*batch_starts.tolist(), len(values)]))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    portion_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-limited batches of whole rows. It must return the columns of ``schema`` in order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def cast_column(column: Sequence, field: pa.Field) -> pa.Array:
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch[sized_by], portion_bytes):
                yield pa.record_batch(
                    list(map(cast_column, func(batch[batch_slice]), arrow_schema)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(map_partition, schema)


def replace_spans(text: str, spans: Sequence[tuple[int, int]], replacement: str) -> str:
    """Replace the sorted ``spans`` of ``text`` with ``replacement``, merging overlapping or adjacent spans."""
    segments, cursor = [], 0
    for start, end in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])
