"""Sequence packing: combine documents into full training sequences with balanced compute cost.

Attention does not cross piece boundaries, so ``n`` tokens cost ``n + attention_weight * n * n``. Pieces are
hash-partitioned into pools of bounded size. Within a pool, they are assigned longest first to the lowest-cost sequence
with enough remaining capacity.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tickgauge.llm.bpe import BATCH_BYTES, TOKEN_DTYPE, Vocabulary
from tickgauge.llm.texts import map_batches, select_texts

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, copy long, token_ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold ``capacity`` tokens, and each document ends with the token ``end_id``.

    The default ``attention_weight`` assumes a transformer of width 2048: attention's ``4 n n d`` operations divided by
    the dense layers' ``24 n d d``. Each pool holds the tokens of about ``pool_bytes`` of text and needs less than one
    sequence of padding.
    """

    capacity: int = 2048
    end_id: int = 1
    attention_weight: float = 1 / (6 * 2048)
    pool_bytes: int = 2 << 20

    def cost(self, length: int) -> float:
        """Estimate the training cost of one piece, in units of one token's pass through the dense layers."""
        return length + self.attention_weight * length * length

    def assign(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Pack chunks into the minimum number of sequences, yielding (chunk, start, length, sequence, offset).

        A chunk that fits in no sequence is split: it fills the largest gap, and the remainder is requeued. Ties are
        broken by lowest index.
        """
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        free_space = np.full(num_sequences, self.capacity)
        costs = np.zeros(num_sequences)
        heap = sorted((-length, chunk, 0) for chunk, length in enumerate(lengths))
        while heap:
            neg_length, chunk, start = heapq.heappop(heap)
            required = -neg_length
            sequence = np.where(free_space >= required, costs, np.inf).argmin()
            if free_space[sequence] < required:
                sequence = free_space.argmax()
            length = min(required, int(free_space[sequence]))
            if length < required:
                heapq.heappush(heap, (length - required, chunk, start + length))
            yield chunk, start, length, sequence, self.capacity - free_space[sequence]
            free_space[sequence] -= length
            costs[sequence] += self.cost(length)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``token_ids``.

    Every token of every row belongs to exactly one piece. ``start`` and ``length`` locate a piece within the
    ``doc_tokens`` of its ``doc_id``; ``sequence_id`` and ``offset`` locate it within a sequence, with no gaps. A null
    or empty text produces only the end token. Duplicate rows are packed separately, and a null ``doc_id`` is passed
    through. If ids are unique, the result is independent of row order.
    """
    texts = select_texts(docs)
    max_tokens = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 1
    )
    num_pools = math.ceil(max_tokens / config.pool_bytes)

    def pack_pool(key: tuple[pa.Scalar], chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [
                (name, "ascending")
                for name in ("doc_id", "start", "doc_tokens", "token_ids")
            ]
        )
        data, offsets = get_bytes_and_offsets(chunks["token_ids"].combine_chunks())
        assignments = sorted(
            config.assign((np.diff(offsets) // TOKEN_DTYPE.itemsize).tolist())
        )
        chunk, start, length, sequence, offset = np.array(assignments, np.int64).T
        return pa.table(
            {
                "doc_id": chunks["doc_id"].take(chunk),
                "start": chunks["start"].to_numpy()[chunk] + start,
                "length": length,
                "doc_tokens": chunks["doc_tokens"].take(chunk),
                "sequence_id": sequence * num_pools + key[0].as_py(),
                "offset": offset,
                "token_ids": to_binary_array(
                    data.view(TOKEN_DTYPE), lengths_to_offsets(length)
                ).cast(pa.binary()),
            }
        )

    chunks = map_batches(
        texts,
        lambda batch: _tokenize_and_chunk(batch, vocabulary, config),
        _CHUNK_SCHEMA,
        portion_bytes=BATCH_BYTES,
    )
    pool_id = F.pmod(
        F.xxhash64("doc_id", "start", "copy", "token_ids"), F.lit(num_pools)
    )
    return (
        chunks.withColumn("pool", pool_id)
        .drop("copy")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence for a data loader: its ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select(
        "sequence_id", doc_ids, lengths, token_ids.alias("token_ids")
    )


def _tokenize_and_chunk(
    batch: pa.RecordBatch, vocabulary: Vocabulary, config: PackingConfig
) -> list:
    """Tokenize documents and split them at every multiple of the sequence capacity.

    ``copy`` numbers the rows that share a ``doc_id``. It acts as a salt, spreading a heavily duplicated row over pools.
    """
    data, offsets = get_bytes_and_offsets(vocabulary.encode(batch["text"]))
    token_ids = np.insert(
        data.view(TOKEN_DTYPE), offsets[1:] // TOKEN_DTYPE.itemsize, config.end_id
    )
    doc_tokens = np.diff(offsets) // TOKEN_DTYPE.itemsize + 1
    chunk_counts = -(-doc_tokens // config.capacity)
    row_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * config.capacity
    chunks = to_binary_array(
        token_ids,
        lengths_to_offsets(
            np.minimum(doc_tokens[row_indices] - start, config.capacity)
        ),
    )
    salt = (
        batch.select(["doc_id"])
        .to_pandas()
        .groupby("doc_id", dropna=False)
        .cumcount()
        .to_numpy()
    )
    return [
        batch["doc_id"].take(row_indices),
        start,
        doc_tokens[row_indices],
        salt[row_indices],
        chunks,
    ]
