"""Byte-level BPE encoding and decoding using forced token boundaries.

Two adjacent bytes can be merged only if some token contains that pair. Every other pair is a guaranteed boundary, as
is every pre-tokenizer split. The fragments between boundaries are independent and highly repetitive, so each task
encodes only the distinct fragments of a batch, in one vectorised pass, and concatenates their ids.

Token ids are serialised as binary values of little-endian uint32. Read them with ``numpy.frombuffer(ids, TOKEN_DTYPE)``.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from tickgauge.llm.pretokenizer import Pretokenizer
from tickgauge.llm.texts import map_batches, select_texts

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches have a lower proportion of distinct fragments.
BATCH_BYTES = 4 << 20
# Matrix-based merging is quadratic in the fragment length, so longer fragments use a heap.
_MAX_MATRIX_ROW_LENGTH = 48
_NO_MERGE = np.iinfo(np.uint32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Vocabulary:
    """A byte-level BPE tokenizer that loads the ``tokenizers`` JSON format and produces the same ids as that library.

    ``path`` defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    The file is read only on the driver.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_text("utf-8")
        )
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]

        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._byte_ids = np.array([vocab[char] for char in byte_chars], TOKEN_DTYPE)
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], TOKEN_DTYPE
        )
        self._forced = np.ones(1 << 16, bool)
        self._forced[
            [
                left << 8 | right
                for token in tokens.values()
                for left, right in zip(token, token[1:])
            ]
        ] = False
        tokens |= {token_id: content for content, token_id in self._added.items()}
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self._pretokenizer = Pretokenizer()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Added tokens, such as the end-of-text marker, map to their own ids."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = np.flatnonzero(self._cuts(data, offsets))
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._encode_fragments(fragments.dictionary).take(fragments.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode each id sequence to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids, offsets = get_bytes_and_offsets(token_ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("Token ids must be whole 32-bit integers.")
        data, token_offsets = get_bytes_and_offsets(
            self._tokens.take(np.minimum(ids.view(TOKEN_DTYPE), len(self._tokens) - 1))
        )
        texts = to_binary_array(data, token_offsets[offsets // TOKEN_DTYPE.itemsize])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the adjacent byte pairs that do not occur in any token."""
        return self._forced[(data[:-1].astype(np.uint16) << 8) | data[1:]]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a fragment, with a trailing True for the end of the data."""
        added_spans = np.array(
            list(self._added_spans(data.tobytes(), offsets)), np.int64
        ).reshape(-1, 2)
        is_boundary = self._pretokenizer.cuts(data, np.union1d(offsets, added_spans))
        is_boundary[1:-1] |= self.forced_cuts(data)
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _added_spans(
        self, data: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if found_tokens := sorted(
            (content for content in self._added if content in data),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
            for start, end in zip(offsets, offsets[1:]):
                yield from (
                    match.span() for match in pattern.finditer(data, start, end)
                )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(fragments)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        encoded = []
        for content, token_id in self._added.items():
            if (row := fragments.index(content).as_py()) >= 0:
                encoded.append(([row], np.array([[token_id]], TOKEN_DTYPE)))
                lengths[row] = 0
        for row in np.flatnonzero(lengths > _MAX_MATRIX_ROW_LENGTH):
            encoded.append(
                (
                    [row],
                    self._merge_long(symbols[offsets[row] : offsets[row + 1]])[None],
                )
            )
        encoded += self._merge_short(symbols, offsets, lengths)
        rows = np.concatenate([rows for rows, _ in encoded])
        counts = np.concatenate([np.full(*ids.shape) for _, ids in encoded])
        order = np.empty_like(rows)
        order[rows] = np.arange(len(rows))
        return to_binary_array(
            np.concatenate([ids.ravel() for _, ids in encoded]),
            lengths_to_offsets(counts),
        ).take(order)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (fragment indices, id matrix) by descending length. Each merge moves a fragment to the next group."""
        max_len = np.clip(lengths.max(initial=0), 1, _MAX_MATRIX_ROW_LENGTH)
        initial_ranks = self._ranks(symbols[:-1], symbols[1:])
        rows = np.empty(0, np.int64)
        ids = np.empty((0, max_len), TOKEN_DTYPE)
        ranks = np.empty((0, max_len - 1), np.uint32)
        for length in range(max_len, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            symbol_indices = offsets[new_rows, None] + np.arange(length)
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate([ids, symbols[symbol_indices]])
            if length == 1:
                break
            ranks = np.concatenate([ranks, initial_ranks[symbol_indices[:, :-1]]])
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            yield rows[~can_merge], ids[~can_merge]

            keep_mask = (np.arange(length) != merge_pos[:, None]) & can_merge[:, None]
            rows = rows[can_merge]
            merge_pos = merge_pos[can_merge]
            row_indices = np.arange(can_merge.sum())
            ids = ids[keep_mask].reshape(len(rows), length - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(rows), length - 2)
            ids[row_indices, merge_pos] = self._merged[min_ranks[can_merge]]
            for pair_pos in (merge_pos - 1, merge_pos):
                in_bounds = (pair_pos >= 0) & (pair_pos < length - 2)
                row = row_indices[in_bounds]
                pair_pos = pair_pos[in_bounds]
                ranks[row, pair_pos] = self._ranks(
                    ids[row, pair_pos], ids[row, pair_pos + 1]
                )
        yield rows, ids

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Encode one fragment using a heap. An entry for the pair at ``i`` is stale unless its rank is ``ranks[i]``."""
        ids, count = symbols.tolist(), len(symbols)
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 1))
        heap = sorted(
            rank * count + pos for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), count)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[pos], ranks[right] = (
                int(self._merged[rank]),
                None,
                _NO_MERGE,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < count:
                    pair = ids[left] << 32 | ids[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, ranks[left] * count + left)
        return np.array(
            [token_id for token_id in ids if token_id is not None], TOKEN_DTYPE
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` per row, with no deduplication or shuffle. Null or empty text has no ids."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], vocabulary.encode(batch["text"])]

    return map_batches(
        select_texts(docs_df),
        encode_batch,
        "doc_id long, token_ids binary",
        portion_bytes=BATCH_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` per row. Null ids are treated as empty."""

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [*batch.columns, vocabulary.decode(batch["token_ids"])]

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )
    return map_batches(
        tokens_df,
        decode_batch,
        "doc_id long, token_ids binary, text string",
        sized_by="token_ids",
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a placeholder from U+0100 upwards."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def _validate_byte_level_spec(spec: dict) -> None:
    pretokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    is_supported = (
        (
            model.get("type"),
            pretokenizer.get("type"),
            pretokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (
            spec.get("normalizer")
            or pretokenizer.get("add_prefix_space")
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
        )
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only a plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout."
        )
