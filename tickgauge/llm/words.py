"""Vectorized word tokenization and shingling for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tickgauge.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    translate,
)

# Lookup tables marking which byte values are word characters.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_PUNCTUATION = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOWERCASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized, ASCII-lowercased texts. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``.

    ``codes`` are indices into ``vocabulary``. ``starts`` and ``ends`` are byte offsets from the start of the first text.
    A shingle is ``width`` consecutive words. A shorter text has one shingle of all its words; an empty text has none.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenize texts into maximal runs of the bytes marked in ``word_bytes``."""
        data, offsets = get_bytes_and_offsets(texts)
        is_word_byte = translate(data, word_bytes).view(bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        encoded = to_binary_array(
            translate(data[is_word_byte], _LOWERCASE_TABLE),
            lengths_to_offsets(ends - starts),
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, offsets),
            starts,
            ends,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[self.codes]

    def shingle_bounds(self, width: int) -> np.ndarray:
        """Return the offsets of each text's shingles, analogous to ``bounds`` for words."""
        word_counts = np.diff(self.bounds)
        return lengths_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle, deterministic across tasks."""
        hashes = np.uint64(0)
        for column in self._shingle_columns(self.hashes(), width):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column
        return mix64(hashes)

    def shingle_sets(self, width: int) -> Iterator[np.ndarray]:
        """Yield the distinct ``shingle_hashes`` of each text, in ascending order."""
        for hashes in np.split(
            self.shingle_hashes(width), self.shingle_bounds(width)[1:-1]
        ):
            hashes.sort()
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def shingle_codes(self, width: int) -> np.ndarray:
        """Dictionary-encode the shingles. Codes are collision-free but only comparable within this batch."""
        codes = np.int64(0)
        for column in self._shingle_columns(self.codes + 1, width):
            codes = (
                pa.array((codes << 32) | column)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return codes

    def _shingle_columns(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield one array per word position with every shingle's value there, zero-padded past the end of a text."""
        padded = np.insert(values, np.repeat(self.bounds[1:], width - 1), 0)
        text_starts = self.bounds[:-1] + (width - 1) * np.arange(len(self.bounds) - 1)
        shingle_starts = concat_ranges(text_starts, np.diff(self.shingle_bounds(width)))
        return (padded[position:][shingle_starts] for position in range(width))
