"""The near-duplicate criterion, and exact pairwise comparison for a bounded number of texts."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tickgauge.llm.words import Words

_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def roots(self, texts: pa.Array) -> np.ndarray:
        """Return the lowest index in each text's connected component. Empty texts match nothing."""
        sizes, intersection = self._intersections(texts)
        union = sizes[:, None] + sizes - intersection
        ratio = self.ratio
        adjacency = (intersection > 0) & (
            intersection * ratio.denominator >= union * ratio.numerator
        )
        roots = np.arange(len(texts))
        unvisited = adjacency.any(axis=0)
        while unvisited.any():
            frontier = [root := unvisited.argmax()]
            while len(frontier):
                roots[frontier], unvisited[frontier] = root, False
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        return roots

    def _intersections(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count, and the matrix of intersection sizes between different texts."""
        num_texts, words = len(texts), Words.of(texts)
        text_indices = np.repeat(
            np.arange(num_texts), np.diff(words.shingle_bounds(self.width))
        )
        packed_pairs = np.sort(
            words.shingle_codes(self.width) * num_texts + text_indices
        )
        shingles, text_indices = np.divmod(
            packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], num_texts
        )
        sizes = np.bincount(text_indices, minlength=num_texts)
        is_shared = np.bincount(shingles) > 1
        shared_mask = is_shared[shingles]
        text_indices = text_indices[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[shingles[shared_mask]]
        intersection = np.zeros((num_texts, num_texts), np.int64)
        num_shared = is_shared.sum()
        for start in range(0, num_shared, _SHINGLES_PER_PRODUCT):
            block = slice(
                *np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT])
            )
            incidence = np.zeros(
                (num_texts, min(num_shared - start, _SHINGLES_PER_PRODUCT)), np.float32
            )
            incidence[text_indices[block], columns[block] - start] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        return sizes, intersection
