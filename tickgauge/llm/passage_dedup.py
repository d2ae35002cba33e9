"""Exact and near-duplicate passage removal across documents.

Paragraphs get MinHash signatures whose LSH bands are tuned for recall at the threshold. Paragraphs that collide in a
band are compared exactly, and each connected component of similar paragraphs is kept only in its lowest-id document.

Paragraph similarity misses passages that are embedded in a longer paragraph or split across short ones. To catch
these, every window of ``min_words`` words is also treated as a paragraph with a single MinHash: its minimum shingle
hash. Overlapping windows usually share that minimum, and those that do are represented by a few excerpts aligned to
it. Identical windows yield identical excerpts, so every exact duplicate of that length is found at any position.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.arrays import (
    count_code_points,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tickgauge.llm.linking import compute_connected_components
from tickgauge.llm.sieve import sifted_join
from tickgauge.llm.similarity import Similarity
from tickgauge.llm.texts import (
    select_texts_with_id,
    map_batches,
    replace_spans,
    select_texts,
    join_texts,
)
from tickgauge.llm.words import Words
from tickgauge.operators.groups import first_per_key
from tickgauge.scratch import Scratch, materialize

_TEXT_KEYS = ["doc_id", "version"]
_PASSAGE_SCHEMA = (
    "doc_id long, version int, start int, end int, digest binary, bands array<long>"
)
_CLEANED_SCHEMA = "doc_id long, text string, removed array<struct<start: long, end: long, kept_in: long>>"


@dataclass(frozen=True)
class Banding:
    """MinHash LSH parameters: ``bands`` bands of ``rows`` hashes each."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.995, max_hashes: int = 128
    ) -> "Banding":
        """Return the most selective banding whose collision probability at ``threshold`` is at least ``recall``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_probability(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def collision_probability(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
        return 1 - (1 - jaccard**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set, given the sets' concatenated shingle hashes and their start offsets."""
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        keys = np.empty((len(starts), self.bands), np.uint64)
        hashes32 = shingles.astype(np.uint32) | np.uint32(1)
        for band, multipliers in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            key = np.full(len(starts), seeds[band, 0])
            for multiplier in multipliers:
                key = mix64(key ^ np.minimum.reduceat(hashes32 * multiplier, starts))
            keys[:, band] = key
        return keys.view(np.int64)


def remove_repeated_passages(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = 50,
    banding: Banding | None = None,
) -> DataFrame:
    """Remove passages found in lower-id documents, returning ``doc_id``, ``text`` and ``removed`` for every row.

    A paragraph is a line with at least ``min_words`` words. For an exact duplicate of that length, at most a quarter
    of ``min_words`` remains at either end; duplicates shorter than three quarters of ``min_words`` are never removed.
    Matching ignores ASCII case and the type of whitespace. ``removed`` holds disjoint code point spans of the original
    text, each with the lowest ``doc_id`` that retains part of it as ``kept_in``. Duplicates within a document are
    kept. A null text becomes empty. Rows that share a ``doc_id`` count as one document, and rows with a null
    ``doc_id`` are left unchanged.
    """
    if min_words < similarity.width:
        raise ValueError("A passage must have at least the words of one shingle.")
    banding = banding or Banding.tuned(similarity.threshold)
    version = F.hash("text").alias("version")
    texts = select_texts_with_id(docs).select("*", version)

    with Scratch() as scratch:
        passages = map_batches(
            texts,
            lambda batch: _extract_passages(
                batch, similarity.width, min_words, banding
            ),
            _PASSAGE_SCHEMA,
        )
        passages = scratch.materialize(passages, "passages")
        is_paragraph = F.size("bands") > 0
        canonical = _find_canonical_documents(
            passages.filter(is_paragraph), texts, similarity, scratch
        )
        excerpt_aggs = F.min("doc_id").alias("kept_in"), F.count("*").alias("copies")
        excerpts = passages.filter(~is_paragraph).groupBy("digest").agg(*excerpt_aggs)
        canonical = scratch.materialize(
            canonical.union(excerpts.filter("copies > 1").select(*canonical.columns)),
            "homes",
        )
        duplicates = (
            passages.drop("bands")
            .join(canonical, "digest")
            .filter(F.col("doc_id") != F.col("kept_in"))
        )
        spans = F.sort_array(F.collect_set(F.struct("start", "end", "kept_in"))).alias(
            "spans"
        )
        removals = materialize(duplicates.groupBy(*_TEXT_KEYS).agg(spans), "removals")
    texts_with_spans = sifted_join(
        select_texts(docs).select("*", version), removals, _TEXT_KEYS, "left"
    )
    return map_batches(texts_with_spans, _remove_spans, _CLEANED_SCHEMA)


def _find_canonical_documents(
    paragraphs: DataFrame, texts: DataFrame, similarity: Similarity, scratch: Scratch
) -> DataFrame:
    """Return each distinct paragraph's ``digest`` with the lowest ``doc_id`` in its component as ``kept_in``."""
    deduped = first_per_key(paragraphs, ["digest"], [*_TEXT_KEYS, "start"])
    deduped = scratch.materialize(
        deduped.withColumn("node", F.monotonically_increasing_id()), "paragraphs"
    )

    def add_texts(nodes: DataFrame) -> DataFrame:
        spans = nodes.join(
            deduped.select(
                "node", "doc_id", F.col("version").alias("wanted"), "start", "end"
            ),
            "node",
        )
        joined = join_texts(scratch.materialize(spans, "places"), texts).filter(
            "version = wanted"
        )
        return joined.withColumn(
            "text", F.expr("substring(text, start + 1, end - start)")
        )

    postings = deduped.select(
        F.explode("bands").alias("bucket"), "node", F.lit(True).alias("probes")
    )
    roots = compute_connected_components(postings, add_texts, similarity)
    members = deduped.join(roots, "node", "left").select(
        "digest", "doc_id", F.coalesce("root", "node").alias("root")
    )
    canonical = scratch.materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("kept_in")), "clusters"
    )
    return members.join(canonical, "root").select("digest", "kept_in")


def _extract_passages(
    portion: pa.RecordBatch, width: int, min_words: int, banding: Banding
) -> list:
    """Extract a batch's paragraphs with their ``bands``, followed by its excerpts with empty ``bands``."""
    data, offsets = get_bytes_and_offsets(portion["text"])
    words = Words.of(portion["text"])
    shingles = np.zeros(len(words.codes), np.uint64)
    shingles[concat_ranges(words.bounds[:-1], np.diff(words.shingle_bounds(width)))] = (
        words.shingle_hashes(width)
    )

    line_bounds = np.union1d(
        words.bounds, np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )
    is_paragraph = np.diff(line_bounds) >= min_words
    starts, ends = line_bounds[:-1][is_paragraph], line_bounds[1:][is_paragraph]
    shingle_counts = ends - starts - width + 1
    band_keys = banding.keys(
        shingles[concat_ranges(starts, shingle_counts)],
        lengths_to_offsets(shingle_counts)[:-1],
    )

    excerpt_starts, excerpt_length = _select_excerpts(
        shingles, words.bounds, width, min_words
    )
    starts, ends = np.concatenate([starts, excerpt_starts]), np.concatenate(
        [ends, excerpt_starts + excerpt_length]
    )
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    spans = count_code_points(
        data,
        offsets[row_indices],
        np.stack([words.starts[starts], words.ends[ends - 1]]),
    )
    hashes = words.hashes().data
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    band_bounds = np.minimum(np.arange(len(starts) + 1) * banding.bands, band_keys.size)
    bands = pa.LargeListArray.from_arrays(band_bounds, band_keys.ravel())
    return [
        portion["doc_id"].take(row_indices),
        portion["version"].take(row_indices),
        *spans,
        digests,
        bands,
    ]


def _select_excerpts(
    shingles: np.ndarray, bounds: np.ndarray, width: int, min_words: int
) -> tuple[np.ndarray, int]:
    """Return the excerpts' starting word indices and their common length.

    A window's excerpt starts at its first word that is a multiple of the stride before its minimum shingle hash,
    as in Groot Koerkamp and Pibiri, "The mod-minimizer" (2024).
    """
    stride = math.ceil(min_words / 4)
    minimizers = (shingles >> 32 << 32) | np.arange(len(shingles), dtype=np.uint64)
    window_size = 1
    target_size = min_words - width + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        window_size = window_size + step
    window_starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - min_words + 1, 0)
    )
    is_excerpt_start = np.zeros(len(shingles), bool)
    is_excerpt_start[
        window_starts
        + (minimizers[window_starts].astype(np.uint32) - window_starts) % stride
    ] = True
    return np.flatnonzero(is_excerpt_start), min_words - stride + 1


def _remove_spans(portion: pa.RecordBatch) -> list:
    texts, removed = portion["text"].to_pylist(), []
    for row, spans in enumerate(portion["spans"]):
        merged = []
        if spans.is_valid:
            starts, ends, kept_in = (
                column.to_numpy() for column in spans.values.flatten()
            )
            run_starts = np.flatnonzero(
                np.append(True, starts[1:] > np.maximum.accumulate(ends)[:-1])
            )
            columns = (
                starts[run_starts],
                np.maximum.reduceat(ends, run_starts),
                np.minimum.reduceat(kept_in, run_starts),
            )
            merged = list(zip(*(column.tolist() for column in columns)))
            texts[row] = replace_spans(texts[row], [span[:2] for span in merged], "")
        removed.append(merged)
    return [portion["doc_id"], texts, removed]
