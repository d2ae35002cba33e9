"""Test passage deduplication using injected duplicates and an all-pairs paragraph comparison."""

import random

import numpy as np
import pytest

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    read_stored_rows,
    generate_words,
)
from tickgauge.llm import queries
from tickgauge.llm.passage_dedup import Banding, remove_repeated_passages


def windows(text, length):
    words = brute_force.WORD.findall(brute_force.lower(text))
    return [
        hash(tuple(words[start : start + length]))
        for start in range(len(words) - length + 1)
    ]


def test_query_detects_all_fifty_word_duplicates_and_preserves_unique_texts(
    spark, sample_feed
):
    report_df = queries.repeated_passages(spark, sample_feed)
    results = to_sorted_tuples(
        report_df, "doc_id", "removed_chars", "kept_in_doc_ids", "text"
    )
    seen = {20: set(), 50: set()}
    for (doc_id, text), result in zip(
        read_stored_rows(sample_feed, "documents", "doc_id", "text"),
        results,
        strict=True,
    ):
        _, removed_chars, canonical_ids, cleaned = result
        assert len(cleaned) == len(text) - removed_chars and all(
            canonical_id < doc_id for canonical_id in canonical_ids
        )
        assert removed_chars or seen[50].isdisjoint(windows(text, 50))
        assert cleaned == text or not seen[20].isdisjoint(windows(text, 20))
        for length, hashes in seen.items():
            hashes.update(windows(text, length))


def test_keeps_near_duplicate_paragraphs_only_in_lowest_doc_id_per_component(
    spark, as_if_large
):
    rng = random.Random(3)
    # Reordering segments preserves most shingles but leaves no long exact match, so only MinHash can detect them.
    shuffled_segments = [
        rng.sample([generate_words((n % 20, segment), 36) for segment in range(5)], 5)
        for n in range(80)
    ]
    paragraphs = {
        n: apply_random_edits(sum(segments, []), n, n % 2)
        for n, segments in enumerate(shuffled_segments)
    }
    canonical_ids = brute_force.find_connected_components(
        {n: brute_force.get_shingles(text, 5) for n, text in paragraphs.items()}, "0.8"
    )
    docs = [(n, f"Head {n}\n{text}\nFoot {n}") for n, text in paragraphs.items()]
    cleaned = dict(
        to_sorted_tuples(
            remove_repeated_passages(make_documents_df(spark, docs)), "doc_id", "text"
        )
    )
    deduplicated_ids = {
        n for n, text in cleaned.items() if text == f"Head {n}\n\nFoot {n}"
    }
    assert deduplicated_ids == {
        n for n, canonical_id in canonical_ids.items() if canonical_id != n
    }
    assert 10 < len(deduplicated_ids) < 60


def test_handles_edge_case_rows_and_passage_embedded_in_many_paragraphs(spark):
    passage = [f"p{n}é" for n in range(50)]
    short_passage = generate_words("short", 37)
    long_text = generate_prose("long", 150_000)
    passage_docs = [
        (
            100 + n,
            " ".join([*generate_words(n, 40 + n), *passage, *generate_words(-n, 70)]),
        )
        for n in range(1, 150)
    ]
    unchanged_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, " ".join(["a", *short_passage, "b"] * 2)),
    ]
    unchanged_docs += [
        (22, " ".join(generate_words(0, 60) * 2)),
        (23, " ".join([*generate_words("c", 20), "c", *short_passage, "d"])),
    ]
    unchanged_docs += [passage_docs[0], passage_docs[0], (None, passage_docs[0][1])]
    results = to_sorted_tuples(
        remove_repeated_passages(
            make_documents_df(
                spark, [*unchanged_docs, *passage_docs[1:], (999, long_text.upper())]
            )
        )
    )
    assert results[: len(unchanged_docs)] == [
        (doc_id, text or "", [])
        for doc_id, text in [unchanged_docs[-1], *unchanged_docs[:-1]]
    ]
    for (doc_id, text), (_, cleaned, removed_spans) in zip(
        passage_docs[1:], results[len(unchanged_docs) : -1], strict=True
    ):
        assert [canonical_id for *_, canonical_id in removed_spans] == [
            101
        ] and cleaned.count("é") <= len(passage) / 4
        assert cleaned.startswith(text[:150]) and cleaned.endswith(text[-300:]), doc_id
    assert len(results[-1][1].split()) <= 24


def test_lsh_collision_rate_at_threshold_matches_expected_probability():
    banding = Banding.tuned(0.8, recall=0.995)
    num_pairs = 4000
    assert (
        banding.collision_probability(0.8) >= 0.995
        and banding.collision_probability(0.3) < 0.02
    )
    shingles = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)
    left, right = (
        banding.keys(side.ravel(), 90 * np.arange(num_pairs))
        for side in (shingles[:, :90], shingles[:, 10:])
    )
    assert (left == right).any(axis=1).mean() >= 0.99
    assert (left == right).mean() == pytest.approx(0.8**banding.rows, rel=0.05)


def test_rejects_unreachable_recall_target():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.01, max_hashes=16)
