"""Test that sequence packing includes each token exactly once, fills sequences and balances their costs."""

import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
)
from tickgauge.llm import queries
from tickgauge.llm.packing import PackingConfig, pack_documents, assemble_sequences

EOS_TOKEN = (1).to_bytes(4, "little")


def sum_contiguous_spans(spans):
    """Return the total length per key of (key, start, length) spans, asserting that they are contiguous from 0."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return dict(end_offsets)


def test_query_packs_each_token_once_with_minimal_padding(spark, sample_feed):
    docs = read_stored_rows(sample_feed, "documents", "doc_id", "text")
    encoded_docs = {
        doc_id: brute_force.encode_text(text) + EOS_TOKEN for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, sample_feed).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            encoded_docs[piece.doc_id][
                4 * piece.start : 4 * (piece.start + piece.length)
            ]
        )
        assert piece.doc_tokens == len(encoded_docs[piece.doc_id]) // 4
    assert sum_contiguous_spans(piece[:3] for piece in pieces) == {
        doc_id: len(encoded) // 4 for doc_id, encoded in encoded_docs.items()
    }
    lengths = sum_contiguous_spans(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    ).values()
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_packs_edge_case_rows_across_pools_regardless_of_input_order(spark, vocabulary):
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose("long", 60_000),
                *["tie tie"] * 40,
                " a" * 63,
                " a" * 64,
            ]
        )
    )
    config = PackingConfig(capacity=64, pool_bytes=20_000)
    pieces_df = pack_documents(make_documents_df(spark, docs), vocabulary, config)
    reassembled = defaultdict(bytes)
    for doc_id, *_, token_ids in (actual := to_sorted_tuples(pieces_df)):
        reassembled[doc_id] += token_ids
    assert reassembled == {
        doc_id: brute_force.encode_text(text) + EOS_TOKEN for doc_id, text in docs
    }
    assert (
        to_sorted_tuples(
            pack_documents(make_documents_df(spark, docs[::-1]), vocabulary, config)
        )
        == actual
    )


def test_duplicate_rows_are_preserved_in_assembled_sequences(spark, vocabulary):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), vocabulary
    )
    assert to_sorted_tuples(assemble_sequences(pieces_df)) == [
        (
            0,
            [1, 1, None],
            [3, 3, 1],
            (brute_force.encode_text("a b") + EOS_TOKEN) * 2 + EOS_TOKEN,
        )
    ]


def test_assigns_chunks_by_lowest_cost_instead_of_fewest_tokens():
    def get_sequence_ids(attention_weight):
        return [
            assignment[3]
            for assignment in PackingConfig(
                12, attention_weight=attention_weight
            ).assign([7, 4, 4, 3])
        ]

    assert (get_sequence_ids(0.0), get_sequence_ids(1.0)) == (
        [0, 1, 1, 0],
        [0, 1, 1, 1],
    )


@given(st.lists(st.integers(1, 16), max_size=60))
def test_assignment_uses_minimum_number_of_sequences(lengths):
    assignments = list(PackingConfig(16).assign(lengths))
    assert sum_contiguous_spans(piece[:3] for piece in assignments) == dict(
        enumerate(lengths)
    )
    sequence_lengths = sum_contiguous_spans(
        (sequence_id, offset, length)
        for _, _, length, sequence_id, offset in assignments
    )
    assert len(sequence_lengths) == -(-sum(lengths) // 16) and all(
        length <= 16 for length in sequence_lengths.values()
    )


def test_packing_balances_costs_better_than_concatenation():
    rng, config = random.Random(0), PackingConfig()
    lengths = [rng.randint(20, 900) for _ in range(1500)]
    _, _, piece_lengths, sequence_ids, _ = np.array(list(config.assign(lengths))).T
    boundaries = np.union1d(np.cumsum([0, *lengths]), np.arange(0, sum(lengths), 2048))
    baseline_costs = np.bincount(
        boundaries[:-1] // 2048, config.cost(np.diff(boundaries))
    )[:-1]
    assert (
        np.bincount(sequence_ids, config.cost(piece_lengths)).std()
        < baseline_costs.std() / 2
    )
