"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    generate_words,
)
from tickgauge.llm import bpe, queries

TEXT_FRAGMENTS = [
    *"'sd\t\n\r1a!é 　\x85\x1c\U0001f600٣́中",
    " ",
    "  ",
    "'re",
    "'ll",
    "'ve",
    "<|endoftext|>",
    "<|",
]


def test_query_hashes_match_reference_tokenizer(spark, sample_feed):
    expected = []
    for doc_id, text in read_stored_rows(sample_feed, "documents", "doc_id", "text"):
        ids = brute_force.encode_text(text)
        expected.append(
            (doc_id, len(ids) // 4, brute_force.sha256(ids), brute_force.sha256(text))
        )
    assert to_sorted_tuples(queries.token_round_trip(spark, sample_feed)) == expected


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_and_round_trips(vocabulary, texts):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [brute_force.encode_text(text) for text in texts]
    assert vocabulary.decode(encoded) == texts


def test_decode_matches_reference_including_invalid_utf8(vocabulary):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(2000)
    ]
    decoded = vocabulary.decode(
        pa.array([np.array(ids, bpe.TOKEN_DTYPE).tobytes() for ids in sequences])
    )
    assert decoded == brute_force.tokenizer().decode_batch(
        sequences, skip_special_tokens=False
    )


def test_splits_at_byte_pairs_absent_from_vocabulary(vocabulary):
    split_mask = vocabulary.forced_cuts(np.frombuffer("the中文".encode(), np.uint8))
    assert split_mask.tolist()[:4] == [False, False, True, False]


def test_edge_cases_and_long_fragments_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose("long", 200_000),
        "".join(generate_words(1, 5000)),
        "a" * 20_001,
        " " * 999,
        "=" * 47 + "-" * 90,
    ]
    docs = [(None, "x"), (None, "x"), *enumerate(texts)]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, docs), vocabulary), vocabulary
    )
    assert to_sorted_tuples(decoded_df) == [
        (doc_id, brute_force.encode_text(text), text or "") for doc_id, text in docs
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER).read_text("utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary(tmp_path / "other.json")
