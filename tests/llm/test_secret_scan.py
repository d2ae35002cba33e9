"""Test the secret scanner's combined automaton against one regex per rule. All credentials used here are fake."""

import re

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
)
from tickgauge.llm import queries
from tickgauge.llm.byte_patterns import BytePatterns
from tickgauge.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    Scanner,
    find_secrets,
    redact_secrets,
)

SCANNER = Scanner(DEFAULT_RULES)
TEXT_FRAGMENTS = [
    "token",
    "PassWD",
    "api_key",
    "=",
    " : ",
    '"',
    " ",
    "é",
    "\n",
    "AKIA",
    "A1" * 8,
    "0f" * 6,
    "x",
]
TEXT_FRAGMENTS += ["eyJ", ".", "@", "Bearer ", "://", "ghp_", "z" * 500]


def test_secret_spans_query_matches_regex_reference(spark, sample_feed):
    def format_expected_spans(text, rules):
        return ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_secret_spans(
                text, rules, ("assign",)
            )
        )

    expected = []
    for doc_id, text in read_stored_rows(sample_feed, "documents", "doc_id", "text"):
        base_spans = format_expected_spans(text, BASE_RULES)
        counts = (base_spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (
                doc_id,
                *counts,
                brute_force.sha256(base_spans),
                format_expected_spans(text, DEFAULT_RULES),
            )
        )
    assert to_sorted_tuples(queries.secret_spans(spark, sample_feed)) == expected
    assert any(row[-1] for row in expected)


def test_query_includes_key_in_assignment_span_but_validates_value(spark, tmp_path):
    text = "\U0001f600 Token = '" + "a" * 24 + "' password=12345 Bearer " + "x" * 20
    make_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:35,hex:11:35"
    expected = (
        1,
        1,
        0,
        1,
        brute_force.sha256(base_spans),
        f"{base_spans},bearer:59:79",
    )
    assert to_sorted_tuples(queries.secret_spans(spark, str(tmp_path))) == [expected]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "\U0001f600 Token = '" + "a" * 24 + "'",
            [("assign", 11, 35), ("hex", 11, 35)],
        ),
        ("secret:12345 apikey=123456", [("assign", 20, 26)]),
        ("token: token : abcdefgh", []),
        ("ſecret=abcdefgh", []),
        ("AKIA" + "Z" * 15 + " xAKIA" + "Z" * 16, [("access", 21, 41)]),
        ("f" * 23 + " " + "f" * 24, [("hex", 24, 48)]),
        ("db://me:made-up@host.invalid", [("url_password", 8, 15)]),
        ("Bearer " + "x" * 20, [("bearer", 7, 27)]),
    ],
)
def test_scanner_returns_expected_spans(text, expected):
    assert SCANNER.scan(pa.array([text])) == [expected]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_matches_cross_lane_boundaries_but_not_text_boundaries(texts):
    assert SCANNER.scan(pa.array(texts)) == [
        brute_force.find_secret_spans(text, DEFAULT_RULES) for text in texts
    ]


@settings(deadline=None)
@given(st.text("abc", max_size=12))
def test_automaton_accepts_exactly_at_match_ends(text):
    patterns = [
        re.compile(pattern)
        for pattern in (rb"a(b|ca)*c", rb"[^a]{2,3}a?", rb"(?:ab){2,}", rb"c.b|a{3}")
    ]
    combined = BytePatterns(patterns)
    data = text.encode()
    accept_masks = combined.searcher.accepts[
        combined.states(np.frombuffer(data, np.uint8))
    ]
    for pattern_index, pattern in enumerate(patterns):
        is_match_end = [
            any(pattern.fullmatch(data, start, end + 1) for start in range(end + 1))
            for end in range(len(data))
        ]
        assert (accept_masks >> pattern_index & 1).astype(bool).tolist() == is_match_end


def test_equivalent_patterns_minimise_to_same_state_count():
    patterns = rb"[ab]+c", rb"(a|b)(a|b|ab|ba)*c", rb"a[ab]*c|b[ab]*c"
    assert {
        len(BytePatterns([re.compile(pattern)]).searcher.transitions)
        for pattern in patterns
    } == {3}


@pytest.mark.parametrize(
    "pattern", [r"a*", r"\bkey", r"(a)\1", r"a(?=b)", r"a+?", r"^a"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="automaton|empty text"):
        Scanner([Rule("odd", pattern)])


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_prose("long", 400_000)
    docs_with_secrets = [
        (None, "é password=" + "ab" * 20 + " stays"),
        (20, f"{long_text} secret: made.up"),
        (21, "0" * 1_000_000),
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), *docs_with_secrets, docs_with_secrets[0]]
    )
    expected = [
        (doc_id, brute_force.find_secret_spans(text, DEFAULT_RULES))
        for doc_id, text in to_sorted_tuples(docs_df, "doc_id", "text")
    ]
    assert to_sorted_tuples(find_secrets(docs_df)) == expected

    redacted_df = redact_secrets(docs_df, mask="*")
    expected_redacted = [(None, "é password=* stays")] * 2 + [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text} secret: *"),
        (21, "*"),
    ]
    assert (redacted_df.columns, to_sorted_tuples(redacted_df, "doc_id", "text")) == (
        docs_df.columns,
        expected_redacted,
    )
