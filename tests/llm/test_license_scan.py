"""Test license template matching against a brute-force phrase search and texts with known labels."""

import re

import pyarrow as pa
import pytest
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
from tickgauge.llm.license_scan import TemplateMatcher, find_licenses
from tickgauge.llm.license_templates import DEFAULT_TEMPLATES, Template

MATCHER = TemplateMatcher(DEFAULT_TEMPLATES)
# The copyright holder is fictional.
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.
 *  Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS, INC. ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES"""
ENDORSEMENT_CLAUSE = """(c) Neither the name of Example Widgets nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """


def test_license_labels_query_finds_all_mentions(spark, sample_feed):
    docs = read_stored_rows(sample_feed, "documents", "doc_id", "text")
    actual = to_sorted_tuples(queries.license_labels(spark, sample_feed))
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force.find_license_mentions(text)) for doc_id, text in docs
    ]
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")} and bool(
            labels
        ) == (0 < score <= 1)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD_TEXT.format(""), {"bsd-2-clause"}),
        (BSD_TEXT.format(ENDORSEMENT_CLAUSE), {"bsd-3-clause"}),
        (
            BSD_TEXT.format(
                ENDORSEMENT_CLAUSE.replace("Example Widgets", "word " * 11)
            ),
            set(),
        ),
        (BSD_TEXT.format("").replace("are permitted", "are not permitted"), set()),
        ("Licensed under the Apache License, Version 2.0.", {"apache", "apache-2.0"}),
        ("the Apache License 1.1", {"apache"}),
        ("GNU Lesser General Public License v2.1", {"lgpl-2.1"}),
        (
            "GNU General Public License as published by the Free Software Foundation; version 2",
            {"gpl", "gpl-2.0"},
        ),
        ("cc_BY-NC-SA 4.0", {"cc-by", "cc-by-nc", "cc-by-nc-sa"}),
        ("submit licenses, mit licenseé", set()),
    ],
)
def test_mandatory_wording_must_match_exactly(text, labels):
    _, (matches,), _ = MATCHER.scan(pa.array([text]))
    assert {label for _, label, *_ in matches} == labels


@given(st.lists(st.text("abcx", max_size=12), min_size=1, max_size=3))
def test_template_markup_matches_equivalent_regex(texts):
    markup = "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>"
    markup += '<<var;words="0-2">><<var;match="c|b a">>'
    regex = re.compile("a(bc?)?.{0,2}(c|ba)")
    _, actual, _ = TemplateMatcher([Template("t", "l", markup)]).scan(
        pa.array([" ".join(text) for text in texts])
    )
    for text, matches in zip(texts, actual, strict=True):
        spans = (
            (start, end) for start in range(len(text)) for end in range(len(text) + 1)
        )
        longest_matches = dict(span for span in spans if regex.fullmatch(text, *span))
        assert [match[2:] for match in matches] == list(longest_matches.items())


@pytest.mark.parametrize(
    "markup", ["a <<beginOptional>>b", "a<<endOptional>>", "a <<var>>", "..."]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="not closed|Unexpected markup|empty text"):
        TemplateMatcher([Template("broken", "none", markup)])


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ends with cc",
        "by the way",
        generate_prose("long", 400_000) + " MIT\nLicense",
        "cc by " * 3,
    ]
    docs = [(None, "mit license"), (None, "mit license"), *enumerate(texts)]
    actual = to_sorted_tuples(find_licenses(make_documents_df(spark, docs)))
    expected = [
        (doc_id, *brute_force.find_license_mentions(text)[:2]) for doc_id, text in docs
    ]
    assert [
        (doc_id, n_words, len(matches)) for doc_id, n_words, matches, _ in actual
    ] == expected
    assert actual[-2][2] == [("mit mention", "mit", 400_000, 400_002)]
    assert (actual[2][3], actual[-1][3]) == (0, 1)
