"""Test each pipeline stage, and run every query on empty tables. The credential used here is fake."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    make_pages_table,
    generate_prose,
)
from tickgauge.llm import __main__ as command_line
from tickgauge.llm import queries
from tickgauge.scratch import materialize


def test_each_stage_removes_only_expected_content(spark, as_if_large):
    clean_docs = [(n, generate_prose(n)) for n in range(80)] + [
        (80, generate_prose("long", 30_000)),
        (None, generate_prose("no id")),
    ]
    doc_with_secret = (81, generate_prose("leak") + " password = made.up.value")
    removed_by_stage = {
        "quality_rules": [
            *enumerate(EDGE_CASE_TEXTS, 100),
            (0, generate_prose("junk").replace(" ", "$$$ ")),
        ],
        "exact_dedup": [
            (200, generate_prose(1)),
            (201, generate_prose(1).replace(" ", "  ")),
            clean_docs[2],
        ],
        "jaccard_join": [
            (300, generate_prose(3) + " More."),
            (301, generate_prose(3).lower()),
        ],
        "secret_scan": [],
    }
    expected = [
        *clean_docs,
        doc_with_secret,
        *(row for rows in removed_by_stage.values() for row in rows),
    ]
    docs_df = make_documents_df(spark, expected)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""), name)
        for row in removed_by_stage[name]:
            expected.remove(row)
        if name == "secret_scan":
            expected[expected.index(doc_with_secret)] = (
                81,
                doc_with_secret[1].replace("made.up.value", "[REDACTED]"),
            )
        assert result_df.dtypes == docs_df.dtypes
        assert to_sorted_tuples(result_df) == to_sorted_tuples(
            make_documents_df(spark, expected)
        ), name
        docs_df = result_df
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(brute_force.encode_text(text)) // 4 + 1 for doc_id, text in expected
    }


def test_deduplication_stages_handle_edge_case_texts_and_duplicate_ids(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " "),
            (4, "a"),
            (4, "b"),
            (5, "B"),
            (None, "a"),
            (None, "a"),
        ],
    )
    stages = dict(corpus_pipeline.STAGES)
    assert [
        n
        for (n,) in to_sorted_tuples(
            stages["exact_dedup"](spark, docs_df, ""), "doc_id"
        )
    ] == [None, None, 1, 3, 4, 4, 5]
    assert [
        n
        for (n,) in to_sorted_tuples(
            stages["jaccard_join"](spark, docs_df, ""), "doc_id"
        )
    ] == [None, None, 1, 2, 3, 4, 4]


@pytest.mark.parametrize("query", [*queries.REPORTS, corpus_pipeline.run])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    pq.write_table(make_pages_table([]), tmp_path / "pages.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_writes_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    pq.write_table(
        make_documents_table([(1, "MIT License")]), tmp_path / "documents.parquet"
    )
    command_line.main(
        [
            "license_labels",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "labels"),
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "labels"))) == [
        (1, 2, 1, 0, 0, "mit", "mit", 1.0)
    ]
