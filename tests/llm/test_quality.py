"""Test quality rules against brute-force counts, human labels and samples from a known distribution."""

import random
import re

import numpy as np
import pytest

from tests.comparison import to_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    generate_words,
)
from tickgauge.llm import queries
from tickgauge.llm.quality import evaluate_quality
from tickgauge.llm.robust_covariance import chi_squared_quantile, fit_cohorts
from tickgauge.scratch import Scratch

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_query_matches_reference_counts_and_held_out_labels_without_python_udfs(
    spark, sample_feed, monkeypatch, capsys
):
    original_materialize = Scratch.materialize
    monkeypatch.setattr(
        Scratch,
        "materialize",
        lambda self, df, *args: df.explain() or original_materialize(self, df, *args),
    )
    actual = to_sorted_tuples(
        queries.quality_verdicts(spark, sample_feed), *BASE_COLUMNS, "kept"
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
    docs = read_stored_rows(sample_feed, "documents", "doc_id", "text")
    assert [row[:-1] for row in actual] == [
        (doc_id, *brute_force.compute_base_statistics(text)) for doc_id, text in docs
    ]

    labels = dict(read_stored_rows(sample_feed, "labels", "doc_id", "quality"))
    for label in (0, 1):
        verdicts = [
            kept
            for doc_id, *_, failed, kept in actual
            if not failed and labels.get(doc_id) == label
        ]
        assert len(verdicts) >= 20 and np.mean(verdicts) == pytest.approx(
            label, abs=0.02
        )


def test_handles_edge_case_rows_and_fixed_rule_boundaries(spark):
    rng = random.Random(0)
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(unique_words[:19]),
        " ".join(unique_words[:20]),
        "a\n \n \na\na\r\n<|>",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        " ".join(unique_words[:length] + unique_words[:15]) for length in (84, 85)
    ]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(10, 70, 3)] + [
        " ".join(generate_words("long", 60_000) * 2)
    ]
    docs = [(None, "x", None, None), (None, "x", None, None), *enumerate(texts)]
    actual = to_sorted_tuples(
        evaluate_quality(make_documents_df(spark, docs)), *BASE_COLUMNS, "kept"
    )
    assert [row[:-1] for row in actual] == [
        (doc[0], *brute_force.compute_base_statistics(doc[1])) for doc in docs
    ]
    assert all(kept != failed for *_, failed, kept in actual)


def test_per_cohort_baselines_are_robust_to_heavily_duplicated_outliers(
    spark, as_if_large
):
    cohorts = {
        "prose": [(generate_prose(n), "en", None) for n in range(70)],
        "telegrams": [
            (generate_prose(n).upper(), "en", "wire") for n in range(100, 160)
        ],
        "more prose": [(generate_prose(n), "en", "books") for n in range(200, 400)],
        "small source": [
            (generate_prose(0), "en", "rare"),
            (generate_prose(1), None, None),
        ],
        "junk": [(generate_prose(0).upper(), "en", None)] * 300
        + [
            (generate_prose(2), "en", "wire"),
            (generate_prose(3).upper(), "en", "rare"),
        ],
    }
    names = [name for name, rows in cohorts.items() for _ in rows]
    docs = [
        (doc_id, *row)
        for doc_id, row in enumerate(row for rows in cohorts.values() for row in rows)
    ]
    verdicts = to_sorted_tuples(
        evaluate_quality(make_documents_df(spark, docs)), "doc_id", "kept"
    )
    assert [kept for _, kept in verdicts] == [name != "junk" for name in names]


def test_robust_covariance_ignores_twenty_percent_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = 100 * np.array([[4.0, 3.0, 0.0], [3.0, 4.0, 1.0], [0.0, 1.0, 2.0]])
    inliers = rng.multivariate_normal([50, 0, -50], covariance, 4000)
    points = np.concatenate([inliers, rng.normal([110, -60, -50], 2, (1000, 3))])
    rows = [(0, point) for point in points.tolist()] + [(1, [7.0, 7.0, 7.0])] * 10
    fits_df = fit_cohorts(
        spark.createDataFrame(rows, "cohort long, point array<double>"), 3
    )
    contaminated_fit, constant_fit = fits_df.orderBy("cohort").collect()
    np.testing.assert_allclose(contaminated_fit.centre, inliers.mean(axis=0), atol=0.3)
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(contaminated_fit.precision, (3, 3))),
        np.cov(inliers.T),
        atol=8,
    )
    np.testing.assert_allclose(
        [*constant_fit.centre, *constant_fit.precision],
        [7, 7, 7, *np.eye(3).ravel()],
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("share", "degrees", "expected"),
    [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.999, 6, 22.458)],
)
def test_chi_squared_quantiles_match_reference_values(share, degrees, expected):
    assert chi_squared_quantile(share, degrees) == pytest.approx(expected, abs=1e-3)
