"""Validate the models against NumPy, held-out data and synthetic series with known parameters."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import feeds
from tests.comparison import to_pandas, assert_same_rows, run_sql, sql_frame
from tickgauge.models import (
    bad_ticks,
    forecast,
    garch,
    joint_outliers,
    market_factor,
    regimes,
)
from tickgauge.models.base import LinearModel
from tickgauge.operators.anomalies import SCORE_COLUMNS
from tickgauge.operators.ingest import archive_to_ticks, filter_valid_ticks
from tickgauge.plans import learning
from tickgauge.sources.dataset import Dataset

LABELLED_TICKS_SQL = """
WITH labels AS (
    SELECT tick_id, last(is_bad ORDER BY reviewed_at, review_id) AS label
    FROM tick_reviews WHERE is_bad IS NOT NULL GROUP BY ALL
)
SELECT tick_id,
    CASE
        WHEN label IS NULL THEN 'unlabelled'
        WHEN count(label) OVER (ORDER BY timestamp, tick_id) <= floor(0.7 * count(label) OVER ()) THEN 'train'
        ELSE 'test'
    END AS split,
    label
FROM {{usable_ticks}} LEFT JOIN labels USING (tick_id)
"""

CONSECUTIVE_SPREADS_SQL = """
WITH spreads AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS timestamp,
        ln(nullif(stddev_samp(price), 0) / avg(price)) AS spread
    FROM {{usable_ticks}} GROUP BY ALL HAVING count(*) >= 5 AND min(price) < max(price)
), pairs AS (
    SELECT symbol, now.timestamp, now.spread AS actual, prior.spread AS previous
    FROM spreads now JOIN spreads prior USING (symbol) WHERE prior.timestamp = now.timestamp - INTERVAL 5 MINUTE
)
SELECT symbol, timestamp,
    CASE WHEN dense_rank() OVER (ORDER BY timestamp) <= (SELECT floor(0.75 * count(DISTINCT timestamp)) FROM pairs)
        THEN 'train' ELSE 'test' END AS split,
    actual, previous
FROM pairs
"""

REGIME_FEATURES_SQL = """
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, t.timestamp) + INTERVAL 15 MINUTE AS timestamp,
    ln(nullif(stddev_samp(price), 0) / avg(price)) AS log_spread,
    abs(last(price ORDER BY t.timestamp, tick_id) - first(price ORDER BY t.timestamp, tick_id))
        / (max(price) - min(price)) AS trend
FROM {{usable_ticks}} t GROUP BY ALL HAVING count(*) >= 5 AND min(price) < max(price)
"""


def load_usable_ticks(spark, data_dir):
    return filter_valid_ticks(archive_to_ticks(Dataset(spark, data_dir).archive()))


def test_classifier_labels_and_splits_edge_case_reviews(spark, awkward_feed):
    scored = learning.bad_tick_classifier(spark, awkward_feed)
    assert_same_rows(scored.drop("score"), run_sql(LABELLED_TICKS_SQL, awkward_feed))
    assert to_pandas(scored)["score"].between(0, 1).all()


def test_classifier_has_high_holdout_auc_without_label_leakage(
    spark, sample_feed, tmp_path
):
    ticks = load_usable_ticks(spark, sample_feed)
    labels = Dataset(spark, sample_feed).verdicts()
    scored = bad_ticks.train_and_score(ticks, labels, str(tmp_path / "model"))
    held_out = to_pandas(scored.where(F.col("split") == "test"))
    bad_scores, good_scores = (
        held_out["score"][held_out["label"] == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(bad_scores), len(good_scores)) >= 30
    assert (np.sign(bad_scores[:, None] - good_scores).mean() + 1) / 2 >= 0.9

    model = LinearModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        bad_ticks.score_ticks(ticks, model), scored.select("tick_id", "score")
    )

    flipped = labels.withColumn(
        "is_bad", F.col("is_bad") != F.col("tick_id").isin(held_out["tick_id"].tolist())
    )
    rescored = bad_ticks.train_and_score(ticks, flipped, str(tmp_path / "other"))
    assert_same_rows(rescored.drop("label"), scored.drop("label"))


def test_forecast_rows_and_splits_match_sql(spark, feed):
    result = learning.volatility_forecast(spark, feed)
    assert_same_rows(result.drop("forecast"), run_sql(CONSECUTIVE_SPREADS_SQL, feed))
    assert np.isfinite(to_pandas(result)["forecast"]).all()


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_feed, tmp_path):
    ticks = load_usable_ticks(spark, sample_feed)
    result = forecast.train_and_forecast(ticks, str(tmp_path / "model"))
    held_out = to_pandas(result.where(F.col("split") == "test"))
    errors = held_out[["forecast", "previous"]].sub(held_out["actual"], axis=0)
    forecast_rmse, naive_rmse = (errors**2).mean() ** 0.5
    assert len(held_out) >= 200
    assert forecast_rmse < 0.9 * naive_rmse

    model = LinearModel.load(spark, str(tmp_path / "model"))
    next_forecast = forecast.forecast_next(
        ticks.where(F.col("timestamp") < feeds.timestamp_at(0)), model
    )
    backtest = result.where(F.col("timestamp") == feeds.timestamp_at(300)).select(
        "symbol", "timestamp", "forecast"
    )
    assert backtest.count() > 0
    assert_same_rows(
        next_forecast.join(backtest, ["symbol", "timestamp"], "left_semi"), backtest
    )


def test_regime_clusters_converge_and_are_ordered_by_spread(spark, feed, tmp_path):
    ticks = load_usable_ticks(spark, feed)
    result = regimes.train_and_assign(ticks, str(tmp_path / "model"))
    assert_same_rows(result.drop("regime"), run_sql(REGIME_FEATURES_SQL, feed))

    pdf = to_pandas(result)
    points = pdf[["log_spread", "trend"]].pipe(
        lambda features: (features - features.mean()) / features.std()
    )
    centroids = points.groupby(pdf["regime"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2]
    assert centroids["log_spread"].is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == pdf["regime"]).mean() >= 0.99
    assert (
        squared_distances[pdf.index, pdf["regime"]].sum()
        <= 0.6 * (points**2).to_numpy().sum()
    )
    assert_same_rows(
        regimes.assign_regimes(
            ticks, regimes.RegimeModel.load(spark, str(tmp_path / "model"))
        ),
        result,
    )


def compute_squared_mahalanobis(vectors):
    centred = vectors - vectors.mean(axis=0)
    return np.einsum(
        "ij,jk,ik->i", centred, np.linalg.pinv(np.cov(vectors.T), 1e-12), centred
    )


def test_joint_outliers_match_numpy(spark, feed, tmp_path):
    scores = sql_frame("SELECT * FROM {{current_scores}}", feed)
    vectors = scores.pivot(
        index=["event_time", "symbol"], columns="window", values="zscore_price"
    )
    vectors = vectors[list(feeds.WINDOWS)].dropna()
    store = Dataset(spark, feed).score_store()
    result = joint_outliers.train_and_flag(store, str(tmp_path / "model"))
    flagged = to_pandas(result).set_index(["event_time", "symbol"]).sort_index()
    assert flagged.index.equals(vectors.index)
    np.testing.assert_allclose(
        flagged["distance_sq"],
        compute_squared_mahalanobis(vectors.to_numpy()),
        rtol=1e-9,
    )
    assert (flagged["is_outlier"] == (flagged["distance_sq"] > 22.458)).all()
    saved_model = joint_outliers.JointModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(joint_outliers.flag_outliers(store, saved_model), result)


@pytest.mark.parametrize("instants", [1, 3, 40])
def test_joint_outliers_handle_singular_covariance(spark, tmp_path, instants):
    vectors = np.random.default_rng(0).normal(size=(instants, 6))
    vectors[:, 1], vectors[:, 2] = 3 * vectors[:, 0], 0.1
    scores = [
        (i, label, float(z))
        for i, row in enumerate(vectors)
        for label, z in zip(feeds.WINDOWS, row, strict=True)
    ]
    documents = [
        (n, feeds.timestamp_at(i), "A", label, z, feeds.timestamp_at(0))
        for n, (i, label, z) in enumerate(scores)
    ]
    store = spark.createDataFrame(feeds.make_table("zscore_store", documents))
    result = joint_outliers.train_and_flag(store, str(tmp_path / "model"))
    expected = compute_squared_mahalanobis(vectors) if instants > 1 else []
    np.testing.assert_allclose(
        to_pandas(result.orderBy("event_time"))["distance_sq"], expected, rtol=1e-8
    )


def test_extreme_score_does_not_mask_joint_outlier(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 6))
    vectors[0, 0], vectors[1, 3] = 1e8, 12
    rows = [(n, "A", *row) for n, row in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, ["event_time", "symbol", *SCORE_COLUMNS])
    scored = to_pandas(
        joint_outliers.score_joint_outliers(
            df, joint_outliers.fit_joint_model(df)
        ).orderBy("event_time")
    )
    np.testing.assert_allclose(
        scored["distance_sq"],
        compute_squared_mahalanobis(vectors / vectors.std(axis=0)),
        rtol=1e-6,
    )
    assert scored["is_outlier"][:2].all()


def test_market_factor_is_the_leading_eigenvector(spark, feed):
    returns = sql_frame("SELECT * FROM {{returns}}", feed)
    returns = returns.pivot(index="timestamp", columns="symbol", values="log_return")
    returns = returns.loc[:, (returns.count() >= 30) & (returns.min() < returns.max())]
    matrix = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)

    actual = to_pandas(
        market_factor.compute_market_factor(load_usable_ticks(spark, feed))
    ).sort_values("symbol")
    assert (
        dict(zip(actual["symbol"], actual["return_count"], strict=True))
        == returns.count().to_dict()
    )
    np.testing.assert_allclose(
        actual["loading"],
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()),
        atol=1e-6,
    )
    np.testing.assert_allclose(
        actual["explained_share"], eigenvalues[-1] / eigenvalues.sum(), rtol=1e-8
    )


def generate_garch_ticks(spark, misprint):
    """Generate GARCH(1,1) ticks with alpha 0.1 and beta 0.85; the last 20 minutes fall in the next year."""
    rng = np.random.default_rng(2)
    variance = 1e-6
    returns = []
    for shock in rng.normal(size=8000):
        returns.append(shock * variance**0.5)
        variance = 5e-8 + 0.1 * returns[-1] ** 2 + 0.85 * variance
    closes = 100 * np.exp(np.cumsum(returns))
    closes[4000] *= misprint
    start = -67 * 86_400 - 60 * 7980
    return feeds.make_ticks_df(
        spark,
        [
            ("A", start + 60 * minute, float(close))
            for minute, close in enumerate(closes)
        ],
    )


def test_garch_recovers_single_parameter_set_across_year_boundary(spark):
    fitted = to_pandas(
        garch.compute_garch_scores(generate_garch_ticks(spark, misprint=1))
    )
    (parameters,) = set(zip(fitted["alpha"], fitted["beta"], strict=True))
    assert parameters == pytest.approx((0.1, 0.85), abs=0.04) and set(
        fitted["timestamp"].dt.year
    ) == {2024, 2025}
    assert fitted["zscore_return"].std() == pytest.approx(1, abs=0.05)


def test_garch_with_clipping_recovers_parameters_despite_bad_tick(spark):
    fitted = to_pandas(
        garch.compute_garch_scores(
            generate_garch_ticks(spark, misprint=10), clip=3.0
        ).orderBy("timestamp")
    )
    assert (fitted["alpha"][0], fitted["beta"][0]) == pytest.approx(
        (0.1, 0.85), abs=0.04
    )
    assert fitted["zscore_return"][3999] > 100
    assert fitted["zscore_return"][:3999].std() == pytest.approx(1, abs=0.05)


def test_garch_scores_every_return_with_a_stationary_model(spark, feed):
    result = learning.garch_volatility_fit(spark, feed)
    expected_returns = run_sql(
        "SELECT symbol, timestamp, log_return FROM {{returns}}", feed
    )
    assert_same_rows(
        result.select("symbol", "timestamp", "log_return"), expected_returns
    )
    fitted = to_pandas(result)
    assert np.isfinite(fitted.select_dtypes(float)).all(axis=None)
    assert (fitted[["omega", "alpha", "beta", "predicted_std"]] >= 0).all(axis=None)
    assert (fitted["alpha"] + fitted["beta"] < 1).all()
    unscaled = fitted["zscore_return"] * fitted["predicted_std"]
    pd.testing.assert_series_equal(unscaled, fitted["log_return"], check_names=False)
    for _, series in fitted.sort_values("timestamp").groupby("symbol"):
        variances = series["predicted_std"] ** 2
        next_variances = (
            series["omega"]
            + series["alpha"] * series["log_return"] ** 2
            + series["beta"] * variances
        )
        np.testing.assert_allclose(
            variances.iloc[1:], next_variances.iloc[:-1], rtol=1e-9
        )
        assert set(series["is_fitted"]) == {
            len(series) >= 30 and series["log_return"].any()
        }


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    path = str(tmp_path / "model")
    LinearModel(1.0, {"x": 2.0}).save(spark, path)
    with pytest.raises(AnalysisException):
        LinearModel(0.0, {}).save(spark, path)
    assert LinearModel.load(spark, path) == LinearModel(1.0, {"x": 2.0})
