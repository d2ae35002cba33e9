"""Detect multivariate outliers across the six z-scores of each symbol and event time, by Mahalanobis distance."""

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.models.base import ModelParameters
from tickgauge.operators.anomalies import SCORE_COLUMNS, pivot_scores
from tickgauge.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
OUTLIER_DISTANCE_SQ = 22.458

# Eigenvalues of the correlation matrix below this fraction of the largest are rounding error and treated as zero.
_SINGULARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class JointModel(ModelParameters):
    """The sample size, mean vector and sample covariance matrix of the six scores.

    Each score is divided by its entry in ``units``, a power of two near its maximum absolute value, to avoid overflow
    when squaring.
    """

    vectors: int
    units: list[float]
    mean: list[float]
    covariance: list[list[float]]


def get_complete_vectors(store: DataFrame) -> DataFrame:
    """Pivot the current scores and keep only the rows where all six are present."""
    return pivot_scores(store).dropna(subset=list(SCORE_COLUMNS))


def fit_joint_model(vectors: DataFrame) -> JointModel:
    """Estimate mean and covariance from all vectors."""
    max_abs_scores = vectors.agg(
        *(F.zeroifnull(F.max(F.abs(name))) for name in SCORE_COLUMNS)
    ).first()
    scales = [math.ldexp(0.5, math.frexp(max_abs)[1]) for max_abs in max_abs_scores]
    scores = _scale_score_columns(scales)
    count, mean, upper_triangle = vectors.agg(
        F.count("*"),
        F.array(*(F.zeroifnull(F.avg(score)) for score in scores)),
        F.array(
            *(
                F.zeroifnull(F.covar_samp(a, b))
                for a, b in combinations_with_replacement(scores, 2)
            )
        ),
    ).first()
    covariance = np.zeros((len(mean), len(mean)))
    covariance[np.triu_indices(len(mean))] = upper_triangle
    return JointModel(
        count, scales, mean, (covariance + np.triu(covariance, 1).T).tolist()
    )


def score_joint_outliers(vectors: DataFrame, model: JointModel) -> DataFrame:
    """Compute ``distance_sq``, the squared Mahalanobis distance using the pseudo-inverse, and ``is_outlier``.

    The result is empty if the model was fitted on fewer than two vectors.
    """
    stddevs = np.sqrt(np.diag(model.covariance))
    inverse_stddevs = np.divide(
        1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        inverse_stddevs[:, None] * model.covariance * inverse_stddevs
    )
    is_nonzero = eigenvalues > _SINGULARITY_TOLERANCE * eigenvalues.max()
    whitening_matrix = (
        inverse_stddevs[:, None]
        * eigenvectors[:, is_nonzero]
        / np.sqrt(eigenvalues[is_nonzero])
    ).T.tolist()
    centred = [
        score - mean
        for score, mean in zip(
            _scale_score_columns(model.units), model.mean, strict=True
        )
    ]
    components = (
        sum(x * weight for x, weight in zip(centred, row, strict=True))
        for row in whitening_matrix
    )
    distance_sq = sum((F.pow(component, 2) for component in components), F.lit(0.0))
    scored = vectors.filter(F.lit(model.vectors >= 2)).select(
        "event_time", "symbol", distance_sq.alias("distance_sq")
    )
    return scored.withColumn("is_outlier", F.col("distance_sq") > OUTLIER_DISTANCE_SQ)


def flag_outliers(store: DataFrame, model: JointModel) -> DataFrame:
    """Score every complete vector in the store with a saved model."""
    return score_joint_outliers(get_complete_vectors(store), model)


def train_and_flag(store: DataFrame, model_path: str) -> DataFrame:
    """Fit the model on the whole store, save it and score every complete vector."""
    vectors = materialize(get_complete_vectors(store), "score-vectors")
    model = fit_joint_model(vectors)
    model.save(store.sparkSession, model_path)
    return score_joint_outliers(vectors, model)


def _scale_score_columns(scales: list[float]) -> list[Column]:
    return [
        F.col(name) / scale for name, scale in zip(SCORE_COLUMNS, scales, strict=True)
    ]
