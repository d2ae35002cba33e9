"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

The estimate is the mean and covariance of the fixed-size subset of a cohort whose covariance has the smallest
determinant. It is found by the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) from two
deterministic initial estimates, and then reweighted. As in Boudt et al. (2020), each covariance is regularised by
adding the identity matrix, so that a constant feature or heavily duplicated points cannot make it singular. Scale the
features so that a deviation of 1 is negligible.

Each step is one aggregation over all points. It sums their moments in narrow distance buckets (``shell``), then selects
the nearest buckets, giving the last a fractional weight. A cohort's points are never sorted or collected.
"""

import math
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.scratch import Scratch, broadcast_if_small, materialize

_SHELLS_PER_DOUBLING = 16
_REWEIGHTING_QUANTILE = 0.999
# A fit has converged once a step reduces its log-determinant by less than this.
_TOLERANCE = 0.02
_FIT_KEYS = ["cohort", "origin"]


def fit_cohorts(points: DataFrame, dimensions: int, support: float = 0.75) -> DataFrame:
    """Estimate ``centre`` and ``precision`` (row-major inverse covariance) per ``cohort`` from its ``point`` arrays.

    The estimate tolerates arbitrary outliers in up to ``1 - support`` of a cohort. ``points`` is scanned once per
    step, so it should be materialized.
    """
    squared_distance = squared_mahalanobis_distance(dimensions)
    moment_exprs = _build_moment_expressions(dimensions)
    moments = [
        F.expr(f"sum({expression})").alias(name)
        for name, expression in moment_exprs.items()
    ]
    bucket = F.floor(_SHELLS_PER_DOUBLING * F.log2(1 + squared_distance)).alias("shell")
    fit_window = Window.partitionBy(*_FIT_KEYS)
    remaining = support * F.sum("n").over(fit_window) - (
        F.sum("n").over(fit_window.orderBy("shell")) - F.col("n")
    )
    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), remaining / F.col("n")))
    weighted_moments = [
        F.expr(f"sum(share * {name})").alias(name) for name in moment_exprs
    ]

    with Scratch() as scratch:
        fits = scratch.materialize(
            _compute_initial_estimates(points, dimensions, moments), "covariances"
        )
        while not (unconverged := fits.filter("moving")).isEmpty():
            joined = points.join(broadcast_if_small(unconverged), "cohort")
            buckets = joined.groupBy(
                *_FIT_KEYS, F.col("log_determinant").alias("before"), bucket
            ).agg(*moments)
            support_moments = (
                buckets.withColumn("share", weight)
                .groupBy(*_FIT_KEYS, "before")
                .agg(*weighted_moments)
            )
            updated = _estimate_parameters(support_moments, dimensions, support)
            updated = updated.withColumn(
                "moving", F.col("log_determinant") < F.col("before") - _TOLERANCE
            )
            updated = updated.select(*fits.columns).union(fits.filter("not moving"))
            previous, fits = fits, scratch.materialize(updated, "covariances")
            scratch.drop(previous)

        best = fits.groupBy("cohort").agg(
            F.min(F.struct("log_determinant", "centre", "precision")).alias("best")
        )
        best = broadcast_if_small(
            scratch.materialize(best.select("cohort", "best.*"), "covariances")
        )
        inliers = points.join(best, "cohort").filter(
            squared_distance <= chi_squared_quantile(_REWEIGHTING_QUANTILE, dimensions)
        )
        reweighted = _estimate_parameters(
            inliers.groupBy("cohort").agg(*moments), dimensions, _REWEIGHTING_QUANTILE
        )
        return materialize(
            reweighted.select("cohort", "centre", "precision"), "covariances"
        )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre``, given the ``precision`` matrix."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi_squared_cdf(x: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-squared CDF at ``x`` using the series expansion of the incomplete gamma function."""
    half_x, total = x / 2, 0.0
    for shape in count(degrees_of_freedom / 2):
        term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
        total += term
        if shape > half_x and term < 1e-17:
            return total


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert ``chi_squared_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _build_moment_expressions(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to sum for moments up to second order, keyed by output column name."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_moments = {f"sum_{i}": f"point[{i}]" for i in range(dimensions)}
    return (
        {"n": "1d"}
        | first_moments
        | {f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    )


def _compute_initial_estimates(
    points: DataFrame, dimensions: int, moments: list[Column]
) -> DataFrame:
    """Compute two initial estimates per cohort: sample mean and covariance, and medians with identity covariance.

    Rounding to integers keeps the histograms for the exact medians small. Unlike approximate medians from a sketch,
    these do not depend on row order.
    """
    medians = F.array(*(F.median(F.rint(F.col("point")[i])) for i in range(dimensions)))
    classical = _estimate_parameters(
        points.groupBy("cohort").agg(*moments), dimensions, 1.0
    )
    identity = [float(i == j) for i in range(dimensions) for j in range(dimensions)]
    spherical = (
        points.groupBy("cohort")
        .agg(medians.alias("centre"))
        .withColumn("precision", F.lit(identity))
    )
    estimates = classical.select(
        "cohort", "centre", "precision", F.lit("classical").alias("origin")
    )
    estimates = estimates.unionByName(spherical.withColumn("origin", F.lit("medians")))
    return estimates.withColumns(
        {"log_determinant": F.lit(math.inf), "moving": F.lit(True)}
    )


def _estimate_parameters(
    moments: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Add ``centre``, ``precision`` and ``log_determinant`` to the moments of a cohort's central ``support`` fraction."""
    axes = range(dimensions)
    # Truncating a normal distribution to its central part reduces its covariance by this factor.
    consistency_factor = (
        chi_squared_cdf(chi_squared_quantile(support, dimensions), dimensions + 2)
        / support
    )
    covariance_exprs = (
        f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n / {consistency_factor}d + {int(i == j)}"
        for i in axes
        for j in axes
    )
    # In-place Gauss-Jordan inversion. A positive definite matrix needs no pivot search.
    row = f"(at div {dimensions})"
    column = f"(at % {dimensions})"
    pivot = f"s.cells[k * {dimensions + 1}]"
    inverse_sql = f"""aggregate(
        sequence(0, {dimensions - 1}),
        struct(array({", ".join(covariance_exprs)}) AS cells, 0d AS log_determinant),
        (s, k) -> struct(
            transform(s.cells, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / cell
                WHEN {row} = k THEN cell / {pivot}
                WHEN {column} = k THEN -cell / {pivot}
                ELSE cell - s.cells[{row} * {dimensions} + k] * s.cells[k * {dimensions} + {column}] / {pivot}
            END) AS cells,
            s.log_determinant + ln({pivot}) AS log_determinant))"""
    centre = F.expr(f"array({', '.join(f'sum_{i} / n' for i in axes)})").alias("centre")
    with_inverse = moments.withColumn("inverse", F.expr(inverse_sql))
    return with_inverse.select(
        "*",
        centre,
        F.col("inverse.cells").alias("precision"),
        "inverse.log_determinant",
    )
