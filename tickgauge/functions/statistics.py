"""Price summaries and z-scores.

A *summary* is a struct of ``price_count``, ``avg_price`` and ``std_price``: the number of non-null prices,
their mean (null if there are none) and their sample standard deviation (0 if there are fewer than two, or
all are equal). NaN propagates. Summaries can be merged without rereading the prices.

Constant prices have a standard deviation of exactly 0. Otherwise, floating-point error would pass the
z-score's ``std > 0`` guard and produce a huge score for an unchanged price.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

SUMMARY_FIELDS = ("avg_price", "std_price", "price_count")

_FLOAT_LIMIT = 3e38


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def is_valid_price(price: Column) -> Column:
    """Check whether a price is finite and positive."""
    return (price > 0) & (price < float("inf"))


def coefficient_of_variation(price: Column) -> Column:
    """Aggregate valid prices into sample stddev / mean, rescaling so their squares do not overflow or underflow."""

    def compute_cv(scale: float) -> Column:
        return F.try_divide(F.stddev_samp(price * scale), F.avg(price * scale))

    too_large = F.max(price) > 2.0**400
    too_small = F.max(price) < 2.0**-400
    return (
        F.when(too_large, compute_cv(2.0**-700))
        .when(too_small, compute_cv(2.0**700))
        .otherwise(compute_cv(1.0))
    )


def log_ratio(price: Column, base_price: Column) -> Column:
    """Return ``ln(price / base_price)``, which is finite for valid prices even if the ratio overflows or underflows."""
    ratio = price / base_price
    return F.when(is_valid_price(ratio), F.log(ratio)).otherwise(
        F.log(price) - F.log(base_price)
    )


def zscore(price: Column, mean: Column, stddev: Column) -> Column:
    """Return ``(price - mean) / stddev`` if ``stddev`` is positive or NaN, otherwise 0."""
    return F.when(stddev > 0, (price - mean) / stddev).otherwise(0.0)


def price_zscore() -> Column:
    """Compute ``zscore_price`` from the ``price``, ``avg_price`` and ``std_price`` columns."""
    return zscore(F.col("price"), F.col("avg_price"), F.col("std_price")).alias(
        "zscore_price"
    )


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def summarize(price: Column | str, frame: WindowSpec | None = None) -> Column:
    """Aggregate prices into a summary, over the group or over a window ``frame``."""
    price = F.col(price) if isinstance(price, str) else price
    # A single sum over millions of similar prices would accumulate rounding error. Their 24 most significant
    # bits sum exactly, and the error from summing the small residuals is negligible.
    rounded = F.when(
        F.abs(price) < _FLOAT_LIMIT, price.cast("float").cast("double")
    ).otherwise(0.0)
    count, rounded_sum, residual_sum, stddev, min_price, max_price = _apply_window(
        frame,
        F.count(price),
        F.sum(rounded),
        F.sum(price - rounded),
        F.stddev_samp(price),
        F.min(price),
        F.max(price),
    )
    all_equal = max_price - min_price == 0
    mean = F.when(all_equal, min_price).otherwise(
        F.try_divide(rounded_sum + residual_sum, count)
    )
    return _build_summary(count, mean, F.when(~all_equal, stddev))


def weighted_moments(
    value: Column, weight: Column, frame: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return aggregates for the weighted mean and the weighted sum of squared deviations.

    For k values x with weights w, that sum equals ``k * (cov(w * x, x) - mean * cov(w, x))``. Spark
    accumulates covariances around running means, so this is numerically stable for near-constant prices, where
    a naive sum of squares would suffer catastrophic cancellation.
    """
    (
        weighted_sum,
        total_weight,
        count,
        weighted_cov,
        weight_cov,
        min_value,
        max_value,
    ) = _apply_window(
        frame,
        F.sum(weight * value),
        F.sum(weight),
        F.count(value),
        F.covar_pop(weight * value, value),
        F.covar_pop(weight, value),
        F.min(value),
        F.max(value),
    )
    all_equal = max_value - min_value == 0
    mean = F.try_divide(weighted_sum, total_weight)
    sum_squares = F.greatest(count * (weighted_cov - mean * weight_cov), F.lit(0.0))
    return F.when(all_equal, min_value).otherwise(mean), F.when(
        all_equal, 0.0
    ).otherwise(sum_squares)


def merge_summaries(summary: Column, frame: WindowSpec | None = None) -> Column:
    """Aggregate partial summaries into one, over the group or over a window ``frame``."""
    count, ss_within = _apply_window(
        frame, F.sum(summary["price_count"]), F.sum(_sum_squared_deviations(summary))
    )
    mean, ss_between = weighted_moments(
        summary["avg_price"], summary["price_count"], frame
    )
    return _build_summary(
        F.zeroifnull(count),
        mean,
        F.sqrt(F.try_divide(ss_within + ss_between, count - 1)),
    )


def add_summaries(left: Column, right: Column) -> Column:
    """Merge two summaries, treating a null summary as empty."""
    left_count = left["price_count"]
    right_count = right["price_count"]
    count = left_count + right_count
    delta = right["avg_price"] - left["avg_price"]
    mean = F.when(delta == 0, left["avg_price"]).otherwise(
        (left["avg_price"] * left_count + right["avg_price"] * right_count) / count
    )
    sum_squares = (
        _sum_squared_deviations(left)
        + _sum_squared_deviations(right)
        + delta * delta * left_count * right_count / count
    )
    return (
        F.when(
            (left_count > 0) & (right_count > 0),
            _build_summary(count, mean, F.sqrt(sum_squares / (count - 1))),
        )
        .when(left_count > 0, left)
        .otherwise(F.coalesce(right, left))
    )


def _build_summary(count: Column, mean: Column, stddev: Column) -> Column:
    return F.struct(
        mean.alias("avg_price"),
        F.coalesce(F.when(count > 1, stddev), F.lit(0.0)).alias("std_price"),
        count.alias("price_count"),
    )


def _sum_squared_deviations(summary: Column) -> Column:
    return summary["std_price"] * summary["std_price"] * (summary["price_count"] - 1)


def _apply_window(frame: WindowSpec | None, *aggregates: Column) -> list[Column]:
    return [
        aggregate if frame is None else aggregate.over(frame)
        for aggregate in aggregates
    ]
