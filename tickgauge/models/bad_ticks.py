"""Train a classifier on reviewer verdicts to detect bad prints.

A bad print is a price spike that reverts immediately, whereas a real jump persists. The features measure the
spike, both in absolute terms and relative to the symbol's typical move in the same hour.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.timebins import HOUR, bin_start, time_id_sort_key
from tickgauge.models.base import LinearModel, split_by_time
from tickgauge.operators.bars import TICK_ORDER
from tickgauge.operators.series import Series, nearest
from tickgauge.scratch import materialize

FEATURES = ("spike", "relative_spike", "relative_bridge")
TRAIN_FRACTION = Fraction(7, 10)

BASIS_POINT = 1e-4
# Avoids log(0) when the price is unchanged.
_MIN_PRICE_MOVE = 1e-5


def build_tick_features(ticks: DataFrame) -> DataFrame:
    """Return ``tick_id``, ``timestamp`` and the ``FEATURES`` for every valid tick."""
    price = F.col("price")
    series = Series(ticks, ["symbol"], TICK_ORDER)
    with_adjacent_prices = series.scan(
        before={"previous": nearest(price)}, after={"next": nearest(price)}
    )
    moves = with_adjacent_prices.select(
        *TICK_ORDER,
        "symbol",
        bin_start("timestamp", HOUR).alias("hour"),
        (F.log(price) - F.log(F.coalesce("previous", "next", price))).alias(
            "above_previous"
        ),
        (F.log(price) - F.log(F.coalesce("next", "previous", price))).alias(
            "above_next"
        ),
    )
    moves = materialize(moves, "moves")
    above_previous = F.col("above_previous")
    above_next = F.col("above_next")
    # The geometric mean keeps the baseline robust to the outliers being detected.
    geometric_mean = F.exp(F.avg(F.log(F.abs(above_previous) + _MIN_PRICE_MOVE)))
    hourly_baselines = moves.groupBy("hour", "symbol").agg(
        geometric_mean.alias("usual")
    )
    spike = F.when(
        above_previous * above_next > 0,
        F.least(F.abs(above_previous), F.abs(above_next)),
    ).otherwise(0.0)
    return moves.join(
        materialize(hourly_baselines, "usual-moves"), ["hour", "symbol"]
    ).select(
        *TICK_ORDER,
        F.log1p(spike / BASIS_POINT).alias("spike"),
        F.log1p(spike / F.col("usual")).alias("relative_spike"),
        F.log1p(F.abs(above_previous - above_next) / F.col("usual")).alias(
            "relative_bridge"
        ),
    )


def build_tick_labels(verdicts: DataFrame) -> DataFrame:
    """Return each reviewed tick's latest non-null verdict as its ``label``."""
    non_null_verdicts = verdicts.filter(F.col("is_bad").isNotNull())
    return non_null_verdicts.groupBy("tick_id").agg(
        F.max_by("is_bad", time_id_sort_key("reviewed_at", "review_id")).alias("label")
    )


def fit_classifier(
    train_df: DataFrame, feature_columns: Sequence[str] = FEATURES
) -> LinearModel:
    """Fit a logistic regression for ``label``, falling back to the smoothed base rate if either class is missing."""
    bad_count, good_count = train_df.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    if not (bad_count and good_count):
        return LinearModel(math.log((bad_count + 1) / (good_count + 1)), {})
    return LinearModel.fit(
        LogisticRegression(regParam=0.01, tol=1e-5), train_df, feature_columns, "label"
    )


def score_ticks(ticks: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``tick_id`` and ``score``, the probability of a bad print, for every valid tick."""
    return build_tick_features(ticks).select("tick_id", bad_tick_probability(model))


def train_and_score(
    ticks: DataFrame, verdicts: DataFrame, model_path: str
) -> DataFrame:
    """Train on the earliest 70% of the labelled ticks, save the model and score every valid tick."""
    features = build_tick_features(ticks)
    labelled = materialize(
        features.join(build_tick_labels(verdicts), "tick_id"), "judged"
    )
    examples = materialize(
        split_by_time(labelled, TICK_ORDER, TRAIN_FRACTION), "examples"
    )
    model = fit_classifier(examples.filter(F.col("split") == "train"))
    model.save(ticks.sparkSession, model_path)
    labels = examples.select("tick_id", "split", "label")
    scored = features.select("tick_id", bad_tick_probability(model)).join(
        labels, "tick_id", "left"
    )
    return scored.select(
        "tick_id",
        F.coalesce("split", F.lit("unlabelled")).alias("split"),
        "label",
        "score",
    )


def bad_tick_probability(model: LinearModel) -> Column:
    """Return a ``score`` column with the probability of a bad print, given the row's feature columns."""
    return (1 / (1 + F.exp(-model.predict()))).alias("score")
