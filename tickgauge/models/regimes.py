"""Cluster 15-minute windows into market regimes by volatility and trend strength."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.timebins import MINUTE
from tickgauge.models.base import ModelParameters
from tickgauge.operators.bars import first_price, last_price
from tickgauge.operators.moving import log_spreads
from tickgauge.scratch import materialize

FEATURES = ("log_spread", "trend")

# k-means can converge to a poor local optimum, so restart it with a new seed while the fraction of
# unexplained variance exceeds this threshold.
_ACCEPTABLE_UNEXPLAINED_VARIANCE = 0.55
_MAX_FIT_ATTEMPTS = 4


@dataclass(frozen=True)
class RegimeModel(ModelParameters):
    """Feature means and standard deviations, and standardized cluster centres in ascending order of volatility."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def standardized(self) -> list[Column]:
        """Return the standardized feature columns."""
        feature_stats = zip(FEATURES, self.means, self.deviations, strict=True)
        return [(F.col(name) - mean) / stddev for name, mean, stddev in feature_stats]

    def nearest(self) -> Column:
        """Return a struct with the ``squared_distance`` to the nearest cluster centre and its index, ``regime``."""
        point = self.standardized()
        distances = (
            sum((x - c) * (x - c) for x, c in zip(point, centre, strict=True))
            for centre in self.centres
        )
        candidates = (
            F.struct(d.alias("squared_distance"), F.lit(i).alias("regime"))
            for i, d in enumerate(distances)
        )
        return F.array_min(F.array(*candidates))


def build_regime_features(
    ticks: DataFrame, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Compute ``log_spread`` and ``trend`` (absolute net move divided by price range) per symbol and window."""
    trend = F.try_divide(
        F.abs(last_price() - first_price()), F.max("price") - F.min("price")
    )
    return log_spreads(ticks, window_seconds, trend.alias("trend")).select(
        "symbol", "timestamp", *FEATURES
    )


def fit_regimes(features: DataFrame, num_regimes: int = 3) -> RegimeModel:
    """Standardize the features and run k-means to convergence."""
    count, means, stddevs = features.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    base_model = RegimeModel(
        [mean or 0.0 for mean in means],
        [stddev or 1.0 for stddev in stddevs],
        [[0.0] * len(FEATURES)],
    )
    if count < 2:
        return base_model
    points = features.select(
        array_to_vector(F.array(*base_model.standardized())).alias("features")
    )
    attempts = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        centres = [
            c.tolist()
            for c in KMeans(k=num_regimes, seed=seed, maxIter=200, tol=1e-3)
            .fit(points)
            .clusterCenters()
        ]
        assignments = features.select(
            "log_spread",
            replace(base_model, centres=centres).nearest().alias("nearest"),
        )
        clusters = assignments.groupBy("nearest.regime").agg(
            F.avg("log_spread").alias("spread"),
            F.sum("nearest.squared_distance").alias("cost"),
        )
        sorted_clusters = sorted(clusters.collect(), key=lambda cluster: cluster.spread)
        unexplained_variance = sum(cluster.cost for cluster in sorted_clusters) / (
            count * len(FEATURES)
        )
        attempts.append(
            (
                unexplained_variance,
                [centres[cluster.regime] for cluster in sorted_clusters],
            )
        )
        if unexplained_variance <= _ACCEPTABLE_UNEXPLAINED_VARIANCE:
            break
    return replace(base_model, centres=min(attempts)[1])


def assign_regimes(ticks: DataFrame, model: RegimeModel) -> DataFrame:
    """Assign a ``regime`` to every window of valid ticks using a saved model."""
    return build_regime_features(ticks).withColumn("regime", model.nearest()["regime"])


def train_and_assign(ticks: DataFrame, model_path: str) -> DataFrame:
    """Fit the model, save its scaling parameters and cluster centres, and assign a ``regime`` to every window."""
    features = materialize(build_regime_features(ticks), "regime-features")
    model = fit_regimes(features)
    model.save(ticks.sparkSession, model_path)
    return features.withColumn("regime", model.nearest()["regime"])
