"""Shared model utilities: parameter persistence, linear prediction and chronological train/test splits."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.operators.series import Series, total


@dataclass(frozen=True)
class ModelParameters:
    """Model parameters, persisted as a single JSON document on any file system that Spark can write to."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory; an existing one is never overwritten."""
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(**json.loads(spark.read.text(path).first().value))


@dataclass(frozen=True)
class LinearModel(ModelParameters):
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        feature_columns: Sequence[str],
        label_column: str,
    ) -> Self:
        """Fit an MLlib linear estimator and extract its coefficients."""
        train_df = df.select(
            array_to_vector(F.array(*feature_columns)).alias("features"),
            F.col(label_column).cast("double").alias("label"),
        )
        model = estimator.fit(train_df)
        return cls(
            float(model.intercept),
            dict(
                zip(feature_columns, model.coefficients.toArray().tolist(), strict=True)
            ),
        )

    def predict(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def split_by_time(
    df: DataFrame, order: Sequence[str], train_fraction: Fraction
) -> DataFrame:
    """Add ``split``: ``train`` for the first ``floor(train_fraction * n)`` rows sorted by ``order``, else ``test``."""
    ranked = Series(df, [], order).scan(before={"earlier": total(F.lit(1))})
    is_train = F.col("earlier") < int(train_fraction * df.count())
    return ranked.select(
        *df.columns, F.when(is_train, "train").otherwise("test").alias("split")
    )
