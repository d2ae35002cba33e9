"""Document quality filters: two fixed thresholds, plus robust multivariate outlier detection per language and source.

Text statistics vary by language and source, and low-quality documents skew the sample mean and covariance enough to
mask themselves. Each cohort is therefore fitted with a minimum covariance determinant (MCD) estimate, and a document
is rejected if its Mahalanobis distance from that estimate is too large. No Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.robust_covariance import (
    chi_squared_quantile,
    fit_cohorts,
    squared_mahalanobis_distance,
)
from tickgauge.llm.text_statistics import text_statistics
from tickgauge.llm.texts import sanitize_text
from tickgauge.scratch import Scratch, broadcast_if_small, materialize

# (expression, scale) pairs. Each feature is roughly normal, and a deviation of one scale is negligible in any cohort.
_FEATURES = (
    ("ln(word_chars / n_words)", 0.05),
    ("ln(1 + n_distinct_words) / ln(1 + n_words)", 0.03),
    ("asin(sqrt(n_symbols / word_chars))", 0.03),
    ("asin(sqrt(n_capitals / word_chars))", 0.04),
    ("asin(sqrt(n_non_letters / word_chars))", 0.06),
    ("asin(sqrt(n_dup_lines / n_lines))", 0.12),
    ("asin(sqrt(n_repeat_words / n_words))", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    percent of its words are repeated.

    The remaining documents are fitted with the given ``support`` fraction. The outlier threshold is the distance that
    normally distributed data exceeds with probability ``false_alarm_rate``. A language and source with fewer than
    ``min_cohort`` distinct feature vectors falls back to the language's model, then to the corpus-wide model, and
    otherwise skips outlier detection. Ratios are noisy for short texts, so the squared distance of a text of ``n``
    words is scaled by ``n / (n + noisy_words)``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    false_alarm_rate: float = 1e-6
    min_cohort: int = 50
    noisy_words: int = 50


def row_key() -> Column:
    """Hash the inputs of the quality checks, to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(sanitize_text(), _cohort_keys()[0])


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, the ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` per row.

    Null or empty texts fail the base checks. Documents that fail them have a null distance and are excluded from the
    fit. A null ``lang`` or ``source`` is treated as a regular value. Duplicates get the same result and count once in
    the fit, so a heavily duplicated text cannot dominate the model.
    """
    keys = (
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("row_key"),
        _cohort_keys().alias("cohorts"),
    )
    stats = materialize(
        docs.select(*keys, F.inline(F.array(text_statistics(sanitize_text())))),
        "counts",
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = stats.withColumn(
        "base_failed", (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive
    )
    feature_vector = F.array(
        *(F.expr(expression) / scale for expression, scale in _FEATURES)
    )
    stats = stats.withColumn("point", F.when(~F.col("base_failed"), feature_vector))

    models = broadcast_if_small(
        _fit_cohort_models(stats.filter(~F.col("base_failed")), rules)
    )
    squared_distance = squared_mahalanobis_distance(len(_FEATURES)) * F.try_divide(
        "n_words", F.col("n_words") + rules.noisy_words
    )
    with_models = stats.withColumn("own", F.col("cohorts")[0]).join(
        models, "own", "left"
    )
    max_distance = (
        chi_squared_quantile(1 - rules.false_alarm_rate, len(_FEATURES)) ** 0.5
    )
    passes_checks = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    scored = with_models.withColumn("distance", F.sqrt(squared_distance)).withColumn(
        "kept", passes_checks
    )
    return scored.drop("own", "cohorts", "point", "centre", "precision")


def _cohort_keys() -> Column:
    """Return a row's hashed cohort keys, most specific first: language and source, language, whole corpus."""
    lang, source = (
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in ("lang", "source")
    )
    return F.array(
        F.xxhash64(F.lit(2), lang, source),
        F.xxhash64(F.lit(1), lang),
        F.xxhash64(F.lit(0)),
    )


def _fit_cohort_models(candidates: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a model for each language and source (keyed by ``own``) on its most specific cohort that is large enough."""
    with Scratch() as scratch:
        vectors = scratch.materialize(
            candidates.select("cohorts", "point").distinct(), "vectors"
        )
        model_key = F.col("cohorts")[0].alias("own")
        exploded_cohorts = F.posexplode("cohorts").alias("width", "cohort")
        levels = (
            vectors.groupBy("cohorts")
            .count()
            .select(model_key, "count", exploded_cohorts)
        )
        eligible = (
            levels.groupBy("cohort")
            .agg(F.sum("count").alias("size"))
            .filter(F.col("size") >= rules.min_cohort)
        )
        selected = (
            levels.join(eligible, "cohort")
            .groupBy("own")
            .agg(F.min_by("cohort", "width").alias("cohort"))
        )
        selected = scratch.materialize(selected, "cohorts")

        points = vectors.select(F.explode("cohorts").alias("cohort"), "point")
        points = scratch.materialize(
            points.join(broadcast_if_small(selected), "cohort", "left_semi"), "points"
        )
        models = fit_cohorts(points, len(_FEATURES), rules.support)
        return materialize(
            selected.join(models, "cohort").drop("cohort"), "quality-models"
        )
