"""Quality and deduplication filters. Each returns the retained documents with all their original columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.exact_dedup import deduplicate_corpus, text_digest
from tickgauge.llm.jaccard_join import jaccard_components
from tickgauge.llm.quality import QualityRules, evaluate_quality, row_key
from tickgauge.llm.sieve import join_listed
from tickgauge.llm.similarity import Similarity
from tickgauge.scratch import materialize


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``. Rows are evaluated independently, regardless of ``doc_id``."""
    rejected_df = materialize(
        evaluate_quality(docs_df, rules).filter("not kept").select("doc_id", "row_key"),
        "rejected",
    )
    return _join_on_keys(
        _wrap_with_keys(docs_df, row_key=row_key()), rejected_df, "left_anti"
    ).select("row.*")


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row with the lowest ``doc_id``. Rows with a null ``doc_id`` are always kept."""
    dedup_results_df = deduplicate_corpus(docs_df)
    keyed_df = _wrap_with_keys(docs_df, digest=text_digest())
    retained_df = _join_on_keys(
        keyed_df,
        dedup_results_df.filter("not kept or n_rows > 1").select("doc_id", "digest"),
        "left_anti",
    )
    duplicate_keys_df = dedup_results_df.filter("kept and n_rows > 1").select(
        "doc_id", "digest"
    )
    if not duplicate_keys_df.isEmpty():
        retained_df = retained_df.union(
            _join_on_keys(keyed_df, duplicate_keys_df, "left_semi").dropDuplicates(
                duplicate_keys_df.columns
            )
        )
    return retained_df.select("row.*")


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the lowest ``doc_id`` in each near-duplicate component, and all rows with a null id."""
    duplicates_df = (
        jaccard_components(docs_df, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return _join_on_keys(_wrap_with_keys(docs_df), duplicates_df, "left_anti").select(
        "row.*"
    )


def _wrap_with_keys(docs_df: DataFrame, **keys: Column) -> DataFrame:
    """Select the join keys and nest the original columns in a ``row`` struct to avoid name collisions."""
    key_columns = (key.alias(name) for name, key in keys.items())
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *key_columns,
        F.struct("*").alias("row")
    )


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return join_listed(df, keys_df, keys_df.columns, how)
